"""Corpus preparation for language models: filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
