"""Spark jobs that build features, price models and monitoring tables from property listings."""

__version__ = "0.1.0"
