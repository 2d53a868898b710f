"""Structured Streaming jobs that read from a directory of incoming Parquet files or any given stream.

Each job checkpoints its progress in its output directory, so later runs process only new files and
an interrupted run resumes without losing or duplicating rows.
"""
