"""Batch jobs.

Each job takes a session and a source of input tables and returns its result as a DataFrame. Jobs
that write tables also take an output directory. Each group of jobs has a `sql` module with
independent DuckDB reference queries, which the tests compare the results against.
"""
