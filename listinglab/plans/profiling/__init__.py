"""Data profiling reports for the raw export and the stored listings."""
