"""Data sources and sinks: schemas, readers, output tables and scratch space."""
