"""Derived features, category encodings and data splits."""
