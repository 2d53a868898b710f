"""Service metrics and data drift monitoring."""
