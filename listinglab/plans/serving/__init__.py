"""Serve price predictions from exported models."""
