"""Gradient-boosted regression trees: parallel training, scoring, registration and export."""
