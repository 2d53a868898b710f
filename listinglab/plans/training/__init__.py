"""Train, compare, register and export price models."""
