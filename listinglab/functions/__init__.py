"""Column expression helpers. None of them trigger a shuffle or a Spark job."""
