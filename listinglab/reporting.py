"""Run reports: summary metrics for monitoring jobs."""

import json
import logging

LOGGER = logging.getLogger("listinglab")


def log_metrics(step: str, **figures: object) -> None:
    """Log a step's metrics as one JSON line and attach them to the log record for handlers."""
    payload = json.dumps(figures, default=str, ensure_ascii=False)
    LOGGER.info("%s %s", step, payload, extra={"step": step, "figures": figures})


def check_row_count(step: str, actual: int, expected: int) -> None:
    """Log a step's row count, or raise if it differs from the expected count."""
    if actual != expected:
        raise RuntimeError(f"{step} turned {expected} rows into {actual}")
    log_metrics(step, rows=actual)
