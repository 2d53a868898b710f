"""Date and time helpers. Timestamps are naive, and results do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc, when, window

# Spark's cast alone would also accept '2020', '2020-1-5' and '2020-01-05 anything'.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(col_name: str) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null for any other input."""
    return when(col(col_name).rlike(ISO_DATE_PATTERN), col(col_name).try_cast("date"))


def iso_date_to_timestamp(col_name: str) -> Column:
    return parse_iso_date(col_name).cast("timestamp_ntz")


def timestamp_literal(iso_string: str) -> Column:
    """Build a timestamp literal from an ISO date or datetime string."""
    return lit(datetime.fromisoformat(iso_string).isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )


def month_start(col_name: str) -> Column:
    return trunc(col(col_name).cast("date"), "month")


def week_start(col_name: str) -> Column:
    """Truncate the timestamp to the Monday of its week."""
    return trunc(col(col_name).cast("date"), "week")


def tumbling_window(col_name: str, seconds: int) -> Column:
    """Return the `start` and `end` of the epoch-aligned window containing the timestamp."""
    return window(col_name, f"{seconds} seconds")
