"""Sort orders expressed as lists of columns. Each column sorts ascending, with nulls first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, struct

SortOrder = Sequence[Column | str]


def nulls_last(col_name: str) -> list[Column | str]:
    return [isnull(col_name), col_name]


def sort_key(order: SortOrder) -> Column:
    """Combine the sort columns into a single struct with the same ordering."""
    return struct(*order)
