"""Helpers to explode rows and convert arrays of key-value pairs to maps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    col,
    explode,
    inline,
    lit,
    map_from_entries,
    reverse,
    size,
    struct,
    when,
)


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [lit(value).alias(name) for name, value in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Generate one row per record, where a record maps names to columns or literals."""
    return inline(array(*(struct(*alias_columns(record)) for record in records)))


def explode_values(values: Iterable[object]) -> Column:
    """Explode each input row into one row per value."""
    return explode(array(*(lit(value) for value in values)))


def pairs_to_map(col_name: str) -> Column:
    """Convert (key, value) pairs to a map, dropping null keys and keeping each key's last entry."""
    keys = col(f"{col_name}.key")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    has_valid_keys = size(array_compact(array_distinct(keys))) == size(keys)
    return map_from_entries(
        when(has_valid_keys, col(col_name)).otherwise(
            F.filter(col_name, is_last_occurrence)
        )
    )
