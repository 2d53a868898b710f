"""Record versioning: select the latest row per key and resolve upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from listinglab.functions.sorting import SortOrder, sort_key
from listinglab.operators.lookup import Lookup


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the last row per key by `order_by`, using partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), sort_key(order_by)).alias("_row")
    )
    return latest.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def resolve_upserts(
    existing: DataFrame, incoming: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Return the `incoming` rows to upsert, dropping those older than their match in `existing`.

    Both inputs must have one row per key. Adds `action`: 'inserted', 'updated' if a value changes,
    else 'unchanged'. If `incoming` is small, only existing rows with matching keys are shuffled.
    """
    values = struct(*(name for name in incoming.columns if name != key))
    incoming_lookup = Lookup.of(incoming, [key])
    old_values = col("_old")
    candidates = (
        incoming_lookup.join(existing, "left_semi")
        if incoming_lookup.is_small
        else existing
    )
    joined = incoming_lookup.entries.join(
        candidates.select(key, values.alias("_old")), key, "left"
    )
    action = when(old_values.isNull(), "inserted").when(
        old_values.eqNullSafe(values), "unchanged"
    )
    upserts = joined.where(
        ~coalesce(old_values[time_column] > col(time_column), lit(False))
    )
    return upserts.select(
        *incoming.columns, action.otherwise("updated").alias("action")
    )
