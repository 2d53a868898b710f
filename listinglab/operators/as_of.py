"""As-of join: match each event to the version of its key that was valid at the event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from listinglab.functions.sorting import sort_key
from listinglab.operators.slices import SkewSlices, earlier_rows

# Versions sort before events with the same timestamp. `_origin`, the source partition ID, breaks
# ties between exact duplicates, so that even a large number of them can be split into slices.
TIMELINE_ORDER = ["_time", "_is_event", "_tie", "_origin"]


def as_of_join(
    events_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    valid_from_col: str,
    *,
    tie_break: str | None = None,
    size: int | None = None,
) -> DataFrame:
    """Add a `match` struct to each event: its key's latest history row at or before the event time.

    Both sides are unioned into one timeline per key and versions are forward-filled onto events,
    so there is one shuffle and the work is linear in a key's number of versions and events.
    Timestamp ties are resolved by the highest `tie_break`. Unmatched events get a null `match`.
    Large inputs are read more than once to detect skewed keys, so they should be plain scans.
    Input rows are counted unless the caller passes `size`, a bound on their combined row count.
    """
    versions_df = history_df.dropna(subset=[*keys, valid_from_col]).select(
        *keys,
        col(valid_from_col).alias("_time"),
        lit(False).alias("_is_event"),
        (col(tie_break) if tie_break else lit(0)).alias("_tie"),
        struct(
            *(name for name in history_df.columns if name not in (*keys, tie_break))
        ).alias("match"),
    )
    tagged_events_df = events_df.withColumnRenamed(event_time_col, "_time").withColumn(
        "_is_event", lit(True)
    )
    timeline_df = tagged_events_df.unionByName(versions_df, allowMissingColumns=True)
    timeline_df = timeline_df.withColumn("_origin", spark_partition_id())

    if size is None:
        size = events_df.select().union(history_df.select()).count()
    slices = SkewSlices.find(timeline_df, size, keys, TIMELINE_ORDER)
    if slices is None:
        matched_df = timeline_df.withColumn(
            "match", _last_non_null().over(earlier_rows(keys, TIMELINE_ORDER))
        )
    else:
        matched_df = _match_in_slices(timeline_df, versions_df, slices)
    matched_df = matched_df.where("_is_event").withColumnRenamed(
        "_time", event_time_col
    )
    return matched_df.select(*events_df.columns, "match")


def _match_in_slices(
    timeline_df: DataFrame, versions_df: DataFrame, slices: SkewSlices
) -> DataFrame:
    slice_matches_df = slices.assign(timeline_df).withColumn(
        "match", _last_non_null().over(slices.earlier_rows)
    )
    # Carry each version forward from the earliest slice that could contain any of its duplicates.
    min_origin_df = versions_df.withColumn("_origin", lit(-1))
    aggregations = {"match": max_by("match", sort_key(TIMELINE_ORDER))}
    carried_df = slices.with_carried(
        slice_matches_df, min_origin_df, aggregations, _last_non_null
    )
    return carried_df.withColumn("match", coalesce("match", "_carried.match"))


def _last_non_null(name: str = "match") -> Column:
    return last(name, ignorenulls=True)
