"""Order statistics: select the values at given ranks without sorting the whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    map_from_entries,
    size,
    struct,
    transform,
    zeroifnull,
)

from listinglab.operators.lookup import Lookup
from listinglab.operators.ordering import with_exclusive_prefix_sums
from listinglab.operators.slices import earlier_rows


def select_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    bucket: Column,
    ranks: Sequence[Column],
) -> DataFrame:
    """Return each group's size `n` and a map `picked` from index i to the value at `ranks[i]`.

    `ranks` are expressions over `n`, one-based in ascending `value` order; an out-of-range rank
    yields null. `bucket` must be an order-preserving bucketing of `value` with a bounded range.

    The input is scanned twice but never fully shuffled. The first pass counts rows per bucket to
    find the few buckets that contain a target rank. The second sorts only the distinct values in
    those buckets.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.select(*keys, bucket.alias("_bucket"), value.alias("_value"))
    targets = _find_rank_buckets(bucketed.groupBy(*bucket_keys).count(), keys, ranks)
    counts = (
        targets.join(bucketed, "inner")
        .groupBy(*bucket_keys, "n", "_ranks", "_value")
        .count()
    )
    sums = {"_before": col("count")}
    max_size = targets.figures["fullest"]
    cumulative = with_exclusive_prefix_sums(
        counts, bucket_keys, ["_value"], sums, largest_group=max_size
    )
    return (
        cumulative.select("*", inline("_ranks"))
        .where("_rank - _before BETWEEN 1 AND count")
        .groupBy(*keys, "n")
        .agg(map_from_entries(collect_list(struct("_index", "_value"))).alias("picked"))
    )


def _find_rank_buckets(
    counts: DataFrame, keys: Sequence[str], ranks: Sequence[Column]
) -> Lookup:
    """Find the buckets containing the target ranks, with `_ranks` relative to the bucket start."""
    window_cols = {
        "n": F.sum("count").over(Window.partitionBy(*keys)),
        "_before": zeroifnull(F.sum("count").over(earlier_rows(keys, ["_bucket"]))),
    }

    def to_bucket_rank(rank: Column, index: Column) -> Column:
        return struct(index.alias("_index"), (rank - col("_before")).alias("_rank"))

    def is_in_bucket(target: Column) -> Column:
        return target["_rank"].between(1, col("count"))

    bucket_ranks = counts.withColumns(window_cols).withColumn(
        "_ranks", F.filter(transform(array(*ranks), to_bucket_rank), is_in_bucket)
    )
    target_buckets = bucket_ranks.where(size("_ranks") > 0).drop("_before")
    return Lookup.of(target_buckets, [*keys, "_bucket"], fullest=F.max("count"))
