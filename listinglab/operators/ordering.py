"""Prefix sums, row numbers and top-N selection for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, zeroifnull

from listinglab.functions.sorting import SortOrder
from listinglab.operators.slices import SkewSlices, earlier_rows, fits_one_task
from listinglab.sources.workspace import checkpoint_with_metrics


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sums: Mapping[str, Column],
    *,
    size: int | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Add each of `sums` as a running total over the group's preceding rows, or 0 if none.

    The input is checkpointed and counted to detect skewed groups. If it already has been, pass its
    row count as `size`. Skew detection is skipped if `largest_group` is given and fits in one task.
    """

    def sum_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: zeroifnull(F.sum(value).over(window)) for name, value in sums.items()
        }

    slices = None
    if not fits_one_task(df, largest_group):
        if size is None:
            df, metrics = checkpoint_with_metrics(df)
            size = metrics["rows"]
        slices = SkewSlices.find(df, size, keys, order)
    if slices is None:
        return df.withColumns(sum_over(earlier_rows(keys, order)))
    local_sums = slices.assign(df).withColumns(sum_over(slices.earlier_rows))
    totals = {name: F.sum(value) for name, value in sums.items()}
    global_sums = {name: col(name) + zeroifnull(f"_carried.{name}") for name in sums}
    return (
        slices.with_carried(local_sums, df, totals, F.sum)
        .withColumns(global_sums)
        .drop("_carried")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    start: int = 1,
    *,
    largest_group: int | None = None,
) -> DataFrame:
    """Number the rows of each group from `start`, as a bigint."""
    numbered = with_exclusive_prefix_sums(
        df, keys, order, {output_col: lit(1)}, largest_group=largest_group
    )
    return numbered.withColumn(output_col, col(output_col) + start)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first `limit` rows per group, numbered in `position`; `order` may be descending.

    For limits up to 1,000, Spark also applies the limit before the shuffle, which mitigates skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= limit)
