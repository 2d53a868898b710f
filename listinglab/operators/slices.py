"""Range-partition skewed groups into slices so that window functions run in parallel.

A plain window sends a whole group to one task. Here, boundaries sampled from the sort keys split
each skewed group into slices of consecutive rows. The window runs per slice, and a table with one
row per slice supplies the aggregates of the preceding slices. Sampling only affects load balancing:
results are exact for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from listinglab.functions.reshape import alias_columns
from listinglab.functions.sorting import SortOrder, sort_key
from listinglab.operators.lookup import null_safe_join
from listinglab.session import MAX_UNSLICED_ROWS, get_target_partitions
from listinglab.sources.workspace import checkpoint_with_metrics

SAMPLES_PER_SLICE = 24
SLICE_COLUMN = "_slice"


def earlier_rows(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    """Return a window over the group's preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def fits_one_task(rows: DataFrame, size: int | None) -> bool:
    """Return whether `size` is known and small enough to process without slicing."""
    return size is not None and size <= MAX_UNSLICED_ROWS.of(rows.sparkSession)


class SkewSlices:
    """Slice boundaries for skewed groups.

    There are about `get_target_partitions` boundaries in total, regardless of input size, so the
    boundaries and the per-slice tables can always be broadcast.
    """

    def __init__(
        self,
        boundaries: DataFrame,
        max_boundaries: int,
        keys: Sequence[str],
        order: SortOrder,
    ):
        self.cuts = boundaries
        self.most_cuts = max_boundaries
        self.keys = keys
        self.order = order
        self.earlier_rows = earlier_rows([*keys, SLICE_COLUMN], order)

    @classmethod
    def find(
        cls, rows: DataFrame, size: int, keys: Sequence[str], order: SortOrder
    ) -> SkewSlices | None:
        """Sample boundaries from an input of `size` rows. Return None if no group needs slicing."""
        if fits_one_task(rows, size):
            return None
        fraction = min(
            1.0, get_target_partitions(rows.sparkSession) * SAMPLES_PER_SLICE / size
        )
        sample = rows.select(*keys, sort_key(order).alias("_key")).sample(
            fraction, seed=0
        )
        sorted_keys = sort_array(collect_list("_key"))
        evenly_spaced = F.filter(
            sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
        )
        boundaries = (
            sample.groupBy(*keys)
            .agg(evenly_spaced.alias("_cuts"))
            .where(F.size("_cuts") > 0)
        )
        boundaries, metrics = checkpoint_with_metrics(
            boundaries, most=F.max(F.size("_cuts"))
        )
        return (
            cls(boundaries, metrics["most"], keys, order) if metrics["rows"] else None
        )

    def assign(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Add `SLICE_COLUMN`, the number of boundaries at or before the row's sort key.

        Rows in unsliced groups get null, or are dropped if `how` is 'inner'.
        """
        if self.keys:
            sliced = null_safe_join(rows, broadcast(self.cuts), self.keys, how)
        else:
            sliced = rows.withColumn("_cuts", self.cuts.scalar())
        initial_cols = {
            "_key": sort_key(self.order),
            SLICE_COLUMN: when(isnotnull("_cuts"), 0),
        }
        sliced = sliced.withColumns(initial_cols)
        # Unroll the binary search so that it uses codegen and never copies the boundary array.
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = f"{SLICE_COLUMN} + {2**bit}"
            step = (
                f"if(get(_cuts, {candidate} - 1) <= _key, {candidate}, {SLICE_COLUMN})"
            )
            sliced = sliced.withColumn(SLICE_COLUMN, expr(step))
        # The explode blocks predicate pushdown, which would triple a filter's size at every step.
        return sliced.withColumn(SLICE_COLUMN, explode(array(SLICE_COLUMN))).drop(
            "_cuts", "_key"
        )

    def with_carried(
        self,
        rows: DataFrame,
        source: DataFrame,
        totals: Mapping[str, Column],
        combine: Callable[[str], Column],
    ) -> DataFrame:
        """Add the struct `_carried`, holding aggregates over the group's preceding slices.

        `rows` must already have slices assigned. `totals` aggregate each slice of `source`, and
        `combine` merges those results across slices.
        """
        slice_keys = [SLICE_COLUMN, *self.keys]
        slice_totals = (
            self.assign(source, "inner")
            .groupBy(*slice_keys)
            .agg(*alias_columns(totals))
        )
        slice_ids = explode(sequence(lit(0), F.size("_cuts"))).alias(SLICE_COLUMN)
        all_slices = self.cuts.select(*self.keys, slice_ids)
        window = earlier_rows(self.keys, [SLICE_COLUMN])
        prefix_aggs = struct(
            *(combine(name).over(window).alias(name) for name in totals)
        )
        per_slice = null_safe_join(
            all_slices, broadcast(slice_totals), slice_keys, "left"
        )
        per_slice = per_slice.select(*slice_keys, prefix_aggs.alias("_carried"))
        return null_safe_join(rows, broadcast(per_slice), slice_keys, "left").drop(
            SLICE_COLUMN
        )
