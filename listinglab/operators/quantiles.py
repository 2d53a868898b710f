"""Quantiles per group.

Spark's built-in `percentile` holds all of a group's distinct values in one task's memory. The exact
functions here select by rank instead, in two scans that shuffle little more than a histogram.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    log1p,
    map_values,
    percentile_approx,
    sign,
    when,
)

from listinglab.functions.numbers import as_fraction, ceil_share, floor_share, is_finite
from listinglab.operators.lookup import join_lookup
from listinglab.operators.ranks import select_at_ranks

# The relative rank error of an estimate is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000
# Log-scale histogram buckets per factor of e, each 0.8% wide. 182,000 buckets cover all doubles.
BUCKETS_PER_FACTOR = 128


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    having: Column | None = None,
) -> DataFrame:
    """Compute the count `n` and linearly interpolated quantiles of each group's finite values.

    `probabilities` maps each output column to a probability p, whose quantile is at zero-based
    position p * (n - 1) of the sorted values. Groups that fail `having`, a condition on their keys
    and `n`, are filtered out before the second scan.
    """
    adjacent_ranks = [
        round_fn("n - 1", prob) + 1
        for prob in probabilities.values()
        for round_fn in (floor_share, ceil_share)
    ]
    if having is not None:
        adjacent_ranks = [when(having, rank) for rank in adjacent_ranks]

    def interpolate(index: int, name: str) -> Column:
        numerator, denominator = as_fraction(probabilities[name]).as_integer_ratio()
        lower = f"picked[{2 * index}]"
        upper = f"picked[{2 * index + 1}]"
        fraction = f"(n - 1) * {numerator} % {denominator} / {denominator}"
        return expr(f"{lower} + ({upper} - {lower}) * ({fraction})").alias(name)

    quantiles = (interpolate(index, name) for index, name in enumerate(probabilities))
    return _select_finite_at_ranks(df, keys, value_col, adjacent_ranks).select(
        *keys, "n", *quantiles
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Approximate `exact_quantiles` in one pass that shuffles only a small sketch per group."""
    sketch = percentile_approx(value_col, list(probabilities.values()), SKETCH_ACCURACY)
    quantiles = (sketch[index].alias(name) for index, name in enumerate(probabilities))
    return (
        df.where(is_finite(value_col))
        .groupBy(*keys)
        .agg(count("*").alias("n"), *quantiles)
    )


def with_quantile_bin(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int, output_col: str
) -> DataFrame:
    """Assign each row to one of `num_bins` equal-frequency bins; ties go to the lowest bin."""
    if num_bins < 1:
        raise ValueError("there must be at least one bin")
    end_ranks = [ceil_share("n", Fraction(k, num_bins)) for k in range(1, num_bins + 1)]
    bin_edges = _select_finite_at_ranks(df, keys, value_col, end_ranks)
    bin_edges = bin_edges.select(*keys, map_values("picked").alias("_cuts"))
    bin_index = expr(
        " + ".join(f"int(_cuts[{k}] < `{value_col}`)" for k in range(num_bins))
    )
    return (
        join_lookup(df, bin_edges, keys).withColumn(output_col, bin_index).drop("_cuts")
    )


def _select_finite_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Sequence[Column]
) -> DataFrame:
    signed_log = sign(value_col) * log1p(F.abs(value_col))
    bucket = floor(signed_log * BUCKETS_PER_FACTOR)
    return select_at_ranks(
        df.where(is_finite(value_col)), keys, col(value_col), bucket, ranks
    )
