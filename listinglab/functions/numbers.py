"""Helpers to normalize missing numeric values and compute exact fractions of counts.

Spark sorts NaN above every number and propagates it through sums, so it is converted to null first.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def is_finite(name: str) -> Column:
    return expr(f"abs(`{name}`) < double('inf')")


def is_positive(name: str) -> Column:
    """Check for finite positive values, in a form that supports Parquet predicate pushdown."""
    return expr(f"`{name}` > 0 AND `{name}` < double('inf')")


def finite(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN abs(`{name}`) < double('inf') THEN `{name}` END")


def not_nan(name: str) -> Column:
    """Replace NaN with null."""
    return expr(f"CASE WHEN NOT isnan(`{name}`) THEN `{name}` END")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    return _map_doubles(df, finite)


def nullify_nans(df: DataFrame) -> DataFrame:
    return _map_doubles(df, not_nan)


def _map_doubles(df: DataFrame, transform: Callable[[str], Column]) -> DataFrame:
    return df.withColumns(
        {name: transform(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def as_fraction(share: float | Fraction) -> Fraction:
    """Convert `share` to an exact fraction: 0.01 becomes 1/100, not its float approximation."""
    fraction = Fraction(share).limit_denominator(1_000_000)
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return fraction


def floor_share(count: str, share: float | Fraction) -> Column:
    """Compute floor(share * count) in integer arithmetic; `count` is a SQL expression."""
    numerator, denominator = as_fraction(share).as_integer_ratio()
    return expr(f"({count}) * {numerator} DIV {denominator}")


def ceil_share(count: str, share: float | Fraction) -> Column:
    """Compute ceil(share * count) in integer arithmetic; `count` is a SQL expression."""
    numerator, denominator = as_fraction(share).as_integer_ratio()
    return expr(f"(({count}) * {numerator} + {denominator - 1}) DIV {denominator}")
