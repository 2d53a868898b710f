"""Row-level derived columns for listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, try_divide, when

from listinglab.functions.numbers import finite, is_positive
from listinglab.market import MODELLED_OPERATIONS, PEN_PER_USD


def surface() -> Column:
    """Return the total surface area, falling back to the covered area if it is missing."""
    return coalesce(finite("surface_total"), finite("surface_covered"))


def price_usd(pen_per_usd: float = PEN_PER_USD) -> Column:
    """Convert the price to USD, returning null for currencies without an exchange rate."""
    currency = col("currency")
    units_per_dollar = when(currency == "USD", 1.0).when(currency == "PEN", pen_per_usd)
    return finite("price") / units_per_dollar


def with_surface_and_price(
    df: DataFrame, pen_per_usd: float = PEN_PER_USD
) -> DataFrame:
    return df.withColumns({"surface": surface(), "price_usd": price_usd(pen_per_usd)})


def price_per_m2() -> Column:
    """Return the USD price per square metre, or null unless the surface area is positive."""
    return when(col("surface") > 0, try_divide("price_usd", "surface"))


def has_valid_surface_and_price() -> Column:
    """Check that surface and price are finite and positive, as ratios and logarithms require."""
    return is_positive("surface") & is_positive("price_usd")


def is_modelled_operation() -> Column:
    return col("operation_type").isin(*MODELLED_OPERATIONS)
