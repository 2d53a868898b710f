"""Listing validation rules shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, when

from listinglab.functions.listings import surface
from listinglab.functions.numbers import finite
from listinglab.market import (
    LOWER_PRICE_QUANTILE,
    MIN_SURFACE,
    PEN_PER_USD,
    UPPER_PRICE_QUANTILE,
)
from listinglab.operators.lookup import Lookup
from listinglab.operators.quantiles import exact_quantiles

ACCEPTED = "accepted"
# Listed in the order the rules are applied.
REJECTION_REASONS = ("incomplete", "no_currency", "price_range", "surface_floor")
COORDINATES = ("lat", "lon")


def is_accepted() -> Column:
    return col("status") == ACCEPTED


def is_complete(district_col: str) -> Column:
    return isnotnull("price") & isnotnull(surface()) & isnotnull(district_col)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning parameters: exchange rate, price outlier quantiles and minimum surface area."""

    pen_per_usd: float = PEN_PER_USD
    lower: float = LOWER_PRICE_QUANTILE
    upper: float = UPPER_PRICE_QUANTILE
    min_surface: float = MIN_SURFACE

    @property
    def bound_shares(self) -> dict[str, float]:
        return {"lower_usd": self.lower, "upper_usd": self.upper}

    def fit_bounds(
        self, df: DataFrame, keys: Sequence[str] = ("operation_type",)
    ) -> Lookup:
        """Compute `lower_usd` and `upper_usd` per group, since sale prices far exceed rents."""
        keyed_df = df.dropna(subset=list(keys))
        bounds = exact_quantiles(keyed_df, keys, "price_usd", self.bound_shares)
        return Lookup.of(bounds.drop("n"), keys)

    def with_status(
        self, df: DataFrame, bounds: Lookup, district_col: str = "district"
    ) -> DataFrame:
        """Add `status`: the first of `REJECTION_REASONS` that applies, otherwise 'accepted'.

        Requires `surface` and `price_usd`. Rows with an unknown currency (no USD price) or in a
        group without price bounds are rejected as 'price_range'.
        """
        in_range = col("price_usd").between(col("lower_usd"), col("upper_usd"))
        checks = (
            is_complete(district_col),
            isnotnull("currency"),
            in_range.eqNullSafe(True),
            col("surface") >= self.min_surface,
        )
        failures = (
            when(~check, reason) for check, reason in zip(checks, REJECTION_REASONS)
        )
        status = coalesce(*failures, lit(ACCEPTED))
        return bounds.join(df).withColumn("status", status).drop(*self.bound_shares)


def centroid_aggregates(condition: Column | None = None) -> list[Column]:
    """Return the mean aggregates `centre_lat` and `centre_lon`, each ignoring missing values."""
    condition = lit(True) if condition is None else condition
    return [
        avg(when(condition, finite(name))).alias(f"centre_{name}")
        for name in COORDINATES
    ]


def fill_coordinates(df: DataFrame, centroids: Lookup) -> DataFrame:
    """Impute missing `lat` and `lon` values independently from the group's centroid."""
    imputed = {name: coalesce(finite(name), f"centre_{name}") for name in COORDINATES}
    return centroids.join(df).withColumns(imputed).selectExpr(*df.columns)
