"""Aggregate expressions. All support map-side partial aggregation, so they tolerate skewed keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    sign,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

PARITY_TOLERANCE = 1e-3


def has_multiple_values(value: Column) -> Column:
    """Check if a group has multiple distinct values, avoiding the rounding error of a variance."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        when(F.abs(corr) > 1, sign(corr)).otherwise(corr),
    )


def is_close(
    value: Column, reference: Column, tolerance: float = PARITY_TOLERANCE
) -> Column:
    """Check if `value` matches `reference` within a combined absolute and relative tolerance."""
    return F.abs(value - reference) <= tolerance + tolerance * F.abs(reference)


@dataclass(frozen=True)
class RegressionMetrics:
    """Regression metrics of `predicted` against `actual`, over rows where `actual` is not null."""

    actual: Column
    predicted: Column

    @classmethod
    def of(cls, predicted: str, actual: str = "price_usd") -> RegressionMetrics:
        return cls(col(actual), col(predicted))

    def where(self, condition: Column) -> RegressionMetrics:
        return RegressionMetrics(when(condition, self.actual), self.predicted)

    @property
    def mse(self) -> Column:
        error = self.predicted - self.actual
        return avg(error * error)

    @property
    def rmse(self) -> Column:
        return sqrt(self.mse)

    @property
    def mae(self) -> Column:
        return avg(F.abs(self.predicted - self.actual))

    @property
    def mape_pct(self) -> Column:
        return 100 * avg(F.abs(try_divide(self.predicted - self.actual, self.actual)))

    @property
    def r2(self) -> Column:
        """R-squared relative to the mean of `actual` over these rows, or null if it is constant."""
        return when(
            has_multiple_values(self.actual),
            1 - try_divide(self.mse, var_pop(self.actual)),
        )
