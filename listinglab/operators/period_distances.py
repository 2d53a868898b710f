"""Distances between a reference distribution and each period of the current data.

Joining the full reference to every period would replicate it once per period. Instead, an as-of
join matches each current value to its position in the reference, so the cost is proportional to
the sum of the two sizes and the distances are still exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sign, struct, when, zeroifnull

from listinglab.functions.reshape import alias_columns, explode_records
from listinglab.operators.as_of import as_of_join
from listinglab.operators.distances import (
    VALUE_KEYS,
    js_distance,
    js_divergence,
    normalize_wasserstein,
)
from listinglab.operators.lookup import join_lookup
from listinglab.operators.ordering import with_exclusive_prefix_sums
from listinglab.sources.workspace import checkpoint, checkpoint_with_metrics


def build_profile(df: DataFrame, keys: Sequence[str], values: Column) -> DataFrame:
    """Count rows per group and feature value. Profiles are additive across batches."""
    return df.select(*keys, values).groupBy(*keys, *VALUE_KEYS).count()


def to_cdf_steps(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each value in a profile to a step of the empirical CDF, from `low` to `high`.

    `integral` integrates the quantile function up to `high`: the sum of number * probability.
    """
    keys = [*keys, "feature"]
    order = ["number", "category"]
    counts, metrics = checkpoint_with_metrics(counts)
    totals = counts.groupBy(*keys).agg(
        F.sum("count").alias("n"),
        expr("sum(count * number) / sum(count)").alias("mean"),
    )
    sums = {"below": col("count"), "sum_below": expr("count * number")}
    cumulative = with_exclusive_prefix_sums(
        counts, keys, order, sums, size=metrics["rows"]
    )
    step_cols = {
        "value": struct(*order),
        "low": expr("below / n"),
        "high": expr("(below + count) / n"),
        "integral": expr("(sum_below + count * number) / n"),
    }
    return (
        join_lookup(cumulative, totals, keys)
        .withColumns(step_cols)
        .drop("category", *sums)
    )


class PeriodComparison:
    """Compare each period of a profile with a stored reference built by `to_cdf_steps`.

    Only groups present in both are compared. Results have one row per group, feature and period,
    with the period's row count in `n_current`.
    """

    def __init__(
        self,
        reference: DataFrame,
        current: DataFrame,
        keys: Sequence[str],
        period_col: str,
    ):
        self.keys = [*keys, "feature"]
        self.period_keys = [*self.keys, period_col]
        self.reference = reference
        sizes = reference.where("low = 0").selectExpr(*self.keys, "n AS n_reference")
        steps = to_cdf_steps(current.dropna(subset=period_col), [*keys, period_col])
        self.current, metrics = checkpoint_with_metrics(
            join_lookup(steps, sizes, self.keys, "inner")
        )
        self.size = metrics["rows"] + reference.count()

    def distances(self) -> DataFrame:
        """Compute `ks_distance` (numeric features) or `js_distance` and `n_new_rows` (categorical)."""
        return self._per_period(self._located())

    def distances_with_wasserstein(self) -> DataFrame:
        """Like `distances`, plus `wasserstein_normed` for numeric features via another as-of join."""
        aligned = checkpoint(self._located())
        variances = self.reference.groupBy(*self.keys).agg(
            expr("sum(count / n * pow(number - mean, 2))").alias("variance")
        )
        areas = self._areas(aligned.dropna(subset="number")).join(variances, self.keys)
        distance = normalize_wasserstein(col("area"), col("variance")).alias(
            "wasserstein_normed"
        )
        return self._per_period(aligned).join(
            areas.select(*self.period_keys, distance), self.period_keys, "left"
        )

    def _located(self) -> DataFrame:
        """Align each current CDF step with the reference step at that value, which may be flat."""
        steps = self.reference.select(
            *self.keys, "value", "count", "low", "high", "integral"
        )
        aligned = as_of_join(
            self.current, steps, self.keys, "value", "value", size=self.size
        )
        reference_cols = {
            "reference_count": expr("if(match.value = value, match.count, 0)"),
            "reference_low": expr(
                "zeroifnull(if(match.value = value, match.low, match.high))"
            ),
            "reference_high": zeroifnull("match.high"),
            "reference_integral": zeroifnull("match.integral"),
        }
        return aligned.withColumns(reference_cols).drop("match", "value")

    def _per_period(self, aligned: DataFrame) -> DataFrame:
        js_term = js_divergence(
            expr("reference_count / n_reference"), expr("count / n")
        )
        # Values absent from a period contribute linearly in their probability, so can be pooled.
        absent_mass = expr("(n_reference - sum(reference_count)) / n_reference")
        # The CDF difference is monotonic between current values, so it peaks next to one of them.
        gap = expr("greatest(abs(low - reference_low), abs(high - reference_high))")
        is_categorical = count("number") == 0
        divergence = F.sum(js_term) + js_divergence(absent_mass, lit(0.0))
        metrics = {
            "n_current": F.max("n"),
            "ks_distance": when(~is_categorical, F.max(gap)),
            "js_distance": when(is_categorical, js_distance(divergence)),
            "n_new_rows": when(
                is_categorical, expr("sum(if(reference_count = 0, count, 0))")
            ),
        }
        return aligned.groupBy(*self.period_keys, "n_reference").agg(
            *alias_columns(metrics)
        )

    def _areas(self, aligned: DataFrame) -> DataFrame:
        """Compute the `area` between each period's CDF and the reference CDF.

        From each corner of the period's CDF, a horizontal and a vertical line extend to the
        reference CDF and enclose a region with it. Each step contributes the signed area of the
        region at its lower corner minus that at its upper corner.
        """
        corners = aligned.select(
            *self.period_keys,
            *("number", "reference_high", "reference_integral"),
            explode_records(
                [{"share": col("low"), "sign": 1}, {"share": col("high"), "sign": -1}]
            ),
        )
        steps = self.reference.select(*self.keys, "number", "low", "high", "integral")
        matched = as_of_join(
            corners, steps, self.keys, "share", "low", size=2 * self.size
        )
        height = col("reference_high") - col("share")
        partial_integral = expr("match.integral - match.number * (match.high - share)")
        corner_area = col("number") * height - (
            col("reference_integral") - partial_integral
        )
        area = F.abs(F.sum(col("sign") * sign(height) * corner_area))
        return matched.groupBy(*self.period_keys).agg(area.alias("area"))
