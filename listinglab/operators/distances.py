"""Distribution distances between a reference dataset and a current dataset.

Both are first aggregated to counts per feature value, from which exact distances are computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    transform,
    when,
)

from listinglab.functions.reshape import alias_columns, explode_records
from listinglab.operators.lookup import Lookup
from listinglab.operators.ordering import with_exclusive_prefix_sums
from listinglab.sources.workspace import checkpoint_with_metrics

# A feature value is stored in either `category` or `number`; the other is null.
VALUE_KEYS = ("feature", "category", "number")
# Lower bound on the standard deviation used to normalize the Wasserstein distance.
MIN_STDDEV = 0.001
# Probability substituted for absent values in the population stability index (PSI).
ABSENT_VALUE_PROBABILITY = 0.0001

SKETCH_STEPS = 400
SKETCH_ACCURACY = 2_000


def explode_features(
    numeric: Sequence[str] = (), categorical: Sequence[str] = ()
) -> Column:
    """Return a generator expression that unpivots each feature into a row of `VALUE_KEYS`."""
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    numbers = [(name, null_string, col(name)) for name in numeric]
    categories = [(name, col(name), null_double) for name in categorical]
    return explode_records(
        dict(zip(VALUE_KEYS, value)) for value in numbers + categories
    )


def js_divergence(p: Column, q: Column) -> Column:
    """Return the Jensen-Shannon divergence term for a value with probabilities `p` and `q`."""
    return sum(when(x > 0, x * log(2 * x / (p + q))).otherwise(0) for x in (p, q)) / 2


def js_distance(divergence: Column) -> Column:
    return sqrt(greatest(divergence, lit(0.0)))


def normalize_wasserstein(wasserstein: Column, variance: Column) -> Column:
    """Divide a Wasserstein distance by the reference standard deviation."""
    return wasserstein / greatest(sqrt(variance), lit(MIN_STDDEV))


class DistributionComparison:
    """Compare the distributions of `values` in two datasets, for the groups present in both.

    Each dataset is scanned once. Results have one row per group and feature, with the row counts
    `n_reference` and `n_current`.
    """

    def __init__(
        self,
        reference: DataFrame,
        current: DataFrame,
        keys: Sequence[str],
        values: Column,
    ):
        def tag_source(df: DataFrame, is_current: bool) -> DataFrame:
            return df.select(*keys, lit(is_current).alias("_is_current"), values)

        combined = tag_source(reference, False).unionByName(tag_source(current, True))
        self.counts, metrics = checkpoint_with_metrics(
            combined.groupBy(*keys, *VALUE_KEYS).agg(
                count_if(~col("_is_current")).alias("in_reference"),
                count_if("_is_current").alias("in_current"),
            )
        )
        self.size = metrics["rows"]
        self.keys = [*keys, "feature"]
        totals = self.counts.groupBy(*self.keys).agg(
            F.sum("in_reference").alias("n_reference"),
            F.sum("in_current").alias("n_current"),
            expr("try_divide(sum(in_reference * number), sum(in_reference))").alias(
                "mean"
            ),
        )
        self.totals = Lookup.of(
            totals.where("n_reference > 0 AND n_current > 0"), self.keys
        )

    def distances(self) -> DataFrame:
        """Union the `numeric` and `categorical` results, with nulls for inapplicable metrics."""
        return self.numeric().unionByName(self.categorical(), allowMissingColumns=True)

    def numeric(self) -> DataFrame:
        """Compute `ks_distance`, `wasserstein` and `wasserstein_normed` for numeric features."""
        sums = {
            "reference_below": col("in_reference"),
            "current_below": col("in_current"),
        }
        numeric_counts = self.counts.dropna(subset="number")
        steps = with_exclusive_prefix_sums(
            numeric_counts, self.keys, ["number"], sums, size=self.size
        )
        gap_before = expr(
            "abs(reference_below / n_reference - current_below / n_current)"
        )
        gap_after = expr(
            "abs((reference_below + in_reference) / n_reference"
            " - (current_below + in_current) / n_current)"
        )
        offset = col("number") - col("mean")
        # Area between the two CDFs: each value ends one interval and starts the next.
        area = F.abs(F.sum(offset * (gap_before - gap_after)))
        prob = col("in_reference") / col("n_reference")
        return self._per_feature(
            steps,
            ks_distance=F.max(gap_after),
            wasserstein=area,
            wasserstein_normed=normalize_wasserstein(
                area, F.sum(when(prob > 0, prob * offset * offset))
            ),
        )

    def categorical(self) -> DataFrame:
        """Compute `js_distance`, `psi`, `chi2` and the counts of distinct and unseen categories."""
        p = expr("in_reference / n_reference")
        q = expr("in_current / n_current")
        safe_p, safe_q = (
            when(prob > 0, prob).otherwise(ABSENT_VALUE_PROBABILITY) for prob in (p, q)
        )
        chi2_weight = expr(
            "double(n_reference) * n_current / (in_reference + in_current)"
        )
        return self._per_feature(
            self.counts.where(isnull("number")),
            n_values=count("*"),
            n_new_values=count_if(p == 0),
            js_distance=js_distance(F.sum(js_divergence(p, q))),
            psi=F.sum((safe_q - safe_p) * log(safe_q / safe_p)),
            chi2=F.sum((p - q) ** 2 * chi2_weight),
        )

    def _per_feature(self, df: DataFrame, **metrics: Column) -> DataFrame:
        grouped = self.totals.join(df, "inner").groupBy(
            *self.keys, "n_reference", "n_current"
        )
        return grouped.agg(*alias_columns(metrics))


def approx_ks_distance(
    reference: DataFrame, current: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance in one pass, for groups present in both datasets.

    Each CDF is approximated by equal steps at its sketched quantiles. The resulting `ks_estimate`
    is within 0.004 of the exact distance.
    """
    midpoints = ", ".join(f"{(k + 0.5) / SKETCH_STEPS}D" for k in range(SKETCH_STEPS))
    probabilities = expr(f"array({midpoints})")

    def sketch(df: DataFrame, side: str) -> DataFrame:
        quantiles = percentile_approx(value_col, probabilities, SKETCH_ACCURACY)
        return df.groupBy(*keys).agg(
            count("*").alias(f"n_{side}"), quantiles.alias(side)
        )

    def build_cdf_steps(side: str, sign: int) -> Column:
        """Build one CDF step per distinct quantile, weighted by its number of occurrences."""

        def build_step(x: Column, index: Column) -> Column:
            height = sign * (index + 2 - array_position(side, x))
            is_last = ~x.eqNullSafe(get(side, index + 1))
            return when(is_last, struct(*alias_columns({"x": x, "step": height})))

        return array_compact(transform(side, build_step))

    joined = sketch(reference, "reference").join(
        sketch(current, "current").hint("merge"), [*keys]
    )
    group_keys = [*keys, "n_reference", "n_current"]
    signed_steps = concat(
        build_cdf_steps("reference", 1), build_cdf_steps("current", -1)
    )
    steps = joined.select(*group_keys, inline(signed_steps))
    gaps = steps.withColumn(
        "gap", F.sum("step").over(Window.partitionBy(*keys).orderBy("x"))
    )
    return gaps.groupBy(*group_keys).agg(
        (F.max(F.abs("gap")) / SKETCH_STEPS).alias("ks_estimate")
    )
