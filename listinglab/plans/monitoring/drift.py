"""Feature drift detection between training data (reference) and serving traffic (current)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, collect_set, count_if, when

from listinglab.functions.dates import week_start
from listinglab.functions.listings import is_modelled_operation
from listinglab.functions.numbers import is_finite
from listinglab.functions.reshape import alias_columns
from listinglab.market import (
    CATEGORICAL_FEATURES,
    DATASET_DRIFT_SHARE,
    DRIFT_THRESHOLD,
    MODELLED_OPERATIONS,
)
from listinglab.operators.distances import (
    DistributionComparison,
    approx_ks_distance,
    explode_features,
)
from listinglab.operators.period_distances import (
    PeriodComparison,
    to_cdf_steps,
    build_profile,
)
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, read_table
from listinglab.sources.tables import Table, output_table
from listinglab.sources.workspace import (
    checkpoint_with_metrics,
    resolve_output_folder,
    checkpoint_columnar,
)

KEYS = ["operation_type"]
MONITORED_FEATURES = ("surface", *CATEGORICAL_FEATURES)


def build_input_profile(df: DataFrame, keys: Sequence[str] = tuple(KEYS)) -> DataFrame:
    """Profile the three model features, using only rows with a finite surface."""
    return build_profile(df.where(is_finite("surface")), keys, _model_inputs())


def feature_metric(feature: str, metric: Column | str) -> Column:
    """Return an aggregate that selects `metric` for `feature`, assuming one row per feature."""
    value = col(metric) if isinstance(metric, str) else metric
    return F.max(when(col("feature") == feature, value))


def detect_drift(
    reference_df: DataFrame, current_df: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Flag drift per feature for each modelled operation type present in both datasets."""
    datasets = (
        df.where(is_modelled_operation() & is_finite("surface"))
        for df in (reference_df, current_df)
    )
    distances = DistributionComparison(*datasets, KEYS, _model_inputs()).distances()
    is_drifted = _drift_statistic() >= threshold
    drift_share = avg(is_drifted.cast("double")).over(Window.partitionBy(*KEYS))
    drift_columns = {
        "method": when(col("feature") == "surface", "wasserstein").otherwise(
            "jensen_shannon"
        ),
        "statistic": _drift_statistic(),
        "drifted": is_drifted,
        "n_reference": col("n_reference"),
        "n_current": col("n_current"),
        "drift_share": drift_share,
        "dataset_drift": drift_share >= DATASET_DRIFT_SHARE,
    }
    return distances.select(*KEYS, "feature", *alias_columns(drift_columns))


def drift_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Report feature-level and dataset-level drift in serving traffic per operation type.

    Uses normalized Wasserstein distance for surface and Jensen-Shannon distance for categorical
    features. Writes one report per type under `drift_reports`, skipping types without traffic.
    """
    folder = resolve_output_folder(spark, output_dir)
    report, metrics = checkpoint_with_metrics(
        detect_drift(*_read_reference_and_current(spark, source), threshold),
        types=collect_set("operation_type"),
    )
    for operation in metrics["types"]:
        operation_report = report.where(col("operation_type") == operation)
        _report_table(spark, folder, operation.lower()).replace(operation_report)
    skipped = [name for name in MODELLED_OPERATIONS if name not in metrics["types"]]
    log_metrics("drift_report", written=sorted(metrics["types"]), skipped=skipped)
    return report


def fetch_drift_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the stored 'venta' or 'alquiler' report; raise `ValueError` for any other name."""
    return _report_table(spark, output_dir, name).read()


def drift_numeric(
    spark: SparkSession, source: Source, *, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Measure surface drift with exact Kolmogorov-Smirnov (KS) and Wasserstein distances.

    Compares `prediction_logs` with `listing_features` per operation type. KS is the maximum
    absolute difference between the empirical CDFs; Wasserstein is the area between them.
    """
    datasets = (
        df.where(is_finite("surface"))
        for df in _read_reference_and_current(spark, source)
    )
    distances = DistributionComparison(
        *datasets, KEYS, explode_features(numeric=["surface"])
    ).numeric()
    flags = {
        "ks_drifted": col("ks_distance") >= threshold,
        "wasserstein_drifted": col("wasserstein_normed") >= threshold,
    }
    return distances.drop("feature").withColumns(flags)


def drift_categorical(
    spark: SparkSession, source: Source, *, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Measure drift in the district and property type distributions.

    Compares `prediction_logs` with `listing_features` per operation type, using Jensen-Shannon
    distance, population stability index and chi-squared. Only Jensen-Shannon determines `drifted`.
    """
    features = explode_features(categorical=CATEGORICAL_FEATURES)
    distances = DistributionComparison(
        *_read_reference_and_current(spark, source), KEYS, features
    ).categorical()
    flagged = distances.withColumn("drifted", col("js_distance") >= threshold)
    return flagged.drop("n_reference", "n_current")


def drift_by_week(
    spark: SparkSession, source: Source, *, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute drift for each week of traffic to show when it began.

    Weeks start on Monday. Each week of `prediction_logs` is compared independently with all of
    `listing_features`, using the same distance metrics as `drift_report`.
    """
    reference_df, current_df = _read_reference_and_current(spark, source)
    keys = [*KEYS, "week_start"]
    weekly_profile = build_input_profile(
        current_df.withColumn("week_start", week_start("requested_at")), keys
    )
    reference_cdf = checkpoint_columnar(
        to_cdf_steps(build_input_profile(reference_df), KEYS)
    )
    comparison = PeriodComparison(reference_cdf, weekly_profile, KEYS, "week_start")
    distances = comparison.distances_with_wasserstein()
    n_drifted = count_if(_drift_statistic() >= threshold)
    return distances.groupBy(*keys, "n_current").agg(
        *(
            feature_metric(name, _drift_statistic()).alias(f"{name}_distance")
            for name in MONITORED_FEATURES
        ),
        n_drifted.cast("int").alias("n_drifted"),
        (n_drifted / len(MONITORED_FEATURES) >= DATASET_DRIFT_SHARE).alias(
            "dataset_drift"
        ),
    )


def approx_drift_numeric(
    spark: SparkSession, source: Source, *, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Estimate surface drift per district to identify which districts are affected.

    Returns the approximate Kolmogorov-Smirnov distance for each operation type and district present
    in both `listing_features` and `prediction_logs`, scanning each table once.
    """
    datasets = (
        df.where(is_finite("surface"))
        for df in _read_reference_and_current(spark, source)
    )
    estimates = approx_ks_distance(*datasets, [*KEYS, "district"], "surface")
    return estimates.withColumn("drifted", col("ks_estimate") >= threshold)


def _read_reference_and_current(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Read the training data (reference) and the prediction logs (current)."""
    reference_df = read_table(spark, source, "listing_features")
    return reference_df, read_table(spark, source, "prediction_logs")


def _model_inputs() -> Column:
    return explode_features(["surface"], CATEGORICAL_FEATURES)


def _drift_statistic() -> Column:
    return coalesce("wasserstein_normed", "js_distance")


def _report_table(spark: SparkSession, folder: str, name: str) -> Table:
    if name not in map(str.lower, MODELLED_OPERATIONS):
        raise ValueError(f"there is no drift report named {name!r}")
    return output_table(spark, folder, f"drift_reports/{name}")
