"""Retrain the price models on recent market data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    sort_array,
    when,
)

from listinglab.functions.dates import timestamp_literal
from listinglab.functions.statistics import RegressionMetrics
from listinglab.market import DRIFT_THRESHOLD, HELD_OUT_MONTH
from listinglab.models.evaluation import RUN_METRICS
from listinglab.models.registry import ModelRegistry, get_latest_runs
from listinglab.models.spec import NAIVE, PREDICTED, Settings
from listinglab.operators.cleaning import CleaningRules
from listinglab.operators.lookup import join_lookup
from listinglab.operators.splits import is_test
from listinglab.plans.monitoring.drift import drift_report
from listinglab.plans.store.ingest import ingest_new_listings
from listinglab.plans.training.release import (
    prepare_training_listings,
    train_and_register,
)
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, compute_input_fingerprint, read_table
from listinglab.sources.workspace import checkpoint_with_metrics, resolve_output_folder

GROUP_KEYS = ["operation_type"]


def retrain_after_merge(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    rules: CleaningRules = CleaningRules(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Merge `new_listings` into the store, retrain, and compare the new and previous versions.

    An empty registry is initialized with a version trained on `listing_features`. Both versions are
    evaluated on the same held-out rows of the batch. The run is tagged with the batch fingerprint,
    so restarts are idempotent: no row is merged twice and no version is registered twice.
    """
    folder = resolve_output_folder(spark, output_dir)
    registry = ModelRegistry(spark, folder)
    tag = compute_input_fingerprint(spark, source, ["new_listings"], rules, settings)
    if not registry.table.exists():
        existing_df = prepare_training_listings(
            read_table(spark, source, "listing_features")
        )
        train_and_register(existing_df, registry, settings)
    merged_df = prepare_training_listings(
        ingest_new_listings(spark, source, folder, rules=rules)
    )
    train_and_register(merged_df, registry, settings, tag, lowest_version=2)

    models = registry.load_with_predecessors(tag)
    keys = [*GROUP_KEYS, "version"]
    predictions = models.predict(merged_df.where(is_test() & (col("origin") == "new")))
    scores = predictions.groupBy(*keys).agg(
        count("*").alias("n_test"),
        RegressionMetrics.of(PREDICTED).mape_pct.alias("mape_pct"),
        RegressionMetrics.of(NAIVE).mape_pct.alias("naive_mape_pct"),
    )
    return (
        models.trees.select(*keys, "n_train")
        .join(scores, keys, "left")
        .fillna({"n_test": 0})
    )


def retrain_on_drift(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    threshold: float = DRIFT_THRESHOLD,
    rules: CleaningRules = CleaningRules(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Check serving traffic for drift and retrain only the operation types that drifted.

    New versions are trained on the store with `new_listings` merged in. Returns one row per checked
    type with its drift results and, if retrained, the new version and its test metrics. Without
    drift nothing is merged or trained, and the same batch never registers a version twice.
    """
    folder = resolve_output_folder(spark, output_dir)
    registry = ModelRegistry(spark, folder)
    drifted_features = sort_array(collect_list(when(col("drifted"), col("feature"))))
    drift_df, drift_metrics = checkpoint_with_metrics(
        drift_report(spark, source, folder, threshold=threshold)
        .groupBy(*GROUP_KEYS, "drift_share", "dataset_drift")
        .agg(array_join(drifted_features, ",").alias("drifted_features")),
        types=collect_set(when(col("dataset_drift"), col("operation_type"))),
    )
    drifted_types = sorted(drift_metrics["types"])
    tag = compute_input_fingerprint(
        spark, source, ["new_listings"], rules, settings, drifted_types
    )
    if drifted_types and not registry.has(tag):
        merged_df = ingest_new_listings(spark, source, folder, rules=rules)
        dataset = prepare_training_listings(
            merged_df.where(col("operation_type").isin(drifted_types))
        )
        train_and_register(dataset, registry, settings, tag)
    log_metrics("retrain_on_drift", retrained=drifted_types)

    metric_names = ("test_r2", "test_mape_pct", "naive_mean_mape_pct")
    return drift_df.join(registry.runs(tag), GROUP_KEYS, "left").select(
        *drift_df.columns,
        isnotnull("version").alias("retrained"),
        col("version").alias("model_version"),
        "n_train",
        "n_test",
        *(col("metrics")[name].alias(name) for name in metric_names),
    )


def retrained_model_overview(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    month: str = HELD_OUT_MONTH,
    train: bool = True,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train on listings before `month`, retrain on all, and return each type's latest version.

    Versions and run metrics are read only from the persisted registry. With `train=False` the job
    is read-only, so it can also report on models that other jobs registered in the folder.
    """
    registry = ModelRegistry(spark, resolve_output_folder(spark, output_dir))
    if train:
        listings = prepare_training_listings(
            read_table(spark, source, "listing_features")
        )
        for dataset in (
            listings.where(col("created_on") < timestamp_literal(f"{month}-01")),
            listings,
        ):
            test_types = dataset.where(is_test()).select(*GROUP_KEYS).distinct()
            train_and_register(
                join_lookup(dataset, test_types, GROUP_KEYS, "left_semi"),
                registry,
                settings,
            )
    metric_cols = (col("metrics")[name].alias(name) for name in RUN_METRICS)
    return get_latest_runs(registry.runs()).select(*GROUP_KEYS, "version", *metric_cols)
