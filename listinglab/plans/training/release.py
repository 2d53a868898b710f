"""Train, register and export the price models for release."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listinglab.functions.listings import (
    is_modelled_operation,
    has_valid_surface_and_price,
)
from listinglab.functions.statistics import PARITY_TOLERANCE
from listinglab.market import SERVED_FEATURES
from listinglab.models.evaluation import RUN_METRICS, compute_run_metrics
from listinglab.models.exports import ExportStore
from listinglab.models.fitting import fit
from listinglab.models.registry import ModelRegistry
from listinglab.models.spec import Settings
from listinglab.operators.splits import is_train, with_hash_split
from listinglab.plans.store.history import get_historical_features
from listinglab.sources.readers import Source, read_table
from listinglab.sources.workspace import resolve_output_folder, checkpoint_columnar


def prepare_training_listings(listings: DataFrame) -> DataFrame:
    """Filter to listings eligible for training and add a train/test `split` column."""
    return with_hash_split(
        listings.where(has_valid_surface_and_price() & is_modelled_operation())
    )


def build_training_set(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Join labels to features as of `event_timestamp`, then filter and split for training."""
    joined_df = get_historical_features(
        labels.select("id", "event_timestamp", "price_usd"), history
    )
    return checkpoint_columnar(
        prepare_training_listings(joined_df.select("id", *SERVED_FEATURES, "price_usd"))
    )


def train_and_register(
    dataset: DataFrame,
    registry: ModelRegistry,
    settings: Settings,
    tag: str | None = None,
    lowest_version: int = 1,
) -> DataFrame:
    """Fit, evaluate and register one model per operation type, and return their runs.

    `tag` is an idempotency key: training is skipped if models are already registered under it.
    """
    tag = tag or uuid.uuid4().hex
    if not registry.has(tag):
        models = fit(dataset.where(is_train()), candidates=[settings])
        registry.register(
            models, compute_run_metrics(dataset, models), settings, tag, lowest_version
        )
    return registry.runs(tag)


def train_price_models(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    from_history: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and register separate ln(price) models for sales and rentals.

    Labels and features come from `listing_features`, or from `entity_rows` and `feature_updates`
    when `from_history` is set.

    Each run adds a version to the `models` table and retains earlier ones. Returns metrics computed
    on dollar prices, alongside a baseline that always predicts the mean training price.
    """
    registry = ModelRegistry(spark, resolve_output_folder(spark, output_dir))
    if from_history:
        labels, history = (
            read_table(spark, source, n) for n in ("entity_rows", "feature_updates")
        )
    else:
        history = read_table(spark, source, "listing_features")
        labels = history.withColumnRenamed("created_on", "event_timestamp")
    dataset = build_training_set(labels, history)
    runs = train_and_register(dataset, registry, settings).where(col("n_test") > 0)
    metric_cols = (col("metrics")[name].alias(name) for name in RUN_METRICS)
    return runs.select("operation_type", "n_train", "n_test", *metric_cols)


def export_price_models(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    tolerance: float = PARITY_TOLERANCE,
) -> DataFrame:
    """Export the latest registered models, training them first if no registry exists.

    Returns each test row with its category codes and the saved and exported models' predictions.
    The job fails if any pair of predictions differs beyond `tolerance`.
    """
    folder = resolve_output_folder(spark, output_dir)
    registry = ModelRegistry(spark, folder)
    dataset = prepare_training_listings(read_table(spark, source, "listing_features"))
    if not registry.table.exists():
        train_and_register(dataset, registry, Settings())
    return ExportStore(spark, folder).publish(registry.latest(), dataset, tolerance)
