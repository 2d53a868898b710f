"""Resumable end-to-end pipeline from raw advertisements to exported models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from listinglab.functions.reshape import explode_records
from listinglab.market import HOME_REGION, MODELLED_OPERATIONS, ONLINE_END, ONLINE_START
from listinglab.models.exports import ExportStore
from listinglab.models.registry import ModelRegistry
from listinglab.models.spec import Settings
from listinglab.operators.cleaning import CleaningRules
from listinglab.operators.constraints import has_violations
from listinglab.operators.lookup import join_lookup
from listinglab.plans.features.district_price import to_feature_rows, write_features
from listinglab.plans.listings.cleaning import write_listings
from listinglab.plans.store.catalog import upsert_catalog_loads, catalog_table
from listinglab.plans.store.offline import DISTRICT_PRICE_CONSTRAINTS, offline_table
from listinglab.plans.store.online import OnlineTable, filter_created_between
from listinglab.plans.training.release import (
    prepare_training_listings,
    train_and_register,
)
from listinglab.reporting import log_metrics
from listinglab.sources.readers import (
    Source,
    compute_input_fingerprint,
    read_advertisements,
    read_table,
)
from listinglab.sources.tables import Table, output_table
from listinglab.sources.workspace import resolve_output_folder, checkpoint_columnar

# Minimum row count required to train a model for an operation type.
MIN_MODEL_ROWS = 20


def full_rebuild(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    region: str = HOME_REGION,
    start: str = ONLINE_START,
    end: str = ONLINE_END,
    rules: CleaningRules = CleaningRules(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild listings, features, the catalog, both stores and the exported models in one folder.

    Each stage tags its output with a fingerprint of the input rows and options. A restart skips
    stages that already have the tag; changed inputs rebuild everything and add a model version.
    Returns a summary of the output tables for each modelled operation type.
    """
    folder = resolve_output_folder(spark, output_dir)
    listings, features = (
        output_table(spark, folder, name) for name in ("listings", "features")
    )
    offline = offline_table(spark, folder)
    online = OnlineTable(spark, folder)
    registry = ModelRegistry(spark, folder)
    exports = ExportStore(spark, folder)
    options = (region, start, end, rules, settings)
    fingerprint = compute_input_fingerprint(
        spark, source, ["raw_listings", "catalog_loads"], *options
    )
    # Only the latest rebuild can be resumed, because it overwrote the tables of earlier ones.
    is_resumed = listings.last_tag().startswith(fingerprint)
    tag = listings.last_tag() if is_resumed else f"{fingerprint}.{listings.version()}"

    if not listings.has(tag):
        write_listings(read_advertisements(spark, source), listings, region, rules, tag)
    if not features.has(tag):
        write_features(to_feature_rows(listings.read()), features, tag=tag)
    if not catalog_table(spark, folder).has(tag):
        upsert_catalog_loads(read_table(spark, source, "catalog_loads"), folder, tag)
    if not offline.has(tag):
        _load_offline_store(
            features.read(), offline, output_table(spark, folder, "set_aside"), tag
        )
    if not online.has(tag):
        online.rebuild(filter_created_between(offline.read(), start, end), tag)
    if not exports.has(tag):
        dataset = prepare_training_listings(_filter_types_by_min_rows(offline.read()))
        train_and_register(dataset, registry, settings, tag)
        exports.publish(registry.load(tag), dataset, export_id=tag)
    tables_to_count = {
        "n_listings": listings,
        "n_features": offline,
        "n_online": online,
    }
    return _build_summary(tables_to_count, registry.runs(tag), exports.checks.read())


def _filter_types_by_min_rows(df: DataFrame) -> DataFrame:
    row_counts = df.groupBy("operation_type").count()
    eligible_types = row_counts.where(col("count") >= MIN_MODEL_ROWS)
    return join_lookup(df, eligible_types, ["operation_type"], "left_semi")


def _load_offline_store(
    features: DataFrame, offline: Table, quarantine: Table, tag: str
) -> None:
    checked_df = checkpoint_columnar(
        DISTRICT_PRICE_CONSTRAINTS.with_broken_rules(features)
    )
    rejected_count = quarantine.replace(checked_df.where(has_violations()))["rows"]
    valid_df = checked_df.where(~has_violations()).select(
        *DISTRICT_PRICE_CONSTRAINTS.schema
    )
    loaded_count = offline.replace(valid_df, tag)["rows"]
    log_metrics("load_accepted", rows=loaded_count, set_aside=rejected_count)


def _build_summary(
    tables: dict[str, Table], runs: DataFrame, checks: DataFrame
) -> DataFrame:
    input_dfs = [
        *(
            t.read().select("operation_type", lit(1).alias(name))
            for name, t in tables.items()
        ),
        runs.select("operation_type", "version", "metrics.test_mape_pct"),
        checks.select("operation_type", "matches"),
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), input_dfs
    )

    def build_agg_exprs(operation: str) -> dict:
        def col_for_operation(name: str) -> Column:
            return when(col("operation_type") == operation, col(name))

        version = F.max(col_for_operation("version"))
        return {
            "operation_type": operation,
            **{name: count(col_for_operation(name)) for name in tables},
            "test_mape_pct": F.max(col_for_operation("test_mape_pct")),
            "model_version": version,
            "export_matches": when(
                version.isNotNull(), count_if(~col_for_operation("matches")) == 0
            ),
        }

    return combined_df.select(
        explode_records(map(build_agg_exprs, MODELLED_OPERATIONS))
    )
