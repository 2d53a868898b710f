"""Ingest manually collected listings into the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, when

from listinglab.functions.dates import iso_date_to_timestamp
from listinglab.functions.listings import with_surface_and_price
from listinglab.functions.numbers import nullify_non_finite
from listinglab.operators.cleaning import REJECTION_REASONS, CleaningRules, is_accepted
from listinglab.operators.lookup import Lookup
from listinglab.operators.versions import latest_per_key
from listinglab.plans.store.offline import (
    upsert_offline_features,
    offline_table,
    read_offline_listings,
)
from listinglab.plans.store.online import OnlineTable
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, read_table
from listinglab.sources.schemas import LISTING_FEATURES_SCHEMA
from listinglab.sources.tables import output_table
from listinglab.sources.workspace import resolve_output_folder

# Offline table requirements, checked in addition to the cleaning rules.
STORE_REJECTION_REASONS = ("no_id", "no_property_type", "bad_date")


def get_or_fit_price_bounds(
    history: DataFrame, folder: str, rules: CleaningRules
) -> Lookup:
    """Load `price_bounds`, or fit it once on `history` so bounds stay fixed across batches."""
    table = output_table(history.sparkSession, folder, "price_bounds")
    if table.exists():
        return Lookup.of(table.read(), ["operation_type"])
    bounds = rules.fit_bounds(history)
    table.replace(bounds.entries)
    return bounds


def validate_new_listings(
    batch: DataFrame, bounds: Lookup, rules: CleaningRules
) -> DataFrame:
    """Add `surface`, `price_usd` and the cleaning `status` to rows of `new_listings`."""
    normalized = with_surface_and_price(nullify_non_finite(batch), rules.pen_per_usd)
    return rules.with_status(normalized, bounds)


def ingest_new_listings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Clean `new_listings` using historical price bounds and upsert them into the store.

    Writes rejected rows to `rejected_listings` with their reason, and pushes only new or changed
    rows to the online table. Returns the offline table with the `origin` of each row.
    """
    folder = resolve_output_folder(spark, output_dir)
    offline = offline_table(spark, folder)
    online = OnlineTable(spark, folder)
    existing = read_offline_listings(offline, source)
    bounds = get_or_fit_price_bounds(existing, folder, rules)
    batch = read_table(spark, source, "new_listings")
    validated = _apply_store_rules(validate_new_listings(batch, bounds, rules))
    _write_rejected_listings(validated.where(~is_accepted()).distinct(), folder)

    accepted = validated.where(is_accepted()).withColumn(
        "created_on", iso_date_to_timestamp("created_on")
    )
    versions = accepted.select("row_id", *LISTING_FEATURES_SCHEMA)
    incoming = latest_per_key(versions, ["id"], ["created_on", "row_id"])
    # A previous run may have stopped between the offline merge and the online push.
    online.catch_up(offline)
    merged, counts = upsert_offline_features(offline, existing, incoming, batch.count())
    log_metrics("ingest_new_listings", **counts, pushed=online.catch_up(offline))
    origin = when(isnotnull("action"), "new").otherwise("stored")
    return merged.select(*LISTING_FEATURES_SCHEMA, origin.alias("origin"))


def _apply_store_rules(validated: DataFrame) -> DataFrame:
    required = (col("id"), col("property_type"), iso_date_to_timestamp("created_on"))
    reasons = (
        when(column.isNull(), reason)
        for column, reason in zip(required, STORE_REJECTION_REASONS)
    )
    return validated.withColumn("status", coalesce(*reasons, "status"))


def _write_rejected_listings(rejected: DataFrame, folder: str) -> None:
    reason_counts = {
        r: count_if(col("status") == r)
        for r in (*STORE_REJECTION_REASONS, *REJECTION_REASONS)
    }
    table = output_table(rejected.sparkSession, folder, "rejected_listings")
    log_metrics("rejected_listings", **table.replace(rejected, **reason_counts))
