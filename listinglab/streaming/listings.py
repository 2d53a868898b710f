"""Streaming jobs that clean new listings and update their online features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from listinglab.market import DISTRICT_PRICE, HOME_REGION
from listinglab.operators.cleaning import (
    CleaningRules,
    centroid_aggregates,
    fill_coordinates,
    is_accepted,
)
from listinglab.operators.lookup import Lookup
from listinglab.plans.store.ingest import get_or_fit_price_bounds, validate_new_listings
from listinglab.plans.store.online import OnlineTable
from listinglab.sources.readers import Source, read_table
from listinglab.sources.schemas import NEW_LISTINGS_SCHEMA, to_ddl
from listinglab.sources.tables import Table, output_table
from listinglab.sources.workspace import checkpoint, resolve_output_folder
from listinglab.streaming.runner import StreamConfig

VALIDATED_LISTINGS_SCHEMA = {
    **NEW_LISTINGS_SCHEMA,
    "surface": "double",
    "price_usd": "double",
    "status": "string",
}


def stream_materialize_incremental(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Upsert the `feature_updates` stream into the online table, keeping the latest row per id.

    Each micro-batch writes only the listings it contains. Late rows are still applied if their id
    is new or the stored row is older.
    """
    folder = resolve_output_folder(spark, output_dir)
    online_table = OnlineTable(spark, folder)
    pacing.run(
        pacing.arrivals(spark, source, "feature_updates"),
        online_table.push,
        online_table,
    )
    return online_table.read().drop(DISTRICT_PRICE)


def stream_clean_new_listings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    region: str = HOME_REGION,
    rules: CleaningRules = CleaningRules(),
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Clean the `new_listings` stream into `arrived_listings`; route rejects to `arrived_rejects`.

    Price bounds and district centroids are fitted once on historical data and persisted, so the
    result for a row does not depend on the other rows in its micro-batch.
    """
    folder = resolve_output_folder(spark, output_dir)
    price_bounds = get_or_fit_price_bounds(
        read_table(spark, source, "listing_features"), folder, rules
    )
    centroids = _get_or_fit_district_centroids(
        read_table(spark, source, "raw_listings"), folder, region
    )
    listings_table, rejects_table = (
        Table(spark, f"{folder}/{name}", to_ddl(VALIDATED_LISTINGS_SCHEMA))
        for name in ("arrived_listings", "arrived_rejects")
    )

    def clean_batch(batch_df: DataFrame, batch_tag: str) -> None:
        validated_df = validate_new_listings(checkpoint(batch_df), price_bounds, rules)
        listings_table.append(
            fill_coordinates(validated_df.where(is_accepted()), centroids), batch_tag
        )
        rejects_table.append(validated_df.where(~is_accepted()), batch_tag)

    stream_df = pacing.arrivals(spark, source, "new_listings")
    pacing.run(pacing.first_arrivals(stream_df, "row_id"), clean_batch, rejects_table)
    return (
        listings_table.read()
        .unionByName(rejects_table.read())
        .select(
            "row_id",
            "id",
            "district",
            "operation_type",
            "status",
            "surface",
            "price_usd",
            "lat",
            "lon",
        )
    )


def _get_or_fit_district_centroids(
    raw_df: DataFrame, folder: str, region: str
) -> Lookup:
    table = output_table(raw_df.sparkSession, folder, "district_centres")
    if not table.exists():
        region_df = raw_df.where((col("l2") == region) & isnotnull("l4"))
        table.replace(
            region_df.groupBy(col("l4").alias("district")).agg(*centroid_aggregates())
        )
    return Lookup.of(table.read(), ["district"])
