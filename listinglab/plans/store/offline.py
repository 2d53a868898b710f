"""The offline table `offline_features`: one validated row per listing, including its label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, find_in_set, lit, when

from listinglab.functions.listings import has_valid_surface_and_price
from listinglab.functions.reshape import explode_records
from listinglab.market import DISTRICT_PRICE
from listinglab.operators.constraints import (
    ConstraintError,
    Constraints,
    has_violations,
)
from listinglab.operators.lookup import Lookup
from listinglab.operators.target_encoding import DistrictPriceEncoder
from listinglab.operators.versions import latest_per_key, resolve_upserts
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, is_table_provided, read_table
from listinglab.sources.schemas import LISTING_FEATURES_SCHEMA
from listinglab.sources.tables import Table, output_table
from listinglab.sources.workspace import checkpoint

CONSTRAINTS = Constraints(LISTING_FEATURES_SCHEMA, "id")
DISTRICT_PRICE_CONSTRAINTS = Constraints(
    {**LISTING_FEATURES_SCHEMA, DISTRICT_PRICE: "double"}, "id"
)


def offline_table(spark: SparkSession, output_dir: str | None) -> Table:
    return output_table(spark, output_dir, "offline_features")


def overwrite_features(table: Table, df: DataFrame) -> None:
    """Overwrite the table with `df`, or raise `ConstraintError` and leave it unchanged."""
    constraints = (
        DISTRICT_PRICE_CONSTRAINTS if DISTRICT_PRICE in df.columns else CONSTRAINTS
    )
    constraints.enforce(df)
    log_metrics("load_accepted", **table.replace(df.select(*constraints.schema)))


def get_latest_complete_updates(updates: DataFrame) -> DataFrame:
    """Return the latest complete feature update for each listing."""
    complete = updates.where(CONSTRAINTS.is_complete()).select(
        "update_id", *LISTING_FEATURES_SCHEMA
    )
    return latest_per_key(complete, ["id"], ["created_on", "update_id"]).drop(
        "update_id"
    )


def read_offline_listings(offline: Table, source: Source) -> DataFrame:
    """Read the offline table, initializing it from `listing_features` if it does not exist."""
    if not offline.exists():
        offline.replace(read_table(offline.spark, source, "listing_features"))
    return offline.read()


def upsert_offline_features(
    offline: Table, existing: DataFrame, incoming: DataFrame, input_count: int
) -> tuple[DataFrame, dict]:
    """Upsert `incoming` into the offline table, writing only new or changed rows.

    `input_count` is the batch size before filtering and deduplication. If the table has a district
    price column, it is derived from the `existing` listings. Returns the merged table, with the
    `action` for each incoming row, and the inserted, updated and ignored counts.
    """
    action_metrics = {
        name: count_if(col("action") == name) for name in ("inserted", "updated")
    }
    upserts = resolve_upserts(
        existing, incoming.select(*LISTING_FEATURES_SCHEMA), "id", "created_on"
    )
    upserts = Lookup.of(upserts, ["id"], **action_metrics)
    counts = {name: upserts.figures[name] for name in action_metrics}
    if any(counts.values()):
        changed = upserts.entries.where("action <> 'unchanged'")
        if DISTRICT_PRICE in existing.columns:
            other_listings = upserts.join(
                existing.where(has_valid_surface_and_price()), "left_anti"
            )
            changed = DistrictPriceEncoder.fit(other_listings).encode(changed)
        offline.amend(changed.select(*existing.columns), "id")
    merged = upserts.part(upserts.entries.select("id", "action")).join(offline.read())
    return merged, {**counts, "ignored": input_count - sum(counts.values())}


def replace_feature_table(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the offline table (initialized from `listing_features`) with `feature_updates`.

    A null or a duplicate id rejects the entire load. The job then logs the violations and retries
    with each listing's latest complete row, or raises `ConstraintError` if `strict` is set.
    """
    table = offline_table(spark, output_dir)
    if not table.exists() and is_table_provided(source, "listing_features"):
        table.replace(read_table(spark, source, "listing_features"))
    updates = read_table(spark, source, "feature_updates")
    try:
        overwrite_features(table, updates)
    except ConstraintError as error:
        log_metrics("load_refused", **error.violations)
        if strict:
            raise
        overwrite_features(table, checkpoint(get_latest_complete_updates(updates)))
    return table.read()


def feature_constraint_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count violations of each table constraint, treating `feature_updates` as a single load.

    Writes every row with its `broken_rules` to `checked_load`, partitioned by `verdict`
    ('offending' or 'conforming').
    """
    validated = CONSTRAINTS.with_broken_rules(
        read_table(spark, source, "feature_updates")
    )
    table = output_table(spark, output_dir, "checked_load")
    write_metrics = table.replace(
        validated.withColumn(
            "verdict", when(has_violations(), "offending").otherwise("conforming")
        ),
        partition_by="verdict",
        offending=count_if(has_violations()),
    )
    log_metrics("feature_constraint_report", **write_metrics)

    def build_metrics(rule: str) -> dict:
        rule_type, column = rule.split(":")
        violations = count_if(find_in_set(lit(rule), "broken_rules") > 0)
        return {
            "rule": rule_type,
            "column_name": column,
            "violations": violations,
            "n_rows": count("*"),
            "passed": violations == 0,
        }

    return table.read().select(explode_records(map(build_metrics, CONSTRAINTS.rules)))


def upsert_feature_rows(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert `feature_updates` into the offline table, ignoring incomplete and stale rows.

    Returns the merged table with the `action` applied to each listing.
    """
    table = offline_table(spark, output_dir)
    updates = read_table(spark, source, "feature_updates")
    existing = read_offline_listings(table, source)
    incoming = get_latest_complete_updates(updates)
    merged, counts = upsert_offline_features(table, existing, incoming, updates.count())
    log_metrics("upsert_feature_rows", **counts)
    return merged.select(*LISTING_FEATURES_SCHEMA, "action").fillna(
        {"action": "unchanged"}
    )
