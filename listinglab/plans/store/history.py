"""Point-in-time feature retrieval that prevents future values from leaking into training."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    when,
)

from listinglab.functions.dates import timestamp_literal
from listinglab.functions.numbers import nullify_nans
from listinglab.functions.reshape import explode_records
from listinglab.market import ONLINE_END, ONLINE_START, SERVED_FEATURES
from listinglab.operators.as_of import as_of_join
from listinglab.plans.store.offline import offline_table
from listinglab.plans.store.online import validate_feature_names
from listinglab.reporting import check_row_count
from listinglab.sources.readers import Source, read_table
from listinglab.sources.tables import output_table


def get_historical_features(
    entities: DataFrame,
    history: DataFrame,
    ttl_days: float = 0,
    features: Sequence[str] = SERVED_FEATURES,
) -> DataFrame:
    """Join each entity row to the features for its `id` as of its `event_timestamp`.

    `status` is 'missing' if there is no match, 'expired' if the match is older than `ttl_days`
    (only `feature_time` is populated), and 'fresh' otherwise. A TTL of 0 disables expiry.
    """
    if ttl_days < 0:
        raise ValueError("the time to live cannot be negative")
    update_id = (
        col("update_id")
        if "update_id" in history.columns
        else lit(0).alias("update_id")
    )
    versions = nullify_nans(history.select("id", "created_on", update_id, *features))
    joined = as_of_join(
        entities,
        versions,
        ["id"],
        "event_timestamp",
        "created_on",
        tie_break="update_id",
    )

    feature_time = col("match.created_on")
    ttl = make_dt_interval(secs=lit(ttl_days * 24 * 3600))
    is_expired = lit(ttl_days > 0) & (feature_time + ttl < col("event_timestamp"))
    status = (
        when(isnull("match"), "missing").when(is_expired, "expired").otherwise("fresh")
    )
    return joined.select(
        *entities.columns,
        status.alias("status"),
        feature_time.alias("feature_time"),
        *(when(~is_expired, col(f"match.{name}")).alias(name) for name in features),
    )


def point_in_time_join(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    features: Sequence[str] = SERVED_FEATURES,
    store_dir: str | None = None,
) -> DataFrame:
    """Join labelled rows to their features as of event time and write `training_frame`.

    Each row of `entity_rows` gets the latest `feature_updates` row for its id at or before the
    event, or nulls if there is none. If `store_dir` is set, features come from its offline table
    instead. The job fails if the join changes the row count.
    """
    validate_feature_names(features, bool(store_dir))
    if store_dir:
        history = offline_table(spark, store_dir).read()
    else:
        history = read_table(spark, source, "feature_updates")
    entities = nullify_nans(read_table(spark, source, "entity_rows"))
    joined = get_historical_features(entities, history, features=features)
    table = output_table(spark, output_dir, "training_frame")
    write_metrics = table.replace(joined.drop("status"))
    check_row_count("point_in_time_join", write_metrics["rows"], entities.count())
    return table.read()


def point_in_time_join_ttl(
    spark: SparkSession, source: Source, *, ttl_days: float = 30.0
) -> DataFrame:
    """Fetch historical features with a TTL, marking rows 'fresh', 'expired' or 'missing'.

    Like `point_in_time_join`, but features older than `ttl_days` are set to null. Their
    `feature_time` is still returned.
    """
    entities = read_table(spark, source, "entity_rows").select("id", "event_timestamp")
    return get_historical_features(
        entities, read_table(spark, source, "feature_updates"), ttl_days
    )


def store_consistency(
    spark: SparkSession,
    source: Source,
    *,
    start: str = ONLINE_START,
    end: str = ONLINE_END,
) -> DataFrame:
    """Check that each feature in the offline and online stores matches the source table.

    The online store serves values as of `end` and excludes updates before `start`, so a single
    as-of join with two lookups per listing covers both stores.
    """
    as_of_times = {"offline": col("created_on"), "online": timestamp_literal(end)}
    entities = nullify_nans(read_table(spark, source, "listing_features")).select(
        "id",
        struct(*SERVED_FEATURES).alias("expected"),
        explode_records(
            {"store": store, "event_timestamp": time}
            for store, time in as_of_times.items()
        ),
    )
    retrieved = get_historical_features(
        entities, read_table(spark, source, "feature_updates")
    )
    found_by_store = {
        "offline": isnotnull("feature_time"),
        "online": (col("feature_time") >= timestamp_literal(start)).eqNullSafe(True),
    }

    def build_metrics(store: str, feature: str) -> dict:
        is_target_store = col("store") == store
        is_found = found_by_store[store]
        is_mismatch = ~col(feature).eqNullSafe(col(f"expected.{feature}"))
        return {
            "store": store,
            "feature": feature,
            "n_compared": count_if(is_target_store & is_found),
            "n_missing": count_if(is_target_store & ~is_found),
            "n_mismatches": count_if(is_target_store & is_found & is_mismatch),
        }

    report = retrieved.select(
        explode_records(starmap(build_metrics, product(as_of_times, SERVED_FEATURES)))
    )
    return report.withColumn("consistent", col("n_missing") + col("n_mismatches") == 0)
