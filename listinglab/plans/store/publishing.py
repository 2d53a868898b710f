"""Publish features to the offline and online stores and audit their consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    find_in_set,
    isnotnull,
    isnull,
    lit,
    when,
)

from listinglab.functions.numbers import nullify_nans
from listinglab.market import ONLINE_END, ONLINE_START, STORED_FEATURES
from listinglab.operators.target_encoding import with_district_price
from listinglab.plans.store.history import get_historical_features
from listinglab.plans.store.offline import overwrite_features, offline_table
from listinglab.plans.store.online import (
    OnlineTable,
    to_serving_rows,
    filter_created_between,
)
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, read_priced_listings, read_table
from listinglab.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_folder,
)

CONSISTENCY_STATUSES = (
    "missing",
    "orphaned",
    "stale",
    "ahead",
    "mismatch",
    "consistent",
)


def publish_feature_store(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    start: str = ONLINE_START,
    end: str = ONLINE_END,
) -> DataFrame:
    """Overwrite both stores with all five features, including district price, and query them.

    The offline table holds the priced `listing_features` with their label. The online table holds
    those created from `start` to `end`, without the label. Returns one lookup result per `store`
    and distinct (id, event_timestamp) in `entity_rows`: point-in-time values from the offline
    store and current values from the online store.
    """
    folder = resolve_output_folder(spark, output_dir)
    offline = offline_table(spark, folder)
    online = OnlineTable(spark, folder)
    overwrite_features(
        offline, with_district_price(read_priced_listings(spark, source))
    )
    key_count = online.rebuild(filter_created_between(offline.read(), start, end))
    log_metrics("publish_feature_store", online_keys=key_count)

    entity_df = read_table(spark, source, "entity_rows").select("id", "event_timestamp")
    entity_df = checkpoint(entity_df.dropna().distinct())
    online_df = online.read().withColumnRenamed("created_on", "feature_time")
    results_by_store = {
        "offline": get_historical_features(
            entity_df, offline.read(), features=STORED_FEATURES
        ),
        "online": entity_df.join(online_df, "id", "left"),
    }
    result_cols = (
        isnotnull("feature_time").alias("found"),
        "feature_time",
        *STORED_FEATURES,
    )
    return DataFrame.union(
        *(
            df.withColumn("store", lit(store)).select(
                *entity_df.columns, "store", *result_cols
            )
            for store, df in results_by_store.items()
        )
    )


def audit_written_stores(
    spark: SparkSession,
    source: Source,
    *,
    store_dir: str | None = None,
    start: str = ONLINE_START,
    end: str = ONLINE_END,
) -> DataFrame:
    """Reconcile the online table against the offline table and return a status per listing.

    Both are read from `store_dir` (default: the source folder) and left unchanged. A listing's
    expected record is its latest offline row from `start` to `end`. Its `status` is the first match
    among 'missing' (offline only), 'orphaned' (online only), 'stale', 'ahead', 'mismatch' and
    'consistent'.
    """
    folder = store_dir or str(source)
    offline_df = offline_table(spark, folder).read()
    features = sorted(set(STORED_FEATURES) & set(offline_df.columns))
    expected_df = to_serving_rows(filter_created_between(offline_df, start, end)).alias(
        "due"
    )
    online_df = nullify_nans(OnlineTable(spark, folder).read()).alias("served")
    offline_time = col("due.created_on")
    online_time = col("served.created_on")
    diff_exprs = (
        when(expr(f"NOT due.{name} <=> served.{name}"), name) for name in features
    )
    is_in_both = isnotnull(offline_time) & isnotnull(online_time)
    differing_features = when(is_in_both, concat_ws(",", *diff_exprs))
    conditions = (
        isnull(online_time),
        isnull(offline_time),
        online_time < offline_time,
        online_time > offline_time,
        differing_features != "",
        lit(True),
    )
    audit_df, metrics = checkpoint_with_metrics(
        expected_df.join(online_df, "id", "full").select(
            "id",
            coalesce(*map(when, conditions, CONSISTENCY_STATUSES)).alias("status"),
            offline_time.alias("offline_time"),
            online_time.alias("online_time"),
            differing_features.alias("differing_features"),
        ),
        **{
            status: count_if(col("status") == status) for status in CONSISTENCY_STATUSES
        },
        **{
            f"{name}_differs": count_if(
                find_in_set(lit(name), "differing_features") > 0
            )
            for name in features
        },
    )
    log_metrics("audit_written_stores", **metrics)
    return audit_df
