"""The online table: the latest features for each listing, keyed by id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from listinglab.functions.dates import timestamp_literal
from listinglab.functions.numbers import nullify_nans
from listinglab.functions.sorting import nulls_last
from listinglab.market import (
    DISTRICT_PRICE,
    ONLINE_END,
    ONLINE_START,
    SERVED_FEATURES,
    STORED_FEATURES,
)
from listinglab.operators.versions import latest_per_key
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, read_table
from listinglab.sources.schemas import FEATURE_UPDATES_SCHEMA, to_ddl
from listinglab.sources.tables import WRITE_NUMBER, KeyedTable, Table
from listinglab.sources.workspace import resolve_output_folder

ONLINE_FEATURES_SCHEMA = {
    **{
        name: FEATURE_UPDATES_SCHEMA[name]
        for name in ("id", "created_on", *SERVED_FEATURES, "update_id")
    },
    DISTRICT_PRICE: "double",
}


def get_latest_features(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest row for each listing.

    Timestamp ties are broken by the highest `update_id`. A row with a null `update_id` comes
    directly from the offline table and takes precedence in a tie.
    """
    order_by = ["created_on", *nulls_last("update_id"), *tie_breakers]
    return latest_per_key(df.dropna(subset=["id", "created_on"]), ["id"], order_by)


def filter_created_between(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.where(
        col("created_on").between(timestamp_literal(start), timestamp_literal(end))
    )


class OnlineTable(KeyedTable):
    """The `online_features` table. Late-arriving older rows never overwrite newer ones."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            f"{folder}/online_features",
            lambda df: get_latest_features(df, WRITE_NUMBER),
            to_ddl(ONLINE_FEATURES_SCHEMA),
        )

    def push(self, df: DataFrame, tag: str | None = None) -> int:
        """Upsert the latest row for each listing in `df` and return the number of listings."""
        return self.upsert(to_serving_rows(df), tag)["rows"]

    def rebuild(self, df: DataFrame, tag: str | None = None) -> int:
        """Like `push`, but overwrite the table, removing listings that are not in `df`."""
        return self.replace(to_serving_rows(df), tag)["rows"]

    def catch_up(self, offline: Table) -> int:
        """Push the rows changed by the last merge into `offline`, unless already pushed."""
        write_number, changed = offline.last_amendment() or (0, None)
        return self.push(changed, f"merge-{write_number}") if write_number else 0


def to_serving_rows(df: DataFrame) -> DataFrame:
    """Return the latest row for each listing in the online schema, which excludes the label."""
    missing_columns = {"update_id", DISTRICT_PRICE}.difference(df.columns)
    aligned = df.withColumns(
        {name: lit(None).cast(ONLINE_FEATURES_SCHEMA[name]) for name in missing_columns}
    )
    return get_latest_features(nullify_nans(aligned.select(*ONLINE_FEATURES_SCHEMA)))


def validate_feature_names(features: Sequence[str], is_materialized: bool) -> None:
    """Reject unknown feature names. The derived feature requires a materialized store."""
    if unknown := set(features) - set(
        STORED_FEATURES if is_materialized else SERVED_FEATURES
    ):
        raise ValueError(f"the store does not serve {sorted(unknown)}")


def materialize_online_store(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    start: str = ONLINE_START,
    end: str = ONLINE_END,
) -> DataFrame:
    """Push each listing's latest features from `start` to `end`, inclusive, to the online table.

    Reads `feature_updates`, breaking timestamp ties by the highest `update_id`. Listings with no
    updates in the range are unchanged, and the label is never served. Returns the
    `online_features` table.
    """
    online = OnlineTable(spark, resolve_output_folder(spark, output_dir))
    is_initial_load = not online.exists()
    pushed_count = online.push(
        filter_created_between(read_table(spark, source, "feature_updates"), start, end)
    )
    online_features = online.read().drop("update_id", DISTRICT_PRICE)
    key_count = pushed_count if is_initial_load else online_features.count()
    log_metrics("materialize_online_store", keys_pushed=pushed_count, keys=key_count)
    return online_features


def online_lookup(
    spark: SparkSession,
    source: Source,
    *,
    features: Sequence[str] = ("district", "surface"),
    store_dir: str | None = None,
) -> DataFrame:
    """Fetch `features` for every listing in `entity_rows`; `found` indicates a match.

    Reads the online table in `store_dir` if set. Otherwise derives the values from the feature
    history, as `materialize_online_store` would.
    """
    validate_feature_names(features, bool(store_dir))
    if store_dir:
        table = OnlineTable(spark, store_dir)
        if not table.exists():
            raise FileNotFoundError(f"no features have been pushed to {table.path}")
        online_features = table.read()
    else:
        history = read_table(spark, source, "feature_updates")
        history = nullify_nans(
            history.select("id", "created_on", "update_id", *features)
        )
        online_features = get_latest_features(
            filter_created_between(history, ONLINE_START, ONLINE_END)
        )
    entity_ids = (
        read_table(spark, source, "entity_rows").select("id").dropna().distinct()
    )
    return entity_ids.join(online_features, "id", "left").select(
        "id",
        isnotnull("created_on").alias("found"),
        col("created_on").alias("feature_time"),
        *features,
    )
