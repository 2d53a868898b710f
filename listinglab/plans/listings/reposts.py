"""Deduplication of reposts: advertisements with the same content under a new id or date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
    when,
    zeroifnull,
)

from listinglab.functions.hashing import fingerprint
from listinglab.functions.numbers import nullify_non_finite
from listinglab.functions.reshape import alias_columns
from listinglab.functions.sorting import SortOrder, nulls_last, sort_key
from listinglab.market import HOME_REGION
from listinglab.operators.duplicates import count_duplicates, deduplicate_keep_first
from listinglab.operators.lookup import Lookup, null_safe_join
from listinglab.operators.ordering import with_row_number
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, read_advertisements, read_table
from listinglab.sources.schemas import RAW_LISTINGS_SCHEMA, to_ddl
from listinglab.sources.tables import Table, output_table
from listinglab.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_folder,
)

# Columns that may differ between an advertisement and its repost.
POSTING_COLUMNS = ("id", "start_date", "end_date", "created_on", "l6")
CONTENT_COLUMNS = [name for name in RAW_LISTINGS_SCHEMA if name not in POSTING_COLUMNS]
RAW_HISTORY_SCHEMA = {
    **RAW_LISTINGS_SCHEMA,
    "row_id": "bigint",
    "_content": "string",
    "_shape": "string",
}


def posting_order() -> SortOrder:
    """Return the order that sorts the original first: earliest `created_on`, then smallest id."""
    return [*nulls_last("created_on"), *nulls_last("id")]


def drop_reposts(
    advertisements: DataFrame, undescribed: Column | None = None
) -> DataFrame:
    """Deduplicate advertisements by content, keeping the original with its `copies` count.

    Descriptions dominate the shuffle, so rows matching `undescribed` have theirs replaced with a
    hash. It must be a condition on content that selects rows whose description is no longer needed.
    """
    if undescribed is not None:
        description_hash = when(
            undescribed, fingerprint(["description"]).cast("string")
        )
        description = description_hash.otherwise(col("description"))
        advertisements = advertisements.withColumn("description", description)
    return deduplicate_keep_first(advertisements, CONTENT_COLUMNS, posting_order())


def dedup_reposts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate advertisements in all regions, keeping each original and counting its copies.

    Writes the `originals` table with all columns.
    """
    originals_table = output_table(spark, output_dir, "originals")
    write_metrics = originals_table.replace(
        drop_reposts(read_advertisements(spark, source)),
        reposts_dropped=zeroifnull(F.sum(col("copies") - 1)),
    )
    log_metrics("dedup_reposts", **write_metrics)
    return originals_table.read().select(
        "id", "created_on", "l2", "l4", "title", "copies"
    )


def repost_groups(spark: SparkSession, source: Source) -> DataFrame:
    """List every member of a repost group, with groups and copies numbered for inspection.

    Advertisements in `raw_listings` that were never reposted are excluded. `copy_no` 1 is the
    original, and groups are numbered from 0 in `original_id` order.
    """
    content_hash = fingerprint(CONTENT_COLUMNS).alias("content")
    postings = checkpoint(
        read_advertisements(spark, source).select("id", "created_on", content_hash)
    )
    content_groups = postings.groupBy("content").agg(
        min_by("id", sort_key(posting_order())).alias("original_id"),
        count("*").alias("group_size"),
    )
    duplicate_groups = with_row_number(
        content_groups.where("group_size > 1"), [], ["original_id"], "group_no", 0
    )
    group_lookup = Lookup.of(duplicate_groups, ["content"], largest=F.max("group_size"))
    members = group_lookup.join(postings, "inner").drop("content")
    numbered = with_row_number(
        members,
        ["group_no"],
        posting_order(),
        "copy_no",
        largest_group=group_lookup.figures["largest"],
    )
    return numbered.select(
        "id", "created_on", "group_no", "original_id", "copy_no", "group_size"
    )


def duplicate_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count reposts per region, including untitled rows that may be false matches.

    Of a region's rows in `raw_listings`, `n_involved` belong to one of `n_groups` repost groups,
    and cleaning would drop `n_excess` of them.
    """
    raw = read_advertisements(spark, source).withColumn("untitled", isnull("title"))
    copies = col("copies")
    is_reposted = col("copies") > 1
    metric_exprs = {
        "n_groups": count_if(is_reposted),
        "n_involved": F.sum(when(is_reposted, copies).otherwise(0)),
        "n_excess": F.sum(copies - 1),
        "n_involved_untitled": F.sum(
            when(is_reposted & col("untitled"), copies).otherwise(0)
        ),
    }
    region_counts = raw.groupBy("l2").agg(
        *alias_columns({"n_rows": count("*"), "n_ids": count_distinct("id")})
    )
    content_groups = count_duplicates(raw, CONTENT_COLUMNS, ["l2", "untitled"])
    return null_safe_join(
        region_counts,
        content_groups.groupBy("l2").agg(*alias_columns(metric_exprs)),
        ["l2"],
        "inner",
    )


def merge_raw_batch(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    region: str = HOME_REGION,
) -> DataFrame:
    """Merge a manually collected batch for one region into the raw history, dropping reposts.

    The `raw_history` table is initialised from `raw_listings`; batch rows keep their `row_id`.
    Batches have no titles or descriptions, and such rows go in the 'bare' partition. Incremental
    loads therefore read only the region's rows in that partition and write only the new rows.
    """
    table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/raw_history",
        to_ddl(RAW_HISTORY_SCHEMA),
    )
    if is_incremental := table.exists():
        history = (
            table.read_with_notes().where("_shape = 'bare'").where(col("l2") == region)
        )
    else:
        history = read_advertisements(spark, source)
    batch = (
        nullify_non_finite(read_table(spark, source, "new_listings"))
        .drop("received_at")
        .distinct()
        .withColumnRenamed("district", "l4")
        .withColumns({"l2": lit(region), "_arrived": lit(True)})
    )
    combined = history.drop("_content", "_shape").unionByName(
        batch, allowMissingColumns=True
    )
    metadata_columns = {
        "_content": fingerprint(CONTENT_COLUMNS).cast("string"),
        "_shape": when(isnull("title") & isnull("description"), "bare").otherwise(
            "worded"
        ),
    }
    merged = deduplicate_keep_first(
        combined, CONTENT_COLUMNS, [*posting_order(), "row_id", "_arrived"]
    )
    merged = merged.withColumns(metadata_columns).withColumnRenamed("copies", "_copies")
    metric_exprs = {
        "rows_added": count("_arrived"),
        "reposts_dropped": zeroifnull(F.sum(col("_copies") - 1)),
    }
    if is_incremental:
        merged, metrics = checkpoint_with_metrics(
            merged.where("_arrived OR _copies > 1"), **metric_exprs
        )
        if metrics["rows_added"]:
            table.amend(
                merged.where("_arrived").select(*RAW_HISTORY_SCHEMA), "_content"
            )
    else:
        metrics = table.replace(merged, partition_by="_shape", **metric_exprs)
    log_metrics("merge_raw_batch", **{name: metrics[name] for name in metric_exprs})
    return table.read().select(
        when(isnull("row_id"), "history").otherwise("batch").alias("origin"),
        *("row_id", "id", "created_on", "l2", "l4", "surface_total", "surface_covered"),
        *("price", "currency", "property_type", "operation_type"),
    )
