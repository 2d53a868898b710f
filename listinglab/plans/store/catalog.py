"""The feature catalog: the description, source and owner of each feature."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    size,
    when,
)

from listinglab.functions.dates import parse_iso_date
from listinglab.operators.lookup import Lookup
from listinglab.operators.ordering import with_row_number
from listinglab.operators.versions import latest_per_key
from listinglab.reporting import log_metrics
from listinglab.sources.csv_files import read_csv
from listinglab.sources.readers import Source, read_table
from listinglab.sources.schemas import CATALOG_FILE_SCHEMA
from listinglab.sources.tables import Table, output_table
from listinglab.sources.workspace import resolve_output_folder

LOAD_REJECTION_REASONS = ("null_value", "bad_date", "repeated_name")


def catalog_table(spark: SparkSession, folder: str) -> Table:
    return output_table(spark, folder, "feature_catalog")


def find_rejected_loads(loads: DataFrame) -> DataFrame:
    """Return `load_id` and `reasons` for loads with nulls, invalid dates or duplicate names."""
    has_null = reduce(or_, map(isnull, CATALOG_FILE_SCHEMA))
    has_bad_date = isnotnull("created_at") & parse_iso_date("created_at").isNull()
    per_name = loads.groupBy("load_id", "name").agg(
        bool_or(has_null).alias("null_value"),
        bool_or(has_bad_date).alias("bad_date"),
        (count("name") > 1).alias("repeated_name"),
    )
    reasons = (when(bool_or(reason), reason) for reason in LOAD_REJECTION_REASONS)
    per_load = per_name.groupBy("load_id").agg(
        array_compact(array(*reasons)).alias("reasons")
    )
    return per_load.where(size("reasons") > 0)


def upsert_catalog_loads(
    loads: DataFrame, folder: str, tag: str | None = None
) -> Table:
    """Upsert valid loads into the catalog and record rejected loads in `refused_loads`.

    Loads are validated independently, so they can all be applied in one pass: each feature name
    takes its row from the latest valid load that contains it.
    """
    spark = loads.sparkSession
    rejected = Lookup.of(find_rejected_loads(loads), ["load_id"])
    reason_counts = {
        reason: count_if(array_contains("reasons", reason))
        for reason in LOAD_REJECTION_REASONS
    }
    rejection_metrics = output_table(spark, folder, "refused_loads").replace(
        rejected.entries, **reason_counts
    )
    log_metrics("refused_loads", **rejection_metrics)
    entries = rejected.join(loads, "left_anti").withColumn(
        "created_at", parse_iso_date("created_at")
    )
    catalog = catalog_table(spark, folder)
    if catalog.exists():
        entries = entries.unionByName(catalog.read(), allowMissingColumns=True)
    write_metrics = catalog.replace(
        latest_per_key(entries, ["name"], ["load_id"]).drop("load_id"), tag
    )
    log_metrics("upsert_feature_catalog", features=write_metrics["rows"])
    return catalog


def upsert_feature_catalog(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    csv_load: str | None = None,
) -> DataFrame:
    """Upsert `catalog_loads`, or the `csv_load` file, by feature name and return the catalog.

    Each load is applied atomically. `position` is the row number ordered by name.
    """
    if csv_load:
        loads = read_csv(spark, csv_load, CATALOG_FILE_SCHEMA).withColumn(
            "load_id", expr("1L")
        )
    else:
        loads = read_table(spark, source, "catalog_loads")
    catalog = upsert_catalog_loads(loads, resolve_output_folder(spark, output_dir))
    return with_row_number(catalog.read(), [], ["name"], "position")
