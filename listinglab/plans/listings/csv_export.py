"""Ingestion of the portal's CSV export into a typed table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnotnull, isnull, lit

from listinglab.functions.dates import parse_iso_date
from listinglab.functions.numbers import nullify_non_finite
from listinglab.reporting import log_metrics
from listinglab.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv_permissive
from listinglab.sources.readers import Source, table_path
from listinglab.sources.schemas import RAW_LISTINGS_SCHEMA
from listinglab.sources.tables import output_table
from listinglab.sources.workspace import observe_metrics, resolve_output_folder

DATE_COLUMNS = ("start_date", "end_date", "created_on")


def ingest_listings_csv(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the `raw_listings` CSV files into the `typed_listings` table.

    Strings are preserved verbatim. An invalid date becomes null and sets `bad_date`. Records that
    do not match the schema are quarantined in the `misfits` table with their raw text.
    """
    folder = resolve_output_folder(spark, output_dir)
    records = read_csv_permissive(
        spark, table_path(source, "raw_listings"), RAW_LISTINGS_SCHEMA
    )
    observed, observation = observe_metrics(
        records, misfits=count(CORRUPT_RECORD_COLUMN)
    )
    parsed_dates = {name: parse_iso_date(name) for name in DATE_COLUMNS}
    has_bad_date = reduce(
        or_, (isnotnull(name) & date.isNull() for name, date in parsed_dates.items())
    )
    valid_records = nullify_non_finite(
        observed.where(isnull(CORRUPT_RECORD_COLUMN)).drop(CORRUPT_RECORD_COLUMN)
    )

    table = output_table(spark, folder, "typed_listings")
    write_metrics = table.replace(
        valid_records.withColumns({**parsed_dates, "bad_date": has_bad_date}),
        bad_dates=count_if("bad_date"),
    )
    # The literal lets Spark skip a second CSV scan when there are no corrupt records.
    corrupt_records = records.where(
        isnotnull(CORRUPT_RECORD_COLUMN) & lit(observation.get["misfits"] > 0)
    )
    output_table(spark, folder, "misfits").replace(corrupt_records)
    log_metrics(
        "ingest_listings_csv", **write_metrics, misfits=observation.get["misfits"]
    )
    return table.read()
