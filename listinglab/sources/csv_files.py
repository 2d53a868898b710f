"""Read and write CSV files with a header, quotes escaped by doubling, and multiline quoted fields.

Multiline CSV is not splittable, so each file is read by one task. Split large exports into many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglab.functions.numbers import nullify_non_finite
from listinglab.sources.schemas import Schema, to_ddl

CORRUPT_RECORD_COLUMN = "raw_record"

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {**DIALECT, "multiLine": True, "enforceSchema": False}


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files, failing on any header or record that does not match the schema."""
    return (
        spark.read.schema(to_ddl(schema))
        .options(**READ_OPTIONS, mode="FAILFAST")
        .csv(path)
    )


def read_csv_permissive(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files, keeping the raw text of malformed records in `CORRUPT_RECORD_COLUMN`."""
    reader = spark.read.schema(
        to_ddl({**schema, CORRUPT_RECORD_COLUMN: "string"})
    ).options(**READ_OPTIONS)
    return reader.csv(
        path, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )


def write_csv(df: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Write CSV files to a new directory; nulls and non-finite numbers become empty fields."""
    writer = nullify_non_finite(df).write.options(
        **DIALECT, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, emptyValue="")
