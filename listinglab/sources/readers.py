"""Read input tables by name."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from listinglab.functions.hashing import fingerprint
from listinglab.functions.listings import (
    is_modelled_operation,
    has_valid_surface_and_price,
)
from listinglab.functions.numbers import nullify_non_finite
from listinglab.sources import files
from listinglab.sources.csv_files import read_csv
from listinglab.sources.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS, to_ddl
from listinglab.sources.tables import Table

# Either a directory containing each table as NAME.parquet, or a mapping from table name to a
# DataFrame or path. A path may point to Parquet files, CSV files or another job's output table.
Source = str | Mapping[str, str | DataFrame]


def with_table_overrides(base_dir: str, **tables: str | DataFrame) -> Source:
    """Return a source for the tables in `base_dir`, with `tables` overriding individual entries."""
    return {name: resolve_table(base_dir, name) for name in TABLE_SCHEMAS} | tables


def is_table_provided(source: Source, name: str) -> bool:
    return not isinstance(source, Mapping) or name in source


def resolve_table(source: Source, name: str) -> str | DataFrame:
    if not isinstance(source, Mapping):
        return f"{source}/{name}.parquet"
    if name not in source:
        raise ValueError(f"the job reads the table {name}, but it was not given")
    return source[name] if isinstance(source[name], DataFrame) else str(source[name])


def table_path(source: Source, name: str) -> str:
    path = resolve_table(source, name)
    if isinstance(path, DataFrame):
        raise TypeError(f"the job looks at the files of {name}, so it needs their path")
    return path


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the input table `name` with its declared schema."""
    path_or_df = resolve_table(source, name)
    if isinstance(path_or_df, DataFrame):
        return conform_to_schema(path_or_df, name)
    if not path_or_df.endswith(".parquet"):
        has_csv_files = any(files.iter_matching_names(spark, f"{path_or_df}/*.csv*"))
        if has_csv_files or path_or_df.endswith((".csv", ".csv.gz")):
            return read_csv(spark, path_or_df, TABLE_SCHEMAS[name])
        if (table := Table(spark, path_or_df)).exists():
            return conform_to_schema(table.read(), name)
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path_or_df)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table `name` and cast them to their declared types."""
    missing = [column for column in TABLE_SCHEMAS[name] if column not in df.columns]
    if missing_required := [
        column for column in missing if column not in OPTIONAL_COLUMNS.get(name, ())
    ]:
        raise ValueError(
            f"the rows given as {name} lack the columns {missing_required}"
        )
    map_entries = {
        column: F.map_entries(column)
        for column, dtype in df.dtypes
        if dtype.startswith("map")
    }
    padded_df = df.withColumns({column: lit(None) for column in missing} | map_entries)
    return padded_df.select(
        *(col(column).cast(dtype) for column, dtype in TABLE_SCHEMAS[name].items())
    )


def read_advertisements(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw listings, replacing non-finite numbers with nulls."""
    return nullify_non_finite(read_table(spark, source, "raw_listings"))


def read_priced_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Read the stored listings that have a positive surface and price."""
    return read_table(spark, source, "listing_features").where(
        has_valid_surface_and_price()
    )


def read_modelled_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Read the priced listings whose operation type has a model."""
    return read_priced_listings(spark, source).where(is_modelled_operation())


def compute_input_fingerprint(
    spark: SparkSession, source: Source, tables: Sequence[str], *options: object
) -> str:
    """Return a deterministic hash that identifies a unit of work by its input rows and options."""

    def compute_checksum(df: DataFrame) -> object:
        return df.agg(
            F.sum(fingerprint(df.columns)["col1"].cast("decimal(28)"))
        ).first()[0]

    checksums = [compute_checksum(read_table(spark, source, name)) for name in tables]
    return hashlib.sha256(repr((checksums, options)).encode()).hexdigest()[:16]
