"""Materialize intermediate tables in shared storage so jobs can recover from executor loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from listinglab.session import configured
from listinglab.sources.workspace import checkpoint, new_folder

WRITE_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size because Python workers retain the memory used by their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to compressed Parquet and read it back, letting Spark clean up shuffle files."""
    spark = df.sparkSession
    path = new_folder(spark)
    with configured(spark, WRITE_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def join_aggregates(
    df: DataFrame, aggregates_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to its per-key aggregates on a potentially skewed `join_key`.

    Spark only splits a skewed join when each side comes directly from its own shuffle, so the
    aggregates are checkpointed first.
    """
    return df.join(checkpoint(aggregates_df), join_key, how)


def total(df: DataFrame, agg_expr: Column) -> int:
    """Return the value of a single aggregate expression, or 0 if it is null (e.g. empty input)."""
    return df.agg(agg_expr).first()[0] or 0
