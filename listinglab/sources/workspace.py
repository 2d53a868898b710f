"""Scratch space in the shared folder named by `spark.checkpoint.dir`.

Intermediate results are kept there and not on executors, so losing an executor loses nothing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from listinglab.functions.reshape import alias_columns

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory; only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="listinglab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """Return a unique scratch directory path without creating it."""
    return f"{get_shared_folder(spark)}/listinglab/{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if provided, otherwise a new scratch directory path."""
    return str(output_dir).rstrip("/") if output_dir else new_folder(spark)


def observe_metrics(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count and the `figures` aggregates on the next action."""
    observation = Observation()
    return (
        rows.observe(observation, *alias_columns({"rows": count(lit(1)), **figures})),
        observation,
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage. Best for data that is read back in full."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame, computing its row count and the given aggregates in the same pass."""
    observed_df, observation = observe_metrics(rows, **figures)
    return checkpoint(observed_df), observation.get


def checkpoint_columnar(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but stored as Parquet. Best for wide data that benefits from column pruning."""
    spark = rows.sparkSession
    folder = new_folder(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
