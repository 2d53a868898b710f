"""Run log and model registry that stores every trained model by name and version."""

from __future__ import annotations

import uuid
from dataclasses import asdict
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    convert_timezone,
    count_if,
    create_map,
    greatest,
    isnull,
    lit,
    localtimestamp,
    lower,
    map_from_arrays,
    zeroifnull,
)

from listinglab.functions.reshape import explode_values
from listinglab.models.evaluation import RUN_METRICS
from listinglab.models.scoring import ModelSet
from listinglab.models.spec import NAIVE, TREES_SCHEMA, Settings
from listinglab.operators.dictionary import build_dictionary_lookup
from listinglab.operators.lookup import Lookup
from listinglab.operators.ordering import with_row_number
from listinglab.operators.versions import latest_per_key
from listinglab.sources.schemas import to_ddl
from listinglab.sources.tables import Table

RUN_SCHEMA = {
    "run_id": "string",
    "model_name": "string",
    "version": "int",
    "operation_type": "string",
    "params": "map<string, string>",
    "metrics": "map<string, double>",
    "created_at": "timestamp_ntz",
    "n_train": "bigint",
    "n_test": "bigint",
    NAIVE: "double",
    "tag": "string",
}
CATEGORY_SCHEMA = {
    "run_id": "string",
    "column_name": "string",
    "value": "string",
    "code": "int",
}


def with_versions(runs_df: DataFrame) -> DataFrame:
    """Assign each model's next version numbers to its unversioned runs, in creation order.

    Adds `newly_registered`, and `is_latest` to flag the highest version after assignment.
    """
    keys = ["model_name"]
    is_pending = isnull("version")
    version_stats_df = runs_df.groupBy(*keys).agg(
        zeroifnull(F.max("version")).alias("_highest"),
        count_if(is_pending).alias("_waiting"),
    )
    version_lookup = Lookup.of(version_stats_df, keys, longest_queue=F.max("_waiting"))
    pending_df = with_row_number(
        runs_df.where(is_pending),
        keys,
        ["created_at", "run_id"],
        "_turn",
        largest_group=version_lookup.figures["longest_queue"],
    )
    all_runs_df = runs_df.where(~is_pending).unionByName(
        pending_df, allowMissingColumns=True
    )
    version = coalesce("version", col("_highest") + col("_turn")).cast("int")
    output_cols = {
        "version": version,
        "newly_registered": is_pending,
        "is_latest": version == col("_highest") + col("_waiting"),
    }
    return (
        version_lookup.join(all_runs_df)
        .withColumns(output_cols)
        .drop("_highest", "_waiting", "_turn")
    )


def get_latest_runs(runs_df: DataFrame) -> DataFrame:
    """Return the run with the highest version for each model."""
    return latest_per_key(
        runs_df.dropna(subset="version"), ["model_name"], ["version", "run_id"]
    )


class ModelRegistry:
    """A registry backed by the `models` table, with one row per run that includes its trees.

    Saving, logging and registering are one atomic write, so a version is never partially visible.
    The category dictionaries that the trees depend on are written first, to `model_categories`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, f"{folder}/models", to_ddl(RUN_SCHEMA | TREES_SCHEMA))
        self.categories = Table(
            spark, f"{folder}/model_categories", to_ddl(CATEGORY_SCHEMA)
        )

    def has(self, tag: str | None) -> bool:
        return self.table.has(tag)

    def runs(self, tag: str | None = None) -> DataFrame:
        """Return the run log, optionally filtered by `tag`."""
        return self._rows(tag).drop(*TREES_SCHEMA)

    def latest(self) -> ModelSet:
        """Load the latest model version for each operation type."""
        return self._as_models(get_latest_runs(self.table.read()))

    def load(self, tag: str | None = None) -> ModelSet:
        """Load all models, optionally filtered by `tag`."""
        return self._as_models(self._rows(tag))

    def load_with_predecessors(self, tag: str) -> ModelSet:
        """Load the models registered under `tag` and the previous version of each."""
        versions = explode_values([col("version") - 1, col("version")]).alias("version")
        versions_df = self.runs(tag).select("model_name", versions)
        return self._as_models(
            self.table.read().join(versions_df, versions_df.columns, "left_semi")
        )

    def register(
        self,
        models: ModelSet,
        metrics_df: DataFrame,
        settings: Settings,
        tag: str | None = None,
        min_version: int = 1,
    ) -> None:
        """Register each model as the next version for its operation type.

        `metrics_df` is the output of `compute_run_metrics`.
        """
        operation = col("operation_type")
        max_versions_df = (
            self.runs().groupBy(operation).agg(F.max("version").alias("version"))
        )
        params = {
            **asdict(settings),
            "operation_type": operation,
            "target": "ln(price_usd)",
        }
        run_cols = {
            "run_id": concat_ws("-", lit(uuid.uuid4().hex), lower(operation)),
            "model_name": concat(lit("price-"), lower(operation)),
            "version": greatest(col("version") + 1, lit(min_version)),
            "params": create_map(
                *(lit(x).cast("string") for x in chain(*params.items()))
            ),
            "metrics": map_from_arrays(lit(list(RUN_METRICS)), array(*RUN_METRICS)),
            "created_at": convert_timezone(None, lit("UTC"), localtimestamp()),
            "tag": lit(tag).cast("string"),
        }
        entries_df = models.dictionary.entries.withColumn("run_id", run_cols["run_id"])
        self.categories.append(entries_df.select(*CATEGORY_SCHEMA))
        runs_df = models.trees
        for metadata_df in (metrics_df, max_versions_df):
            runs_df = runs_df.join(metadata_df, "operation_type", "left")
        self.table.append(
            runs_df.withColumns(run_cols).select(*RUN_SCHEMA, *TREES_SCHEMA), tag
        )

    def _rows(self, tag: str | None) -> DataFrame:
        runs_df = self.table.read()
        return runs_df.where(col("tag") == tag) if tag else runs_df

    def _as_models(self, runs_df: DataFrame) -> ModelSet:
        version_keys = ["operation_type", "version"]
        entries_df = self.categories.read().join(
            runs_df.select("run_id", *version_keys), "run_id"
        )
        trees_df = runs_df.select(*version_keys, "n_train", NAIVE, *TREES_SCHEMA)
        return ModelSet(
            trees_df, dictionary=build_dictionary_lookup(entries_df, version_keys)
        )
