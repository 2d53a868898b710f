"""Maintain and query the model run log shared across markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, explode_outer

from listinglab.functions.numbers import nullify_nans
from listinglab.functions.reshape import pairs_to_map
from listinglab.models.registry import get_latest_runs, with_versions
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, read_table
from listinglab.sources.tables import output_table


def register_model_runs(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Assign the next model versions to unregistered runs, oldest first.

    The `run_registry` table stores every run, with its parameters and metrics as maps. Runs that
    are already registered keep their versions.
    """
    table = output_table(spark, output_dir, "run_registry")
    runs = read_table(spark, source, "model_runs")
    runs = runs.withColumns(
        {name: pairs_to_map(name) for name in ("params", "metrics")}
    )
    if table.exists():
        existing_runs = table.read().select(*runs.columns)
        runs = existing_runs.unionByName(
            runs.join(existing_runs, "run_id", "left_anti")
        )
    write_metrics = table.replace(
        with_versions(runs), newly_registered=count_if("newly_registered")
    )
    log_metrics("register_model_runs", **write_metrics)
    return table.read().select(
        "run_id", "model_name", "version", "newly_registered", "is_latest"
    )


def latest_model_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per metric for each model's latest registered version.

    Unversioned runs in `model_runs` are ignored. If a metric was logged more than once, the last
    value is used. A run without metrics yields one row with a null metric and value.
    """
    run_keys = ["model_name", "version", "run_id"]
    latest_runs = get_latest_runs(
        read_table(spark, source, "model_runs").select(*run_keys, "metrics")
    )
    exploded_metrics = explode_outer(pairs_to_map("metrics")).alias("metric", "value")
    return nullify_nans(latest_runs.select(*run_keys, exploded_metrics))
