"""Score requests with the served models and evaluate their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnull,
    posexplode,
    sort_array,
    struct,
)

from listinglab.functions.numbers import not_nan
from listinglab.functions.reshape import alias_columns
from listinglab.functions.statistics import RegressionMetrics
from listinglab.market import CATEGORICAL_FEATURES
from listinglab.models.exports import ExportStore
from listinglab.models.registry import ModelRegistry
from listinglab.models.scoring import ModelSet
from listinglab.models.served import (
    load_latest_served_models,
    build_served_dictionary,
    load_served_models,
)
from listinglab.models.spec import PREDICTED
from listinglab.operators.dictionary import with_category_codes
from listinglab.operators.lookup import join_lookup
from listinglab.plans.serving.requests import check_requests, is_valid
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, read_priced_listings, read_table
from listinglab.sources.schemas import PREDICTION_LOGS_SCHEMA, to_ddl
from listinglab.sources.tables import Table
from listinglab.sources.workspace import checkpoint_with_metrics, resolve_output_folder


def prediction_log_table(spark: SparkSession, folder: str) -> Table:
    """Return the `prediction_logs` table, where `id` is the request id."""
    return Table(spark, f"{folder}/prediction_logs", to_ddl(PREDICTION_LOGS_SCHEMA))


def load_serving_models(
    spark: SparkSession, source: Source, model_dir: str | None
) -> ModelSet:
    """Load the exports in `model_dir` if set, otherwise the latest versions in `served_models`."""
    if model_dir:
        return ExportStore(spark, model_dir).load()
    return load_latest_served_models(read_table(spark, source, "served_models"))


def build_prediction_log_rows(requests: DataFrame, models: ModelSet) -> DataFrame:
    """Score requests that passed validation and project them to the prediction log schema."""
    log_columns = {
        "id": col("request_id"),
        "requested_at": col("received_at"),
        "model_version": col("version").cast("string"),
    }
    return (
        models.predict(requests)
        .withColumns(log_columns)
        .select(*PREDICTION_LOGS_SCHEMA)
    )


def filter_unlogged_requests(requests: DataFrame, log_table: Table) -> DataFrame:
    """Return requests that are not in the prediction log, regardless of which job wrote it."""
    # Ids tend to increase over time, so this lower bound lets the scan skip most of a large log.
    min_request_id = requests.agg(F.min("request_id")).scalar()
    logged_ids = (
        log_table.read()
        .where(col("id") >= min_request_id)
        .select(col("id").alias("request_id"))
    )
    return requests.join(logged_ids, "request_id", "left_anti")


def serve_predictions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score valid requests that are not yet logged and append them to the prediction log.

    Invalid requests are counted and skipped. Returns the full log.
    """
    models = load_serving_models(spark, source, model_dir)
    log_table = prediction_log_table(spark, resolve_output_folder(spark, output_dir))
    requests = read_table(spark, source, "score_requests")
    pending, metrics = checkpoint_with_metrics(
        check_requests(filter_unlogged_requests(requests.distinct(), log_table)).drop(
            "body"
        ),
        invalid=count_if(~is_valid()),
    )
    logged_count = log_table.append(
        build_prediction_log_rows(pending.where(is_valid()), models)
    )["rows"]
    no_model_count = metrics["rows"] - metrics["invalid"] - logged_count
    log_metrics(
        "serve_predictions",
        logged=logged_count,
        invalid=metrics["invalid"],
        no_model=no_model_count,
    )
    return log_table.read().withColumnRenamed("id", "request_id").drop("latency_ms")


def recent_predictions(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the most recent rows of `prediction_logs`, newest first.

    Timestamp ties are broken by descending id.
    """
    logs = read_table(spark, source, "prediction_logs")
    recent_logs = logs.orderBy(desc("requested_at"), desc("id")).limit(limit)
    entry = struct("requested_at", "id", struct("*").alias("row"))
    sorted_entries = recent_logs.agg(
        sort_array(collect_list(entry), asc=False).alias("entries")
    )
    indexed = sorted_entries.select(posexplode("entries").alias("index", "entry"))
    return indexed.select((col("index") + 1).alias("position"), "entry.row.*")


def encode_model_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct the float32 model inputs for each row of `prediction_logs`.

    Uses the category lists of the model version that made the prediction. A category code is null
    if the value is unseen or the version is missing from `served_models`.
    """
    join_keys = ["operation_type", "model_version"]
    served_models = read_table(spark, source, "served_models")
    served_models = served_models.withColumn(
        "model_version", col("version").cast("string")
    )
    logs = read_table(spark, source, "prediction_logs")
    joined = join_lookup(logs, served_models.select(*join_keys, "model_id"), join_keys)
    inputs = {
        "district_code": col("district_code"),
        "surface": not_nan("surface"),
        "property_type_code": col("property_type_code"),
    }
    return with_category_codes(
        joined, build_served_dictionary(served_models), CATEGORICAL_FEATURES
    ).select(
        "id",
        "model_id",
        *(column.cast("float").alias(name) for name, column in inputs.items()),
    )


def compare_model_versions(
    spark: SparkSession, source: Source, *, model_dir: str | None = None
) -> DataFrame:
    """Score the stored listings with every served model version and compare error metrics.

    Returns one row per model in `served_models`, or in the registry at `model_dir`. `n_unseen`
    counts the rows of `listing_features` with a category unseen by that version.
    """
    listings = read_priced_listings(spark, source)
    if model_dir:
        encoded = ModelRegistry(spark, model_dir).load().predict(listings)
    else:
        served_models = read_table(spark, source, "served_models")
        scored = load_served_models(served_models).predict(listings)
        encoded = with_category_codes(
            scored, build_served_dictionary(served_models), CATEGORICAL_FEATURES
        )
    latest_version = F.max("version").over(Window.partitionBy("operation_type"))
    metrics = RegressionMetrics.of(PREDICTED)
    aggregations = {
        "n": count("*"),
        "n_unseen": count_if(isnull("district_code") | isnull("property_type_code")),
        "r2": metrics.r2,
        "mae": metrics.mae,
        "mape_pct": metrics.mape_pct,
    }
    per_model = encoded.groupBy("operation_type", "version").agg(
        *alias_columns(aggregations)
    )
    return per_model.withColumn("is_latest", col("version") == latest_version)
