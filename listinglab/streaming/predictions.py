"""Streaming jobs that score price requests and monitor them for feature drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, collect_set, lit

from listinglab.functions.reshape import alias_columns
from listinglab.market import DATASET_DRIFT_SHARE, DRIFT_THRESHOLD
from listinglab.models.spec import PREDICTED
from listinglab.operators.distances import VALUE_KEYS
from listinglab.operators.period_distances import PeriodComparison, to_cdf_steps
from listinglab.operators.versions import latest_per_key
from listinglab.plans.monitoring.drift import KEYS, build_input_profile, feature_metric
from listinglab.plans.serving.predictions import (
    build_prediction_log_rows,
    load_serving_models,
    filter_unlogged_requests,
    prediction_log_table,
)
from listinglab.plans.serving.requests import check_requests, is_valid
from listinglab.sources.readers import Source, read_table
from listinglab.sources.tables import WRITE_NUMBER, KeyedTable, Table, output_table
from listinglab.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_folder,
)
from listinglab.streaming.runner import StreamConfig

DAY = [*KEYS, "request_date"]
PROFILE = (
    "operation_type string, request_date date, feature string, category string, number double, "
    "count bigint"
)
DAILY_DRIFT = (
    "operation_type string, request_date date, n_current bigint, n_unseen_district bigint, "
    "surface_ks double, district_js double, property_type_js double, alert boolean"
)


def stream_serve_predictions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Score each request in `score_requests` exactly once, using the models loaded at startup.

    Scored requests go to the prediction log and all others to `unserved_requests`, with their
    errors. Requests already in the log are skipped. Returns the `outcome` of every request.
    """
    folder = resolve_output_folder(spark, output_dir)
    models = load_serving_models(spark, source, model_dir)
    log_table = prediction_log_table(spark, folder)
    stream_df = pacing.arrivals(spark, source, "score_requests")
    validated_df = check_requests(pacing.first_arrivals(stream_df, "request_id"))
    rejects_table = Table(spark, f"{folder}/unserved_requests", validated_df.schema)

    def score_batch(batch_df: DataFrame, batch_tag: str) -> None:
        requests_df = filter_unlogged_requests(checkpoint(batch_df), log_table)
        valid_df = requests_df.where(is_valid())
        log_table.append(build_prediction_log_rows(valid_df, models), batch_tag)
        no_model_df = models.without_model(valid_df).withColumn(
            "errors", lit("no_model")
        )
        rejects_table.append(
            requests_df.where(~is_valid()).unionByName(no_model_df), batch_tag
        )

    pacing.run(validated_df, score_batch, rejects_table)
    request_cols = ["request_id", "received_at", "outcome"]
    scored_df = log_table.read().withColumnsRenamed(
        {"id": "request_id", "requested_at": "received_at"}
    )
    scored_df = scored_df.withColumn("outcome", lit("scored"))
    rejected_df = (
        rejects_table.read()
        .withColumn("outcome", lit("rejected"))
        .select(*request_cols)
    )
    return scored_df.select(
        *request_cols, "operation_type", "model_version", PREDICTED
    ).unionByName(rejected_df, allowMissingColumns=True)


def daily_drift(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that `stream_drift_monitor` maintains in `folder`."""
    return KeyedTable(
        spark, f"{folder}/daily_drift", _get_latest_daily_metrics, DAILY_DRIFT
    )


def stream_drift_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    threshold: float = DRIFT_THRESHOLD,
    drop_copies: bool = False,
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update the `daily_drift` table from the `prediction_logs` stream.

    The training distributions are persisted once as the baseline. Each micro-batch adds its value
    counts to `daily_profiles`, and drift is recomputed only for the affected dates, so late rows
    correct the metrics for their request date. Ids in the prediction log are already unique; set
    `drop_copies` to deduplicate sources that may repeat rows.
    """
    folder = resolve_output_folder(spark, output_dir)
    baseline_table = output_table(spark, folder, "training_steps")
    if not baseline_table.exists():
        listings_df = read_table(spark, source, "listing_features")
        baseline_table.replace(to_cdf_steps(build_input_profile(listings_df), KEYS))
    profiles_table = KeyedTable(
        spark, f"{folder}/daily_profiles", _sum_profile_counts, PROFILE, "request_date"
    )
    drift_table = daily_drift(spark, folder)
    distance = coalesce("ks_distance", "js_distance")
    aggregations = {
        "n_unseen_district": feature_metric("district", "n_new_rows"),
        "surface_ks": feature_metric("surface", distance),
        "district_js": feature_metric("district", distance),
        "property_type_js": feature_metric("property_type", distance),
        "alert": avg((distance >= threshold).cast("double")) >= DATASET_DRIFT_SHARE,
    }

    def update_drift(batch_df: DataFrame, batch_tag: str) -> None:
        dated_df = batch_df.withColumn("request_date", col("requested_at").cast("date"))
        counts_df, observed_metrics = checkpoint_with_metrics(
            build_input_profile(dated_df, DAY),
            days=collect_set(col("request_date").cast("string")),
        )
        profiles_table.upsert(counts_df, batch_tag)
        affected_dates = [date.fromisoformat(day) for day in observed_metrics["days"]]
        affected_profiles_df = profiles_table.read().where(
            col("request_date").isin(affected_dates)
        )
        distances_df = PeriodComparison(
            baseline_table.read(), affected_profiles_df, KEYS, "request_date"
        ).distances()
        drift_table.upsert(
            distances_df.groupBy(*DAY, "n_current").agg(*alias_columns(aggregations)),
            batch_tag,
        )

    logs_df = pacing.arrivals(spark, source, "prediction_logs")
    if drop_copies:
        logs_df = pacing.first_arrivals(logs_df, "id")
    pacing.run(logs_df, update_drift, drift_table)
    return drift_table.read()


def _sum_profile_counts(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(*DAY, *VALUE_KEYS).agg(F.sum("count").alias("count"))


def _get_latest_daily_metrics(figures: DataFrame) -> DataFrame:
    return latest_per_key(figures, DAY, [WRITE_NUMBER])
