"""Check that streams match batch results after a mid-batch failure, a restart and new input."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from listinglab.plans.monitoring.sql import (
    REQUEST_COUNTER_SERIES,
    RESPONSES,
    category_distances,
    surface_distances,
)
from listinglab.plans.serving.predictions import serve_predictions
from listinglab.plans.serving.sql import SERVE_PREDICTIONS
from listinglab.sources.readers import read_table, with_table_overrides
from listinglab.streaming import predictions
from listinglab.streaming.access_log import (
    stream_dedup_requests,
    stream_request_metrics,
)
from listinglab.streaming.listings import (
    stream_clean_new_listings,
    stream_materialize_incremental,
)
from listinglab.streaming.predictions import (
    daily_drift,
    stream_drift_monitor,
    stream_serve_predictions,
)
from listinglab.streaming.runner import StreamConfig
from tests.support import (
    assert_same_rows,
    get_query_plan,
    records,
    run_sql,
    stopped_at,
    read_output_table,
    write_rows,
)

ONE_FILE_PER_BATCH = StreamConfig(files_per_batch=1, state_partitions=2)


@pytest.fixture
def interrupted(spark, odd, tmp_path, out):
    """Run a job on two files of shuffled rows, fail it on the second, and restart with a third."""

    def run_with_restart(job, input_table, failing_table):
        rows = pq.read_table(f"{odd}/{input_table}.parquet").to_pylist()
        random.Random(9).shuffle(rows)
        source = with_table_overrides(odd, **{input_table: str(tmp_path / "inbox")})
        for file_index in (0, 1):
            write_rows(
                tmp_path / "inbox" / f"{file_index}.parquet",
                input_table,
                rows[file_index::3],
            )
        with stopped_at(failing_table, after_writes=1, once_written=True):
            job(spark, source, out, pacing=ONE_FILE_PER_BATCH)
        write_rows(tmp_path / "inbox" / "2.parquet", input_table, rows[2::3])
        return job(spark, source, out, pacing=ONE_FILE_PER_BATCH)

    return run_with_restart


def test_responses_are_stored_exactly_once(interrupted, odd):
    responses_df = interrupted(stream_dedup_requests, "http_requests", "responses")
    assert_same_rows(responses_df, run_sql(odd, "SELECT DISTINCT * FROM http_requests"))


def test_metrics_count_late_rows_in_event_time_window(interrupted, odd):
    metrics_df = interrupted(stream_request_metrics, "http_requests", "request_metrics")
    series_columns = "method, route, status_code"
    expected_sql = f"""
        SELECT scraped_at - INTERVAL 15 SECOND AS window_start, {series_columns}, increase AS requests
        FROM ({REQUEST_COUNTER_SERIES})
    """
    assert_same_rows(
        metrics_df.select(metrics_df.columns[:5]), run_sql(odd, expected_sql)
    )
    bucket_count_sql = (
        f"SELECT count(*) AS n FROM {RESPONSES} WHERE duration_s <= 0.025"
    )
    assert_same_rows(
        metrics_df.selectExpr("sum(bucket_counts[2]) AS n"),
        run_sql(odd, bucket_count_sql),
    )


def test_keeps_latest_feature_row_regardless_of_arrival_order(interrupted, odd):
    online_df = interrupted(
        stream_materialize_incremental, "feature_updates", "online_features"
    )
    expected_sql = """
        SELECT id, last(update_id ORDER BY created_on, update_id) AS update_id
        FROM feature_updates WHERE id IS NOT NULL AND created_on IS NOT NULL GROUP BY id
    """
    assert_same_rows(online_df.select("id", "update_id"), run_sql(odd, expected_sql))


def test_incremental_listing_validation_matches_single_run(
    spark, interrupted, odd, tmp_path, out
):
    validated_df = interrupted(
        stream_clean_new_listings, "new_listings", "arrived_listings"
    )
    source = with_table_overrides(odd, new_listings=str(tmp_path / "inbox"))
    assert_same_rows(validated_df, stream_clean_new_listings(spark, source))
    expected_ids = run_sql(odd, "SELECT DISTINCT row_id FROM new_listings")
    assert_same_rows(validated_df.select("row_id"), expected_ids)
    assert (
        read_output_table(spark, out, "arrived_listings")
        .where("status <> 'accepted'")
        .isEmpty()
    )


def test_requests_are_processed_exactly_once(spark, interrupted, odd, out):
    outcomes_df = interrupted(
        stream_serve_predictions, "score_requests", "prediction_logs"
    )
    prices_sql = f"SELECT request_id, predicted_price_usd FROM ({SERVE_PREDICTIONS})"
    scored_df = outcomes_df.where("outcome = 'scored'").select(
        "request_id", "predicted_price_usd"
    )
    assert_same_rows(scored_df, run_sql(odd, prices_sql))
    expected_ids = run_sql(odd, "SELECT DISTINCT request_id FROM score_requests")
    assert_same_rows(outcomes_df.select("request_id"), expected_ids)
    assert read_output_table(spark, out, "prediction_logs").count() == scored_df.count()


def test_request_without_model_is_rejected(spark, small, tmp_path, out):
    models_df = read_table(spark, small, "served_models")
    requests_df = read_table(spark, small, "score_requests")
    requests_df.write.json(str(tmp_path / "inbox"))
    source = {
        "served_models": models_df.where("operation_type = 'Venta'"),
        "score_requests": spark.readStream.schema(requests_df.schema).json(
            str(tmp_path / "inbox")
        ),
    }
    stream_serve_predictions(spark, source, out, pacing=ONE_FILE_PER_BATCH)
    unserved_df = read_output_table(spark, out, "unserved_requests").where(
        "errors = 'no_model'"
    )
    assert {row["operation_type"] for row in records(unserved_df)} == {"Alquiler"}


def test_late_logs_update_drift_for_their_event_date(interrupted, odd):
    drift_df = interrupted(stream_drift_monitor, "prediction_logs", "daily_profiles")
    date_expr = "requested_at::DATE"
    metric_definitions = {
        "surface_ks": ("ks_distance", surface_distances(date_expr)),
        "district_js": ("js_distance", category_distances("district", date_expr)),
    }
    for column, (metric, table) in metric_definitions.items():
        expected_sql = f"SELECT operation_type, period, n_current, {metric} AS {column} FROM {table}"
        actual_df = drift_df.selectExpr(
            "operation_type", "request_date AS period", "n_current", column
        )
        assert_same_rows(actual_df, run_sql(odd, expected_sql))


def test_drift_monitor_consumes_serving_prediction_log(spark, small, out):
    logged_count = serve_predictions(spark, small, out).count()
    source = with_table_overrides(small, prediction_logs=f"{out}/prediction_logs")
    stream_drift_monitor(
        spark, source, out, drop_copies=True, pacing=ONE_FILE_PER_BATCH
    )
    assert (
        sum(row["n_current"] for row in records(daily_drift(spark, out).read()))
        == logged_count
    )


@pytest.mark.parametrize("order", [1, -1], ids=["batch first", "stream first"])
def test_batch_and_streaming_jobs_do_not_log_duplicates(
    spark, small, tmp_path, out, order
):
    read_table(spark, small, "score_requests").write.parquet(str(tmp_path / "inbox"))
    source = with_table_overrides(small, score_requests=str(tmp_path / "inbox"))
    for job in [serve_predictions, stream_serve_predictions][::order]:
        job(spark, source, out)
    logged_df = read_output_table(spark, out, "prediction_logs").selectExpr(
        "id AS request_id"
    )
    assert_same_rows(
        logged_df, run_sql(small, f"SELECT request_id FROM ({SERVE_PREDICTIONS})")
    )


def test_micro_batch_prunes_date_partitions_and_reuses_stored_reference(
    spark, small, tmp_path, out, monkeypatch
):
    plans = []
    original_comparison = predictions.PeriodComparison

    def capture_plans(reference_df, current_df, *keys):
        plans.append((get_query_plan(reference_df), get_query_plan(current_df)))
        return original_comparison(reference_df, current_df, *keys)

    monkeypatch.setattr(predictions, "PeriodComparison", capture_plans)
    for day in (1, 2):
        log_row = (
            day,
            datetime(2026, 7, day),
            "Venta",
            "Centre",
            80.0,
            "Casa",
            1.0,
            "1",
            1.0,
        )
        write_rows(tmp_path / "inbox" / f"{day}.parquet", "prediction_logs", [log_row])
    source = with_table_overrides(small, prediction_logs=str(tmp_path / "inbox"))
    assert (
        stream_drift_monitor(spark, source, out, pacing=ONE_FILE_PER_BATCH).count()
        == len(plans)
        == 2
    )
    for reference_plan, current_plan in plans:
        assert (
            "training_steps/00000001-full" in reference_plan
            and "Sort" not in reference_plan
        )
        pruned_scans = current_plan.count("PartitionFilters: [isnotnull(request_date")
        assert pruned_scans == current_plan.count("Location") > 0
