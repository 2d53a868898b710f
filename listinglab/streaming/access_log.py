"""Streaming jobs for the service's access log, which may contain late or duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, zeroifnull

from listinglab.functions.dates import tumbling_window
from listinglab.functions.reshape import alias_columns
from listinglab.plans.monitoring.service import (
    LATENCY_BUCKET_BOUNDS,
    SCRAPE_INTERVAL_SECONDS,
    SERIES_KEYS,
    cumulative_bucket_counts,
    normalize_access_log,
)
from listinglab.sources.readers import Source
from listinglab.sources.schemas import HTTP_REQUESTS_SCHEMA, to_ddl
from listinglab.sources.tables import KeyedTable, Table
from listinglab.sources.workspace import resolve_output_folder
from listinglab.streaming.runner import StreamConfig

REQUEST_METRICS_SCHEMA = (
    "window_start timestamp_ntz, method string, route string, status_code int, requests bigint, "
    "duration_count bigint, duration_sum_s double, bucket_counts array<bigint>"
)


def request_metrics(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that `stream_request_metrics` maintains in `folder`."""
    return KeyedTable(
        spark, f"{folder}/request_metrics", _sum_metrics, REQUEST_METRICS_SCHEMA
    )


def stream_dedup_requests(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Deduplicate the `http_requests` stream by `log_id` and append it to the `responses` table.

    There is no watermark: duplicates are always dropped, and the first occurrence is kept no matter
    how late it arrives.
    """
    folder = resolve_output_folder(spark, output_dir)
    responses_table = Table(spark, f"{folder}/responses", to_ddl(HTTP_REQUESTS_SCHEMA))
    pacing.run(
        _read_response_stream(spark, source, pacing),
        responses_table.append,
        responses_table,
    )
    return responses_table.read()


def stream_request_metrics(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Aggregate `http_requests` into request counts and latency buckets per 15-second window.

    Each micro-batch adds its counts to the `request_metrics` table, so windows need no streaming
    state, are visible immediately and always accept late rows.
    """
    metrics_table = request_metrics(spark, resolve_output_folder(spark, output_dir))
    aggregations = {
        "requests": count("*"),
        "duration_count": count("duration_s"),
        "duration_sum_s": zeroifnull(F.sum("duration_s")),
        "bucket_counts": cumulative_bucket_counts(LATENCY_BUCKET_BOUNDS),
    }

    def upsert_metrics(batch_df: DataFrame, batch_tag: str) -> None:
        window_start = tumbling_window("ts", SCRAPE_INTERVAL_SECONDS)["start"].alias(
            "window_start"
        )
        metrics_table.upsert(
            normalize_access_log(batch_df)
            .groupBy(window_start, *SERIES_KEYS)
            .agg(*alias_columns(aggregations)),
            batch_tag,
        )

    pacing.run(
        _read_response_stream(spark, source, pacing), upsert_metrics, metrics_table
    )
    return metrics_table.read()


def _read_response_stream(
    spark: SparkSession, source: Source, pacing: StreamConfig
) -> DataFrame:
    return pacing.first_arrivals(
        pacing.arrivals(spark, source, "http_requests"), "log_id"
    )


def _sum_metrics(metrics: DataFrame) -> DataFrame:
    bucket_sums = (
        F.sum(col("bucket_counts")[index])
        for index in range(len(LATENCY_BUCKET_BOUNDS))
    )
    return metrics.groupBy("window_start", *SERIES_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("requests", "duration_count", "duration_sum_s")
        ),
        array(*bucket_sums).alias("bucket_counts"),
    )
