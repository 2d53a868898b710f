"""Service throughput, error rate and latency metrics from the access and prediction logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    zeroifnull,
)

from listinglab.functions.dates import tumbling_window
from listinglab.functions.numbers import finite
from listinglab.functions.reshape import alias_columns
from listinglab.operators.ordering import with_exclusive_prefix_sums
from listinglab.operators.quantiles import approx_quantiles, exact_quantiles
from listinglab.sources.readers import Source, read_table

SERIES_KEYS = ["method", "route", "status_code"]

# Counter scrape interval and latency histogram bucket upper bounds, both in seconds.
SCRAPE_INTERVAL_SECONDS = 15
LATENCY_BUCKET_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)

SECONDS_PER_HOUR = 3600


def normalize_access_log(access_log: DataFrame) -> DataFrame:
    """Set the route of unmatched requests to 'unknown' and non-finite durations to null."""
    return access_log.fillna({"route": "unknown"}).withColumn(
        "duration_s", finite("duration_s")
    )


def cumulative_bucket_counts(bounds: Sequence[float]) -> Column:
    """Count the durations at or below each bucket bound, as an array."""
    return array(*(count_if(col("duration_s") <= bound) for bound in bounds))


def _read_deduplicated_responses(
    spark: SparkSession, source: Source, *columns: Column | str
) -> DataFrame:
    """Read and deduplicate the access log.

    Redelivered rows are exact duplicates, so only `log_id` and `columns` need to be shuffled.
    """
    access_log = normalize_access_log(read_table(spark, source, "http_requests"))
    return access_log.select("log_id", *columns).distinct()


def monitoring_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Report the request count and mean latency per method, route and status.

    Duplicate rows in `http_requests` count once. Responses without a duration are included in the
    request count but excluded from the mean latency.
    """
    aggregates = {
        "label": format_string("%s %s (%d)", *SERIES_KEYS),
        "requests": count("*"),
        "avg_latency_ms": zeroifnull(1000 * avg("duration_s")),
    }
    return (
        _read_deduplicated_responses(spark, source, *SERIES_KEYS, "duration_s")
        .groupBy(*SERIES_KEYS)
        .agg(*alias_columns(aggregates))
    )


def request_error_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Report throughput, client and server error counts, and error rate per route and hour.

    Rows of `http_requests` are windowed by event time, so late-arriving rows count in the hour of
    the response. Hours without requests are omitted.
    """
    status = col("status_code")
    request_count = count("*")
    aggregates = {
        "requests": request_count,
        "client_errors": count_if(status.between(400, 499)),
        "server_errors": count_if(status >= 500),
        "error_rate": count_if(status >= 400) / request_count,
        "requests_per_second": request_count / SECONDS_PER_HOUR,
    }
    hour_start = tumbling_window("ts", SECONDS_PER_HOUR)["start"].alias("hour_start")
    responses = _read_deduplicated_responses(spark, source, "route", hour_start, status)
    return responses.groupBy("route", "hour_start").agg(*alias_columns(aggregates))


def latency_histogram(
    spark: SparkSession,
    source: Source,
    *,
    bounds: Sequence[float] = LATENCY_BUCKET_BOUNDS,
) -> DataFrame:
    """Build a cumulative latency histogram for each series; `bounds` are in seconds.

    Aggregates `http_requests` to one row per method, route, status and bucket upper bound `le`.
    The last bucket is '+Inf'.
    """
    bounds = sorted({*map(float, bounds), float("inf")})
    labels = [repr(bound).removesuffix(".0").replace("inf", "+Inf") for bound in bounds]
    durations = _read_deduplicated_responses(
        spark, source, *SERIES_KEYS, "duration_s"
    ).dropna(subset="duration_s")
    totals = {"duration_count": count("*"), "duration_sum_s": F.sum("duration_s")}
    histograms = durations.groupBy(*SERIES_KEYS).agg(
        cumulative_bucket_counts(bounds).alias("counts"), *alias_columns(totals)
    )
    buckets = inline(arrays_zip(lit(labels), "counts")).alias("le", "bucket_count")
    return histograms.select(*SERIES_KEYS, buckets, *totals)


def request_counter_series(
    spark: SparkSession, source: Source, *, seconds: int = SCRAPE_INTERVAL_SECONDS
) -> DataFrame:
    """Reconstruct the cumulative request counters at each scrape where they increased.

    Scrapes occur at every multiple of `seconds`. Each row of `http_requests` is first counted in
    the next scrape strictly after its timestamp.
    """
    scraped_at = tumbling_window("ts", seconds)["end"].alias("scraped_at")
    increments = (
        _read_deduplicated_responses(
            spark, source, *SERIES_KEYS, scraped_at, "duration_s"
        )
        .groupBy(*SERIES_KEYS, "scraped_at")
        .agg(
            count("*").alias("increase"),
            zeroifnull(F.sum("duration_s")).alias("seconds"),
        )
    )
    counters = {"requests_total": col("increase"), "duration_sum_s": col("seconds")}
    prefix_sums = with_exclusive_prefix_sums(
        increments, SERIES_KEYS, ["scraped_at"], counters
    )
    running_totals = prefix_sums.withColumns(
        {name: col(name) + increment for name, increment in counters.items()}
    )
    return running_totals.drop("seconds")


def approx_latency_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p95 and p99 latency per route and day.

    Each estimate is an observed duration from `http_requests`, with a relative rank error below
    0.1%.
    """
    request_date = col("ts").cast("date").alias("request_date")
    responses = _read_deduplicated_responses(
        spark, source, "route", request_date, "duration_s"
    )
    probabilities = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    return approx_quantiles(
        responses, ["route", "request_date"], "duration_s", probabilities
    )


def served_version_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each model version's serving period, prediction count, mean price and latency.

    Returns one row per operation type and version in `prediction_logs`. Latency quantiles are
    exact.
    """
    keys = ["operation_type", "model_version"]
    logs = read_table(spark, source, "prediction_logs")
    version_stats = logs.groupBy(*keys).agg(
        count("*").alias("predictions"),
        F.min("requested_at").alias("first_served_at"),
        F.max("requested_at").alias("last_served_at"),
        avg(finite("predicted_price_usd")).alias("mean_price_usd"),
    )
    probabilities = {"latency_p50_ms": 0.5, "latency_p99_ms": 0.99}
    return version_stats.join(
        exact_quantiles(logs, keys, "latency_ms", probabilities).drop("n"), keys, "left"
    )
