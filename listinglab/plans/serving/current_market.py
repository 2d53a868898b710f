"""Evaluate the served models against the current market using manually collected listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from listinglab.functions.reshape import alias_columns
from listinglab.functions.statistics import RegressionMetrics
from listinglab.market import DRIFT_THRESHOLD, SERVED_FEATURES
from listinglab.models.spec import PREDICTED
from listinglab.operators.cleaning import CleaningRules, is_accepted
from listinglab.operators.quantiles import exact_quantiles
from listinglab.plans.monitoring.drift import detect_drift
from listinglab.plans.serving.predictions import (
    build_prediction_log_rows,
    load_serving_models,
)
from listinglab.plans.store.ingest import validate_new_listings
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, read_table
from listinglab.sources.tables import output_table


def price_gap_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Summarize the gap between predicted prices and asking prices in `new_listings`.

    Writes both prices for each listing to `price_gaps`. Does not modify the prediction log.
    """
    group_keys = ["operation_type", "model_version"]
    listings = _read_valid_listings(spark, source, rules)
    scored = load_serving_models(spark, source, model_dir).predict(listings)
    gap_pct = 100 * (col(PREDICTED) - col("price_usd")) / col("price_usd")
    detail_columns = alias_columns(
        {"model_version": col("version"), "gap_pct": gap_pct}
    )
    table = output_table(spark, output_dir, "price_gaps")
    table.replace(scored.select(*listings.columns, PREDICTED, *detail_columns))

    gaps = table.read()
    metrics = RegressionMetrics.of(PREDICTED)
    summary = gaps.groupBy(*group_keys).agg(
        count("*").alias("n"),
        metrics.mae.alias("mae_usd"),
        metrics.mape_pct.alias("mape_pct"),
    )
    quantiles = {"gap_p10": 0.1, "gap_median": 0.5, "gap_p90": 0.9}
    return summary.join(
        exact_quantiles(gaps, group_keys, "gap_pct", quantiles).drop("n"),
        group_keys,
        "left",
    )


def current_market_drift(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Score valid `new_listings` as simulated requests and check them for drift.

    Real traffic reflects user queries, whereas this measures how the market has changed since
    training. Writes the predictions to `listing_traffic` using the prediction log schema.
    """
    requests = _read_valid_listings(spark, source, rules).withColumnRenamed(
        "row_id", "request_id"
    )
    predictions = build_prediction_log_rows(
        requests, load_serving_models(spark, source, model_dir)
    )
    traffic = output_table(spark, output_dir, "listing_traffic")
    log_metrics("current_market_drift", **traffic.replace(predictions))
    return detect_drift(
        read_table(spark, source, "listing_features"), traffic.read(), threshold
    )


def _read_valid_listings(
    spark: SparkSession, source: Source, rules: CleaningRules
) -> DataFrame:
    """Return deduplicated new listings that pass the cleaning rules and have all model inputs."""
    bounds = rules.fit_bounds(read_table(spark, source, "listing_features"))
    return (
        validate_new_listings(read_table(spark, source, "new_listings"), bounds, rules)
        .where(is_accepted() & isnotnull("property_type") & (col("price_usd") > 0))
        .select("row_id", "received_at", "id", *SERVED_FEATURES, "price_usd")
        .distinct()
    )
