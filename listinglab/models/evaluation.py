"""Evaluate price models in USD against a naive baseline, the mean training price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, count_if, stddev_pop

from listinglab.functions.reshape import alias_columns
from listinglab.functions.statistics import RegressionMetrics
from listinglab.models.fitting import fit
from listinglab.models.scoring import ModelSet
from listinglab.models.spec import NAIVE, PREDICTED, PRICE_INPUTS, ModelInputs, Settings
from listinglab.operators.lookup import join_lookup
from listinglab.operators.splits import is_test, is_train

# The metrics that every training run logs.
RUN_METRICS = (
    "train_r2",
    "train_mape_pct",
    "test_r2",
    "test_rmse",
    "test_mae",
    "test_mape_pct",
    "naive_mean_mape_pct",
    "r2_gap",
)


def with_baseline_price(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the test rows with their group's `n_train` and mean training price.

    Groups without training rows are dropped.
    """
    train_groups = df.where(is_train()).groupBy(*keys)
    baseline_df = train_groups.agg(
        count("*").alias("n_train"), avg("price_usd").alias(NAIVE)
    )
    return join_lookup(df.where(is_test()), baseline_df, keys, "inner")


def compute_run_metrics(df: DataFrame, models: ModelSet) -> DataFrame:
    """Compute `n_test` and `RUN_METRICS` per model in one pass. Requires a `split` column."""
    metrics = RegressionMetrics.of(PREDICTED)
    train_metrics = metrics.where(is_train())
    test_metrics = metrics.where(is_test())
    aggregations = {
        "n_test": count_if(is_test()),
        "train_r2": train_metrics.r2,
        "train_mape_pct": train_metrics.mape_pct,
        "test_r2": test_metrics.r2,
        "test_rmse": test_metrics.rmse,
        "test_mae": test_metrics.mae,
        "test_mape_pct": test_metrics.mape_pct,
        "naive_mean_mape_pct": RegressionMetrics.of(NAIVE).where(is_test()).mape_pct,
    }
    metrics_df = (
        models.predict(df).groupBy(*models.keys).agg(*alias_columns(aggregations))
    )
    return metrics_df.withColumn("r2_gap", col("train_r2") - col("test_r2"))


def cross_validate(
    df: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[Settings],
    inputs: ModelInputs = PRICE_INPUTS,
    **extra_metrics: Column,
) -> DataFrame:
    """Fit and evaluate a model per group, `candidate` and `fold`.

    Input rows must already be replicated across all folds. Returns `n_train`, `n_valid`, any
    `extra_metrics` aggregated over the scored rows of both splits, and the validation `r2` with
    its mean and standard deviation across folds.
    """
    models = fit(df.where(is_train()), [*keys, "fold"], candidates, inputs)
    scored_df = models.predict(df if extra_metrics else df.where(~is_train()))
    metrics_df = scored_df.groupBy(*keys, "candidate", "fold", "n_train").agg(
        count_if(~is_train()).alias("n_valid"),
        *alias_columns(extra_metrics),
        RegressionMetrics.of(PREDICTED).where(~is_train()).r2.alias("r2"),
    )
    return with_r2_stats(metrics_df.where("n_valid > 0"), [*keys, "candidate"])


def with_r2_stats(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `mean_r2` and the population `std_r2` over each group's few folds or seeds."""
    group_window = Window.partitionBy(*keys)
    return metrics_df.withColumns(
        {
            "mean_r2": avg("r2").over(group_window),
            "std_r2": stddev_pop("r2").over(group_window),
        }
    )
