"""Evaluate hyperparameter tuning trials from their stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, stddev_pop, try_divide

from listinglab.functions.numbers import finite, is_finite, is_positive
from listinglab.functions.reshape import alias_columns
from listinglab.functions.statistics import (
    PARITY_TOLERANCE,
    RegressionMetrics,
    is_close,
)
from listinglab.models.evaluation import with_baseline_price
from listinglab.models.exports import ParityError
from listinglab.models.spec import NAIVE, PREDICTED
from listinglab.operators.ordering import top_n_per_group
from listinglab.operators.splits import is_test, is_train
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, read_table
from listinglab.sources.tables import output_table

CONFIG_KEYS = ["operation_type", "config"]
FOLD_KEYS = [*CONFIG_KEYS, "fold"]


def _read_trial_predictions(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid predictions in dollars, dropping exact duplicates written by retried trials."""
    df = read_table(spark, source, "trial_predictions").drop("exported_log_prediction")
    valid_df = df.where(
        is_finite("log_prediction") & is_positive("price_usd")
    ).distinct()
    return valid_df.withColumn(PREDICTED, exp("log_prediction"))


def regression_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute R-squared, RMSE, MAE and MAPE on dollar prices for each trial, fold and split.

    Reads the log-scale predictions in `trial_predictions`. R-squared is relative to each group's
    own mean price, and is null if all prices in the group are equal.
    """
    metrics = RegressionMetrics.of(PREDICTED)
    agg_exprs = {
        "r2": metrics.r2,
        "rmse": metrics.rmse,
        "mae": metrics.mae,
        "mape_pct": metrics.mape_pct,
    }
    grouped_predictions = _read_trial_predictions(spark, source).groupBy(
        *FOLD_KEYS, "split"
    )
    return grouped_predictions.agg(count("*").alias("n"), *alias_columns(agg_exprs))


def overfit_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare training and test metrics; positive gaps indicate overfitting.

    Returns one row per operation type, configuration and fold in `trial_predictions`.
    """
    train, test = (
        RegressionMetrics.of(PREDICTED).where(split)
        for split in (is_train(), is_test())
    )
    agg_exprs = {
        "train_r2": train.r2,
        "test_r2": test.r2,
        "r2_gap": train.r2 - test.r2,
        "train_mape_pct": train.mape_pct,
        "test_mape_pct": test.mape_pct,
        "mape_gap": test.mape_pct - train.mape_pct,
    }
    predictions = _read_trial_predictions(spark, source).where(is_train() | is_test())
    return predictions.groupBy(*FOLD_KEYS).agg(*alias_columns(agg_exprs))


def cv_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize cross-validation metrics per configuration, weighting folds equally.

    Uses only the held-out rows of `trial_predictions`. A large `std_r2` means that a good score on
    a single split may be due to chance.
    """
    agg_exprs = {
        "n_folds": count("*"),
        "mean_r2": avg("r2"),
        "std_r2": stddev_pop("r2"),
        "mean_mape_pct": avg("mape_pct"),
    }
    return (
        regression_metrics(spark, source)
        .where(is_test())
        .groupBy(*CONFIG_KEYS)
        .agg(*alias_columns(agg_exprs))
    )


def best_config(spark: SparkSession, source: Source, *, limit: int = 3) -> DataFrame:
    """Rank each operation type's configurations by their held-out MAPE over all folds.

    Rows in `trial_predictions` are pooled across folds. `position` 1 is the best configuration.
    """
    holdout_df = _read_trial_predictions(spark, source).where(is_test())
    scores = holdout_df.groupBy(*CONFIG_KEYS).agg(
        count("*").alias("n"),
        RegressionMetrics.of(PREDICTED).mape_pct.alias("val_mape_pct"),
    )
    top_configs = top_n_per_group(
        scores, ["operation_type"], [F.round("val_mape_pct", 6), "config"], limit
    )
    return top_configs.select(
        "operation_type", "position", "config", "n", "val_mape_pct"
    )


def baseline_verdict(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each trial and fold against a baseline that predicts the mean price.

    A fold of `trial_predictions` beats the baseline if its held-out R-squared is above 0.
    `mape_improvement` is the MAPE of the fold's mean training price divided by the model's MAPE.
    """
    model_metrics = RegressionMetrics.of(PREDICTED)
    baseline_metrics = RegressionMetrics.of(NAIVE)
    agg_exprs = {
        "r2": model_metrics.r2,
        "mape_pct": model_metrics.mape_pct,
        "naive_mape_pct": baseline_metrics.mape_pct,
        "mape_improvement": try_divide(
            baseline_metrics.mape_pct, model_metrics.mape_pct
        ),
        "beats_baseline": (model_metrics.r2 > 0).eqNullSafe(True),
    }
    holdout_df = with_baseline_price(_read_trial_predictions(spark, source), FOLD_KEYS)
    return holdout_df.groupBy(*FOLD_KEYS).agg(*alias_columns(agg_exprs))


def prediction_parity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    tolerance: float = PARITY_TOLERANCE,
    strict: bool = False,
) -> DataFrame:
    """Check that exported trial models match the original predictions on the held-out rows.

    Writes the `parity_report` table, then raises `ParityError` if `strict` is set and any trial
    failed the check.
    """
    original = finite("log_prediction")
    exported = finite("exported_log_prediction")
    is_match = is_close(original, exported, tolerance)
    agg_exprs = {
        "n": count("*"),
        "n_missing": count_if(is_match.isNull()),
        "n_mismatches": count_if(~is_match),
        "max_abs_diff": F.max(F.abs(original - exported)),
        "matches": count_if(is_match) == count("*"),
    }
    holdout_df = read_table(spark, source, "trial_predictions").where(is_test())
    report_df = (
        holdout_df.drop("split", "price_usd")
        .distinct()
        .groupBy(*CONFIG_KEYS)
        .agg(*alias_columns(agg_exprs))
    )
    table = output_table(spark, output_dir, "parity_report")
    write_metrics = table.replace(report_df, failing=count_if(~col("matches")))
    log_metrics(
        "prediction_parity",
        trials=write_metrics["rows"],
        failing=write_metrics["failing"],
    )
    if strict and write_metrics["failing"]:
        raise ParityError(
            f"{write_metrics['failing']} exported models differ, see {table.path}"
        )
    return table.read()
