"""Price model validation: mean baseline, out-of-time tests, seed stability and loss curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    when,
)

from listinglab.functions.dates import month_start
from listinglab.functions.reshape import explode_values, alias_columns
from listinglab.functions.statistics import RegressionMetrics
from listinglab.market import HELD_OUT_MONTH, SEED
from listinglab.models.evaluation import with_baseline_price, with_r2_stats
from listinglab.models.fitting import fit
from listinglab.models.spec import NAIVE, PREDICTED, Settings
from listinglab.operators.lookup import join_lookup
from listinglab.operators.splits import (
    is_test,
    is_train,
    with_hash_split,
    with_month_split,
)
from listinglab.operators.target_encoding import DISTRICT_PRICE, with_district_price
from listinglab.plans.training.design_choices import INPUTS_WITH_DISTRICT_PRICE
from listinglab.reporting import log_metrics
from listinglab.sources.readers import (
    Source,
    read_modelled_listings,
    read_priced_listings,
)

GROUP_KEYS = ["operation_type"]

# Unregularized and lightly regularized configurations, as (max_depth, min_leaf_rows).
NAMED_SETTINGS = {"default": Settings.trial(6, 1), "restrained": Settings.trial(5, 3)}


def naive_baseline(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Evaluate the baseline every model must beat: always predicting the mean training price.

    Returns one row per operation type in `listing_features` that has both train and test rows.
    """
    holdout_df = with_baseline_price(
        with_hash_split(read_priced_listings(spark, source), seed), GROUP_KEYS
    )
    baseline_metrics = RegressionMetrics.of(NAIVE)
    metrics = {
        "n_test": count("*"),
        "train_mean_usd": F.max(NAIVE),
        # A constant prediction cannot beat the test set mean, so a positive value is rounding error.
        "r2": when(baseline_metrics.r2 > 0, 0.0).otherwise(baseline_metrics.r2),
        "rmse": baseline_metrics.rmse,
        "mae": baseline_metrics.mae,
        "mape_pct": baseline_metrics.mape_pct,
    }
    return holdout_df.groupBy(*GROUP_KEYS, "n_train").agg(*alias_columns(metrics))


def out_of_time_validation(
    spark: SparkSession,
    source: Source,
    *,
    month: str = HELD_OUT_MONTH,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train on the months before `month` (yyyy-MM) and predict prices for that month's listings.

    Unlike a random split, this measures performance under unseen market conditions. Later rows of
    `listing_features` are ignored. R-squared and MAPE for both periods are logged to the run report.
    """
    listings = with_month_split(read_modelled_listings(spark, source), month)
    models = fit(listings.where(is_train()), GROUP_KEYS, [settings])
    model_metrics = RegressionMetrics.of(PREDICTED)
    metrics = {
        "rows": count("*"),
        "r2": model_metrics.r2,
        "mape_pct": model_metrics.mape_pct,
    }
    split_scores = (
        models.predict(listings)
        .groupBy(*GROUP_KEYS, "split")
        .agg(*alias_columns(metrics))
    )
    for row in split_scores.collect():
        log_metrics("out_of_time_validation", **row.asDict())
    return models.predict(listings.where(is_test())).select(
        "id", *GROUP_KEYS, "price_usd", PREDICTED, NAIVE
    )


def out_of_time_settings(
    spark: SparkSession, source: Source, *, month: str = HELD_OUT_MONTH
) -> DataFrame:
    """Evaluate default and regularized models with the district price on a holdout `month` (yyyy-MM).

    Both the district price encoding and the models are fitted only on earlier months. Returns one
    row per operation type and setting, with metrics for both periods.
    """
    listings = with_month_split(read_modelled_listings(spark, source), month)
    listings = with_district_price(listings, is_train())
    models = fit(
        listings.where(is_train()),
        GROUP_KEYS,
        [*NAMED_SETTINGS.values()],
        INPUTS_WITH_DISTRICT_PRICE,
    )
    train, test = (
        RegressionMetrics.of(PREDICTED).where(split)
        for split in (is_train(), is_test())
    )
    metrics = {
        "n_test": count_if(is_test()),
        "mean_district_price": avg(when(is_test(), col(DISTRICT_PRICE))),
        "train_r2": train.r2,
        "train_mape_pct": train.mape_pct,
        "test_r2": test.r2,
        "test_mape_pct": test.mape_pct,
        "naive_mape_pct": RegressionMetrics.of(NAIVE).where(is_test()).mape_pct,
    }
    setting = lit([*NAMED_SETTINGS])[col("candidate")].alias("setting")
    scores = (
        models.predict(listings)
        .groupBy(*GROUP_KEYS, setting, "n_train")
        .agg(*alias_columns(metrics))
    )
    return scores.where("n_test > 0")


def monthly_backtest(
    spark: SparkSession,
    source: Source,
    *,
    min_train_rows: int = 20,
    settings: Settings = Settings.trial(),
) -> DataFrame:
    """Run an expanding-window backtest: evaluate each month with a model trained on all earlier months.

    Returns one row per operation type and month with at least `min_train_rows` earlier listings.
    """
    keys = [*GROUP_KEYS, "month"]
    listings = read_modelled_listings(spark, source).withColumn(
        "month", month_start("created_on")
    )
    months_df = listings.groupBy(*GROUP_KEYS).agg(collect_set("month").alias("months"))
    later_month = explode(
        F.filter("months", lambda test_month: test_month > col("month"))
    )
    train_df = join_lookup(listings, months_df, GROUP_KEYS).withColumn(
        "month", later_month
    )
    models = fit(train_df, keys, [settings])
    scores = models.predict(listings).groupBy(*keys, "n_train").agg(*_holdout_metrics())
    return scores.where(col("n_train") >= min_train_rows)


def seed_stability(
    spark: SparkSession,
    source: Source,
    *,
    seeds: Sequence[int] = (SEED, 1, 2, 3, 4),
    settings: Settings = Settings.trial(),
) -> DataFrame:
    """Repeat the train/test split with several seeds to measure how much scores vary by chance.

    Returns one row per operation type and seed, with the mean and spread of each type's R-squared.
    """
    keys = [*GROUP_KEYS, "seed"]
    replicated_df = read_modelled_listings(spark, source).withColumn(
        "seed", explode_values(seeds)
    )
    listings = with_hash_split(replicated_df, col("seed"))
    models = fit(listings.where(is_train()), keys, [settings])
    predictions = models.predict(listings.where(is_test()))
    return with_r2_stats(
        predictions.groupBy(*keys, "n_train").agg(*_holdout_metrics()), GROUP_KEYS
    )


def boosting_loss_curve(
    spark: SparkSession, source: Source, *, settings: Settings = Settings(n_trees=100)
) -> DataFrame:
    """Compute log-scale train and test RMSE per boosting iteration to show where overfitting starts.

    Returns one row per operation type and number of trees, from a single fit and scoring pass.
    """
    listings = with_hash_split(read_modelled_listings(spark, source))
    staged_df = fit(listings.where(is_train()), GROUP_KEYS, [settings]).with_stages(
        listings
    )
    predictions = staged_df.select(
        "*", posexplode("stages").alias("n_trees", "prediction")
    )
    squared_error = expr("pow(ln(price_usd) - prediction, 2)")

    def rmse(split: Column) -> Column:
        return sqrt(avg(when(split, squared_error)))

    loss_curve = predictions.groupBy(*GROUP_KEYS, "n_trees").agg(
        rmse(is_train()).alias("train_rmse"), rmse(is_test()).alias("test_rmse")
    )
    start_rmse = first("train_rmse").over(
        Window.partitionBy(*GROUP_KEYS).orderBy("n_trees")
    )
    return loss_curve.where(isnotnull("test_rmse")).withColumn("start_rmse", start_rmse)


def _holdout_metrics() -> list[Column]:
    model_metrics = RegressionMetrics.of(PREDICTED)
    return alias_columns(
        {
            "n_test": count("*"),
            "r2": model_metrics.r2,
            "mape_pct": model_metrics.mape_pct,
            "naive_mape_pct": RegressionMetrics.of(NAIVE).mape_pct,
        }
    )
