"""Hyperparameter tuning. All candidates, folds and operation types are fitted in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count_if,
    desc_nulls_last,
    first,
    lit,
    when,
)

from listinglab.functions.reshape import alias_columns
from listinglab.functions.statistics import RegressionMetrics
from listinglab.market import NUM_FOLDS
from listinglab.models.evaluation import cross_validate
from listinglab.models.fitting import fit
from listinglab.models.spec import NAIVE, PREDICTED, Settings
from listinglab.operators.splits import (
    explode_folds,
    is_test,
    is_train,
    with_hash_split,
    with_hash_fold,
    with_three_way_split,
)
from listinglab.operators.target_encoding import DISTRICT_PRICE, DistrictPriceEncoder
from listinglab.plans.training.design_choices import INPUTS_WITH_DISTRICT_PRICE
from listinglab.sources.readers import Source, read_modelled_listings

GROUP_KEYS = ["operation_type"]

# Parameter grid for cross-validation, as (max_depth, min_leaf_rows).
CV_GRID = tuple(
    starmap(Settings.trial, [(5, 3), (6, 1), (3, 10), (2, 10), (2, 20), (1, 10)])
)

# Parameter grid for a single validation set: every combination of max_depth, min_leaf_rows and subsample_pct.
VALIDATION_GRID = tuple(
    starmap(Settings.trial, product((2, 3, 4, 6), (1, 3, 5, 10), (70, 100)))
)

# An unregularized baseline and three hand-picked regularized configurations.
REGULARIZATION_GRID = tuple(
    starmap(Settings, [(6, 1, 100), (3, 5, 80), (3, 10, 70), (4, 10, 80)])
)


def grid_search_cv(
    spark: SparkSession,
    source: Source,
    *,
    candidates: Sequence[Settings] = CV_GRID,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate tree depth and leaf size, flagging each type's best mean R-squared as `chosen`.

    Returns one row per operation type, candidate and fold, since the variance across folds matters
    as much as the mean. Adding candidates does not add scans of `listing_features`.
    """
    listings = with_hash_fold(read_modelled_listings(spark, source), folds)
    scores = cross_validate(explode_folds(listings, folds), GROUP_KEYS, candidates)
    return _flag_best_candidate(scores, candidates)


def grid_search_district_price(
    spark: SparkSession,
    source: Source,
    *,
    candidates: Sequence[Settings] = CV_GRID,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate with the district price feature to see if any candidate makes it reliable.

    Like `grid_search_cv`, but adds the target-encoded district price, fitted only on each fold's
    training rows. A `train_r2` far above `r2` indicates target leakage through the encoding.
    """
    listings = with_hash_fold(read_modelled_listings(spark, source), folds)
    encoder = DistrictPriceEncoder.fit_per_fold(listings, folds)
    scores = cross_validate(
        encoder.encode(explode_folds(listings, folds), is_train()),
        GROUP_KEYS,
        candidates,
        INPUTS_WITH_DISTRICT_PRICE,
        mean_district_price=avg(when(~is_train(), col(DISTRICT_PRICE))),
        train_r2=RegressionMetrics.of(PREDICTED).where(is_train()).r2,
    )
    return _flag_best_candidate(scores, candidates)


def grid_search_validation(
    spark: SparkSession,
    source: Source,
    *,
    candidates: Sequence[Settings] = VALIDATION_GRID,
) -> DataFrame:
    """Select each operation type's best candidate by validation MAPE and report its test MAPE.

    This is cheaper than cross-validation but relies on a single split of `listing_features`. Only
    the `chosen` row has a test score, so the test set cannot influence model selection.
    """
    listings = with_three_way_split(read_modelled_listings(spark, source))
    models = fit(listings.where(is_train()), GROUP_KEYS, candidates)
    holdout_df = models.predict(listings.where(~is_train()))
    metrics = {
        "n_valid": count_if(~is_test()),
        "n_test": count_if(is_test()),
        "val_mape_pct": RegressionMetrics.of(PREDICTED).where(~is_test()).mape_pct,
        "naive_mape_pct": RegressionMetrics.of(NAIVE).where(~is_test()).mape_pct,
        "test_mape_pct": RegressionMetrics.of(PREDICTED).where(is_test()).mape_pct,
    }
    scores = holdout_df.groupBy(*GROUP_KEYS, "candidate", "n_train").agg(
        *alias_columns(metrics)
    )
    complete_scores = scores.where("n_valid > 0 AND n_test > 0")
    return complete_scores.withColumn("chosen", _is_best(asc("val_mape_pct"))).select(
        *GROUP_KEYS,
        *_candidate_param_columns(
            candidates, "max_depth", "min_leaf_rows", "subsample_pct"
        ),
        *("n_train", "n_valid", "val_mape_pct", "naive_mape_pct", "chosen"),
        when(col("chosen"), col("test_mape_pct")).alias("test_mape_pct"),
    )


def regularization_comparison(
    spark: SparkSession,
    source: Source,
    *,
    candidates: Sequence[Settings] = REGULARIZATION_GRID,
) -> DataFrame:
    """Compare train and test scores across different levels of regularization.

    Any regularization narrows `r2_gap`; useful regularization also improves the test scores.
    Returns one row per operation type in `listing_features` and candidate.
    """
    listings = with_hash_split(read_modelled_listings(spark, source))
    models = fit(listings.where(is_train()), GROUP_KEYS, candidates)
    train, test = (
        RegressionMetrics.of(PREDICTED).where(split)
        for split in (is_train(), is_test())
    )
    metrics = {
        "n_test": count_if(is_test()),
        "train_r2": train.r2,
        "test_r2": test.r2,
        "r2_gap": train.r2 - test.r2,
        "test_mape_pct": test.mape_pct,
    }
    scores = (
        models.predict(listings)
        .groupBy(*GROUP_KEYS, "candidate", "n_train")
        .agg(*alias_columns(metrics))
    )
    param_columns = _candidate_param_columns(
        candidates, "max_depth", "min_leaf_rows", "subsample_pct"
    )
    return scores.select(*GROUP_KEYS, *param_columns, "n_train", *metrics)


def _flag_best_candidate(
    scores: DataFrame, candidates: Sequence[Settings]
) -> DataFrame:
    """Label `scores` with their hyperparameters and flag each type's best mean R-squared as `chosen`."""
    return scores.select(
        *GROUP_KEYS,
        *_candidate_param_columns(candidates, "max_depth", "min_leaf_rows"),
        *scores.drop(*GROUP_KEYS, "candidate").columns,
        _is_best(desc_nulls_last("mean_r2")).alias("chosen"),
    )


def _is_best(order_by: Column) -> Column:
    """Return whether the candidate ranks first for its operation type; ties go to the lowest index."""
    window = Window.partitionBy(*GROUP_KEYS).orderBy(order_by, "candidate")
    return col("candidate") == first("candidate").over(window)


def _candidate_param_columns(
    candidates: Sequence[Settings], *fields: str
) -> list[Column]:
    """Return a column for each named hyperparameter, looked up by the row's `candidate` index."""
    values_by_field = {
        field: [getattr(params, field) for params in candidates] for field in fields
    }
    return [
        lit(values)[col("candidate")].alias(field)
        for field, values in values_by_field.items()
    ]
