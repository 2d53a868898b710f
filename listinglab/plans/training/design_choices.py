"""Model design experiments: features, segmentation, target transform and categorical encoding."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, ln, when

from listinglab.functions.reshape import explode_values, alias_columns, explode_records
from listinglab.functions.statistics import RegressionMetrics
from listinglab.market import CATEGORICAL_FEATURES, NUM_FOLDS
from listinglab.models.evaluation import cross_validate
from listinglab.models.fitting import fit
from listinglab.models.spec import NAIVE, PREDICTED, PRICE_INPUTS, ModelInputs, Settings
from listinglab.operators.dictionary import explode_categories
from listinglab.operators.splits import (
    explode_folds,
    is_test,
    is_train,
    with_hash_split,
    with_hash_fold,
)
from listinglab.operators.target_encoding import (
    DISTRICT_PRICE,
    DistrictPriceEncoder,
    with_district_price,
)
from listinglab.session import map_concurrently
from listinglab.sources.readers import (
    Source,
    read_modelled_listings,
    read_priced_listings,
)

GROUP_KEYS = ["operation_type"]

INPUTS_WITH_OPERATION = ModelInputs(
    PRICE_INPUTS.numeric, (*CATEGORICAL_FEATURES, "operation_type")
)
INPUTS_WITH_DISTRICT_PRICE = ModelInputs(
    (*PRICE_INPUTS.numeric, DISTRICT_PRICE), CATEGORICAL_FEATURES
)
# Raw prices and mixed operation types need deeper trees to capture multiplicative effects.
DEEP_TREE_SETTINGS = Settings(max_depth=4)


def feature_ablation(
    spark: SparkSession,
    source: Source,
    *,
    folds: int = NUM_FOLDS,
    settings: Settings = Settings.trial(),
) -> DataFrame:
    """Cross-validate the model without the district price and with two variants of it.

    'fold_fitted' is refitted on each fold's training set. 'whole_table' includes the held-out
    prices, so any improvement over 'fold_fitted' is target leakage.
    """
    listings = with_hash_fold(read_modelled_listings(spark, source), folds)
    leaky_df = with_district_price(listings).withColumnRenamed(
        DISTRICT_PRICE, "whole_table"
    )
    folds_df = explode_folds(leaky_df.drop("district_rows"), folds)
    encoded_df = DistrictPriceEncoder.fit_per_fold(listings, folds).encode(
        folds_df, is_train()
    )
    district_prices = {
        "without": lit(None).cast("double"),
        "whole_table": col("whole_table"),
        "fold_fitted": col("fold_fitted"),
    }
    exploded_variants = explode_records(
        {"variant": name, DISTRICT_PRICE: x} for name, x in district_prices.items()
    )
    variants_df = encoded_df.withColumnRenamed(DISTRICT_PRICE, "fold_fitted").select(
        "*", exploded_variants
    )
    scores = cross_validate(
        variants_df, [*GROUP_KEYS, "variant"], [settings], INPUTS_WITH_DISTRICT_PRICE
    )
    return scores.drop("candidate")


def unified_vs_segmented(
    spark: SparkSession, source: Source, *, settings: Settings = DEEP_TREE_SETTINGS
) -> DataFrame:
    """Compare a unified model with separate sale and rental models, on raw and log prices.

    All four setups are evaluated in dollars on each operation type's test set, because a pooled
    metric would hide how poorly the unified raw-price model performs on rentals.
    """
    segments = {"unified": lit("all"), "segmented": col("operation_type")}
    is_log = col("target") == "log"

    def explode_setups(df: DataFrame) -> DataFrame:
        scopes = explode_records(
            {"scope": scope, "segment": name} for scope, name in segments.items()
        )
        return df.select("*", scopes).withColumn(
            "target", explode_values(["raw", "log"])
        )

    listings = with_hash_split(read_modelled_listings(spark, source))
    label = when(is_log, ln("price_usd")).otherwise(col("price_usd"))
    train_df = explode_setups(listings.where(is_train()))
    models = fit(
        train_df, ["segment", "target"], [settings], INPUTS_WITH_OPERATION, label
    )

    predicted_usd = when(is_log, col(PREDICTED)).otherwise(col("prediction"))
    metrics = RegressionMetrics(col("price_usd"), predicted_usd)
    # The baseline is the mean price per operation type, which only the segmented models provide.
    baseline_mae = when(col("scope") == "segmented", RegressionMetrics.of(NAIVE).mae)
    agg_exprs = {
        "n_test": count("*"),
        "r2": metrics.r2,
        "mae": metrics.mae,
        "naive_mae": F.max(baseline_mae).over(Window.partitionBy(*GROUP_KEYS)),
    }
    predictions = models.predict(explode_setups(listings.where(is_test())))
    return (
        predictions.groupBy(*GROUP_KEYS, "scope", "target")
        .agg(*alias_columns(agg_exprs))
        .dropna(subset="naive_mae")
    )


def encoding_comparison(
    spark: SparkSession, source: Source, *, settings: Settings = DEEP_TREE_SETTINGS
) -> DataFrame:
    """Compare native categorical splits with one-hot encoding.

    Both models are trained on raw prices across all operation types. The one-hot vocabulary covers
    both the training and test sets, and `n_features` is the size of the fitted feature vector.
    """
    inputs = INPUTS_WITH_OPERATION
    metrics = RegressionMetrics.of("prediction")
    listings = with_hash_split(read_priced_listings(spark, source))
    n_train, n_test = listings.agg(count_if(is_train()), count_if(is_test())).first()

    def count_features(one_hot: bool) -> int:
        categories = listings.select(explode_categories(inputs.categorical)).distinct()
        return (
            len(inputs.numeric) + categories.count() if one_hot else len(inputs.names)
        )

    def evaluate_encoding(encoding: str) -> DataFrame:
        df = listings.withColumn("encoding", lit(encoding))
        one_hot = encoding == "one_hot"
        train_df = df.where(is_train())
        candidate = replace(settings, one_hot=one_hot)
        vocabulary_df = df if one_hot else train_df
        models = fit(
            train_df, ["encoding"], [candidate], inputs, col("price_usd"), vocabulary_df
        )
        agg_exprs = {
            "encoding": encoding,
            "n_features": (
                models.labels("n_features")[0] if n_train else count_features(one_hot)
            ),
            "n_train": lit(n_train).cast("bigint"),
            "n_test": lit(n_test).cast("bigint"),
            "r2": metrics.r2,
            "mae": metrics.mae,
            "naive_mae": RegressionMetrics.of(NAIVE).mae,
        }
        return models.predict(df.where(is_test())).agg(*alias_columns(agg_exprs))

    return DataFrame.union(
        *map_concurrently(spark, evaluate_encoding, ["native", "one_hot"])
    )
