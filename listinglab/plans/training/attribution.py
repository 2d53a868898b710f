"""Select features by their contribution to model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from listinglab.functions.listings import (
    is_modelled_operation,
    has_valid_surface_and_price,
)
from listinglab.functions.reshape import alias_columns
from listinglab.functions.statistics import RegressionMetrics
from listinglab.market import HOME_REGION
from listinglab.models.fitting import fit
from listinglab.models.scoring import ModelSet
from listinglab.models.spec import PREDICTED, ModelInputs, Settings
from listinglab.operators.cleaning import CleaningRules, is_complete
from listinglab.operators.lookup import join_lookup
from listinglab.operators.splits import is_test, is_train, with_three_way_split
from listinglab.plans.listings.cleaning import CleaningPipeline
from listinglab.plans.listings.reposts import drop_reposts
from listinglab.sources.readers import Source, read_advertisements
from listinglab.sources.tables import output_table
from listinglab.sources.workspace import checkpoint

GROUP_KEYS = ["operation_type"]

# All property attributes available in an advertisement.
CANDIDATE_INPUTS = ModelInputs(
    ("surface", "surface_covered", "rooms", "bedrooms", "bathrooms", "lat", "lon"),
    ("province", "district", "property_type", "price_period"),
)
SCREENING_SETTINGS = Settings(max_depth=3, n_trees=40)


def feature_attribution(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    region: str = HOME_REGION,
    coverage: float = 0.9,
    rules: CleaningRules = CleaningRules(),
    settings: Settings = SCREENING_SETTINGS,
) -> DataFrame:
    """Rank candidate features by their Shapley values and select the most important ones.

    Fits one ln(price) model per operation type on the region's cleaned listings. Features are
    ranked by mean absolute contribution on the validation set and marked `kept` in that order until
    their cumulative share reaches `coverage`. To measure the cost of dropping the rest, a second
    model is fitted on the selected features only, and both are evaluated on the test set. Writes
    the `feature_attribution` table.
    """
    raw_df = read_advertisements(spark, source).where(col("l2") == region)
    deduped_df = drop_reposts(raw_df.where(is_complete("l4")), undescribed=lit(True))
    deduped_df = deduped_df.drop("title", "description")
    listings = (
        CleaningPipeline(deduped_df, rules)
        .listings()
        .where(has_valid_surface_and_price() & is_modelled_operation())
    )
    df = with_three_way_split(
        listings.withColumnsRenamed({"l3": "province", "l4": "district"})
    )
    df = checkpoint(
        df.select("id", *GROUP_KEYS, *CANDIDATE_INPUTS.names, "price_usd", "split")
    )
    train_df = df.where(is_train())
    full_models = fit(train_df, GROUP_KEYS, [settings], CANDIDATE_INPUTS)
    ranking = checkpoint(
        _rank_features(full_models, df.where("split = 'validation'"), coverage)
    )
    reduced_models = fit(
        _mask_unselected_features(train_df, ranking),
        GROUP_KEYS,
        [settings],
        CANDIDATE_INPUTS,
    )

    for name, models in (
        ("mape_all_pct", full_models),
        ("mape_kept_pct", reduced_models),
    ):
        grouped_predictions = models.predict(df.where(is_test())).groupBy(*GROUP_KEYS)
        ranking = ranking.join(
            grouped_predictions.agg(
                RegressionMetrics.of(PREDICTED).mape_pct.alias(name)
            ),
            GROUP_KEYS,
            "left",
        )
    table = output_table(spark, output_dir, "feature_attribution")
    table.replace(ranking)
    return table.read()


def _rank_features(models: ModelSet, df: DataFrame, coverage: float) -> DataFrame:
    """Rank features per operation type by mean absolute contribution to predictions on `df`."""
    exploded_contributions = posexplode("contributions").alias("input", "contribution")
    importance_df = (
        models.with_contributions(df)
        .select(*GROUP_KEYS, exploded_contributions)
        .groupBy(*GROUP_KEYS, "input")
        .agg(
            count("*").alias("n_explained"), avg(F.abs("contribution")).alias("weight")
        )
    )
    weight = col("weight")
    group_window = Window.partitionBy(*GROUP_KEYS)
    rank_window = group_window.orderBy(weight.desc(), "input")
    total = F.sum(weight).over(group_window)
    output_cols = {
        "feature": lit(models.inputs.names)[col("input")],
        "position": row_number().over(rank_window),
        "n_explained": col("n_explained"),
        "mean_abs_contribution": weight,
        "share": try_divide(weight, total),
        "kept": F.sum(weight).over(rank_window) - weight < coverage * total,
    }
    return importance_df.select(*GROUP_KEYS, *alias_columns(output_cols))


def _mask_unselected_features(df: DataFrame, ranking: DataFrame) -> DataFrame:
    """Set features to null where they were not selected for the row's operation type."""
    selected_df = (
        ranking.where("kept")
        .groupBy(*GROUP_KEYS)
        .agg(collect_list("feature").alias("kept"))
    )
    masked_cols = {
        n: when(array_contains("kept", n), col(n)) for n in CANDIDATE_INPUTS.names
    }
    return join_lookup(df, selected_df, GROUP_KEYS).withColumns(masked_cols)
