"""Categorical encoding and detection of categories not seen in training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, bool_or, col, count_if, lit

from listinglab.market import (
    CATEGORICAL_FEATURES,
    HELD_OUT_MONTH,
    MODELLED_OPERATIONS,
    SEED,
)
from listinglab.operators.dictionary import (
    ENTRY_KEYS,
    explode_categories,
    build_dictionary_lookup,
    build_sorted_dictionary,
    with_category_codes,
)
from listinglab.operators.ordering import with_row_number
from listinglab.operators.splits import (
    is_test,
    is_train,
    with_hash_split,
    with_month_split,
)
from listinglab.sources.category_lists import CategoryLists
from listinglab.sources.readers import (
    Source,
    read_modelled_listings,
    read_priced_listings,
    read_table,
)
from listinglab.sources.tables import output_table
from listinglab.sources.workspace import resolve_output_folder

ONE_HOT_FEATURES = (*CATEGORICAL_FEATURES, "operation_type")


def category_dictionary(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Index each model's categories in sorted order and write one JSON file per operation type.

    Codes start at 0 and are fitted on the training rows of `listing_features` only, so values found
    only in the test set stay unknown. Returns the dictionary as read back from the files.
    """
    folder = resolve_output_folder(spark, output_dir)
    train = with_hash_split(read_modelled_listings(spark, source), seed).where(
        is_train()
    )
    dictionary = build_sorted_dictionary(
        train, ["operation_type"], CATEGORICAL_FEATURES
    )
    category_files = [
        CategoryLists(spark, folder, operation) for operation in MODELLED_OPERATIONS
    ]
    for file in category_files:
        file.write(dictionary)
    return reduce(DataFrame.unionByName, (file.read() for file in category_files)).drop(
        "export_id"
    )


def one_hot_features(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode district, property type and operation type as a single sparse vector.

    The `one_hot_features` table holds each listing's surface, the vector's `width` and its three
    non-zero indices. The `indicators` table maps each index to its feature and value.
    """
    folder = resolve_output_folder(spark, output_dir)
    listings = read_table(spark, source, "listing_features")
    categories = listings.select(explode_categories(ONE_HOT_FEATURES)).distinct()
    feature_order = array_position(lit(list(ONE_HOT_FEATURES)), col("column_name"))
    indexed = with_row_number(categories, [], [feature_order, "value"], "code", start=0)
    indicators = build_dictionary_lookup(
        indexed.withColumn("code", col("code").cast("int")), []
    )
    index_mapping = indicators.entries.withColumnsRenamed(
        {"code": "indicator", "column_name": "feature"}
    )
    width = output_table(spark, folder, "indicators").replace(index_mapping)["rows"]

    table = output_table(spark, folder, "one_hot_features")
    indices = (col(f"{name}_code").alias(f"{name}_index") for name in ONE_HOT_FEATURES)
    encoded = with_category_codes(listings, indicators, ONE_HOT_FEATURES)
    table.replace(encoded.select("id", "surface", lit(width).alias("width"), *indices))
    return table.read().drop("surface")


def unseen_categories(
    spark: SparkSession,
    source: Source,
    *,
    month: str = HELD_OUT_MONTH,
    seed: int = SEED,
) -> DataFrame:
    """Find test categories missing from the training set, for the random and out-of-time splits.

    A model treats such values as missing, so many of them would explain a poor test score. Each
    operation type in `listing_features` is checked separately.
    """
    listings = read_priced_listings(spark, source)
    random_split = with_hash_split(listings, seed).withColumn(
        "split_kind", lit("random")
    )
    month_split = with_month_split(listings, month).withColumn(
        "split_kind", lit("out_of_time")
    )
    keys = ["split_kind", "operation_type"]
    return (
        random_split.unionByName(month_split)
        .select(*keys, "split", explode_categories(CATEGORICAL_FEATURES))
        .groupBy(*keys, *ENTRY_KEYS)
        .agg(
            count_if(is_test()).alias("n_test_rows"), bool_or(is_train()).alias("seen")
        )
        .where(~col("seen"))
        .drop("seen")
    )
