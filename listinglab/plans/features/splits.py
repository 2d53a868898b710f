"""Jobs that split the stored listings into training, validation and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from listinglab.functions.numbers import is_finite
from listinglab.market import NUM_FOLDS, SEED, TEST_FRACTION
from listinglab.operators.quantiles import with_quantile_bin
from listinglab.operators.splits import (
    is_test,
    with_equal_folds,
    with_exact_split,
    with_three_way_split,
)
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, read_table
from listinglab.sources.tables import output_table


def split_train_test(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign an exact fraction of each operation type's listings to the test set.

    Writes the `train_test_sets` table, partitioned by `split`.
    """
    listings = read_table(spark, source, "listing_features")
    split_listings = with_exact_split(listings, ["operation_type"], test_share, seed)
    table = output_table(spark, output_dir, "train_test_sets")
    write_metrics = table.replace(
        split_listings, partition_by="split", test_rows=count_if(is_test())
    )
    log_metrics("split_train_test", **write_metrics)
    return table.read().select("id", "operation_type", "split")


def split_three_way(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Split about 60/20/20 by id alone, so that new listings never change existing assignments.

    Each row of `listing_features` gets a `split` of 'train', 'validation' or 'test'.
    """
    listings = read_table(spark, source, "listing_features")
    return with_three_way_split(listings.select("id", "operation_type"), seed)


def split_stratified_by_price(
    spark: SparkSession,
    source: Source,
    *,
    bins: int = 10,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Stratify the train/test split by price bin to preserve the price distribution in both sets.

    Each operation type's finite prices in `listing_features` are divided into quantile bins. The
    test fraction is exact in every `price_bin`, rounded up to a whole row.
    """
    listings = read_table(spark, source, "listing_features").where(
        is_finite("price_usd")
    )
    binned = with_quantile_bin(
        listings, ["operation_type"], "price_usd", bins, "price_bin"
    )
    strata = ["operation_type", "price_bin"]
    return with_exact_split(binned.select("id", *strata), strata, test_share, seed)


def kfold_assignment(
    spark: SparkSession, source: Source, *, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign each operation type's listings to folds of equal size.

    The assignment is deterministic for the same `listing_features` rows and seed, regardless of row
    order and cluster size.
    """
    listings = read_table(spark, source, "listing_features").select(
        "id", "operation_type"
    )
    return with_equal_folds(listings, ["operation_type"], folds, seed)


def district_split_check(
    spark: SparkSession, source: Source, *, folds: int = NUM_FOLDS
) -> DataFrame:
    """Check whether each operation type's split or folds can be stratified by district.

    A stratified split needs two listings in every district; stratified k-fold needs one per fold.
    """
    listings = read_table(spark, source, "listing_features")
    district_size = col("count")
    district_counts = listings.groupBy("operation_type", "district").count()
    return district_counts.groupBy("operation_type").agg(
        count("*").alias("n_districts"),
        count_if(district_size == 1).alias("n_single"),
        count_if(district_size < folds).alias("n_below_folds"),
        (F.min(district_size) > 1).alias("can_stratify_split"),
        (F.min(district_size) >= folds).alias("can_stratify_folds"),
    )
