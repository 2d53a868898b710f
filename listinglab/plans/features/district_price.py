"""Jobs for the features table and the district price (mean price per square metre) feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    log10,
    when,
)

from listinglab.functions.dates import iso_date_to_timestamp
from listinglab.functions.listings import price_per_m2
from listinglab.functions.reshape import explode_values
from listinglab.functions.statistics import RegressionMetrics
from listinglab.market import (
    NUM_FOLDS,
    HELD_OUT_MONTH,
    HOME_REGION,
    SEED,
    SERVED_FEATURES,
    SMOOTHING_ROWS,
)
from listinglab.operators.cleaning import CleaningRules
from listinglab.operators.lookup import Lookup
from listinglab.operators.splits import (
    explode_folds,
    is_train,
    with_month_split,
    with_hash_fold,
)
from listinglab.operators.target_encoding import (
    DISTRICT_PRICE,
    DistrictPriceEncoder,
    with_district_price,
)
from listinglab.plans.listings.cleaning import clean_listings
from listinglab.reporting import check_row_count, log_metrics
from listinglab.sources.readers import Source, read_priced_listings, read_table
from listinglab.sources.tables import Table, output_table
from listinglab.sources.workspace import resolve_output_folder

FEATURE_COLUMNS = ("id", "created_on", *SERVED_FEATURES, DISTRICT_PRICE, "price_usd")


def to_feature_rows(listings: DataFrame) -> DataFrame:
    """Map rows of the `listings` table to the feature layer's column names and types."""
    return listings.withColumns(
        {"district": col("l4"), "created_on": iso_date_to_timestamp("created_on")}
    )


def write_features(
    listings: DataFrame,
    features_table: Table,
    k: int = SMOOTHING_ROWS,
    tag: str | None = None,
) -> None:
    """Add the district price, overwrite `features_table`, and log row and null counts."""
    null_counts = {f"null_{name}": count_if(isnull(name)) for name in FEATURE_COLUMNS}
    encoded = with_district_price(listings, k=k).select(*FEATURE_COLUMNS)
    log_metrics("build_features", **features_table.replace(encoded, tag, **null_counts))


def build_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    listings_table: str | None = None,
    k: int = SMOOTHING_ROWS,
) -> DataFrame:
    """Write the `features` table: clean listings with their district's price per square metre.

    Reads `listing_features`, or the `listings_table` written by `clean_listings`. The district mean
    is leave-one-out and smoothed towards the operation type's mean with a weight of `k` rows, to
    avoid label leakage and high variance in small districts.
    """
    if listings_table:
        listings = to_feature_rows(Table(spark, listings_table).read())
    else:
        listings = read_priced_listings(spark, source)
    features_table = output_table(spark, output_dir, "features")
    write_features(listings, features_table, k)
    return features_table.read()


def raw_to_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    region: str = HOME_REGION,
    rules: CleaningRules = CleaningRules(),
    k: int = SMOOTHING_ROWS,
) -> DataFrame:
    """Clean a region's raw advertisements into `listings`, then derive `features` from them.

    Combines `clean_listings` and `build_features` in one run. A rerun overwrites both tables.
    """
    folder = resolve_output_folder(spark, output_dir)
    listings = clean_listings(spark, source, folder, region=region, rules=rules)
    features_table = output_table(spark, folder, "features")
    write_features(to_feature_rows(listings), features_table, k)
    return features_table.read()


def kfold_target_encoding(
    spark: SparkSession,
    source: Source,
    *,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    k: int = SMOOTHING_ROWS,
) -> DataFrame:
    """Refit the district price for each fold to prevent leakage from validation prices.

    Returns each priced row of `listing_features` once per fold, with its `role` in that fold.
    Training rows get leave-one-out encoding; validation rows get the value fitted on training rows.
    """
    listings = with_hash_fold(read_priced_listings(spark, source), folds, seed)
    encoder = DistrictPriceEncoder.fit_per_fold(listings, folds)
    encoded = encoder.encode(explode_folds(listings, folds), is_train(), k)
    role = col("split").alias("role")
    return encoded.select(
        "id", "fold", role, "operation_type", "district", DISTRICT_PRICE
    )


def out_of_time_encoding(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    month: str = HELD_OUT_MONTH,
    k: int = SMOOTHING_ROWS,
) -> DataFrame:
    """Hold out a month (yyyy-MM) and fit the district price on earlier months only.

    Writes the `out_of_time_sets` table, partitioned by `split`.
    """
    listings = with_month_split(read_priced_listings(spark, source), month)
    encoded = with_district_price(listings, is_train(), k)
    encoded = encoded.withColumn("unseen_district", col("district_rows") == 0)
    table = output_table(spark, output_dir, "out_of_time_sets")
    write_metrics = table.replace(encoded.drop("district_rows"), partition_by="split")
    check_row_count("out_of_time_encoding", write_metrics["rows"], listings.count())
    return table.read().select(
        "id", "split", "operation_type", "district", DISTRICT_PRICE, "unseen_district"
    )


def district_price_lookup(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    k: int = SMOOTHING_ROWS,
) -> DataFrame:
    """Store the district price as a lookup and join it to logged prediction requests.

    The `source` column is 'district', 'fallback' (the operation type's mean) or 'none'.
    The lookup is written to the `district_totals` and `fallback_means` tables.
    """
    folder = resolve_output_folder(spark, output_dir)

    def materialize_lookup(table_name: str, lookup: Lookup) -> Lookup:
        table = output_table(spark, folder, table_name)
        table.replace(lookup.entries)
        return lookup.part(table.read())

    fitted = DistrictPriceEncoder.fit(read_priced_listings(spark, source))
    encoder = DistrictPriceEncoder(
        materialize_lookup("district_totals", fitted.districts),
        materialize_lookup("fallback_means", fitted.groups),
    )
    price_source = (
        when(col("district_rows") > 0, "district")
        .when(isnotnull(DISTRICT_PRICE), "fallback")
        .otherwise("none")
    )
    encoded = encoder.encode(read_table(spark, source, "prediction_logs"), k=k)
    return encoded.select(
        "id", "operation_type", "district", DISTRICT_PRICE, price_source.alias("source")
    )


def smoothing_comparison(
    spark: SparkSession,
    source: Source,
    *,
    strengths: Sequence[int] = (0, 1, 3, 10, 30, 100),
) -> DataFrame:
    """Compare how well the district price predicts price per square metre across values of `k`.

    Smoothing only matters for small districts, so districts are bucketed by the order of magnitude
    of their row count. Without smoothing, single-listing districts are excluded from `n_priced`.
    """
    listings = read_priced_listings(spark, source)
    exploded = listings.withColumn("k", explode_values(sorted(set(strengths))))
    encoded = DistrictPriceEncoder.fit(listings).encode(exploded, lit(True), col("k"))
    size_bucket = (
        F.pow(10, floor(log10("district_rows"))).cast("bigint").alias("size_from")
    )
    return encoded.groupBy("operation_type", size_bucket, "k").agg(
        count("*").alias("n"),
        count(DISTRICT_PRICE).alias("n_priced"),
        RegressionMetrics(price_per_m2(), col(DISTRICT_PRICE)).mape_pct.alias(
            "mape_pct"
        ),
    )
