"""Price distributions and feature-price relationships for the stored listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from listinglab.functions.dates import month_start
from listinglab.functions.listings import is_modelled_operation, price_per_m2
from listinglab.functions.reshape import alias_columns, explode_records
from listinglab.market import CATEGORICAL_FEATURES, MODELLED_OPERATIONS
from listinglab.operators.dictionary import explode_categories
from listinglab.operators.lookup import join_lookup
from listinglab.operators.ordering import top_n_per_group, with_row_number
from listinglab.operators.quantiles import exact_quantiles, with_quantile_bin
from listinglab.operators.target_encoding import compute_district_totals
from listinglab.sources.readers import Source, read_priced_listings, read_table
from listinglab.sources.workspace import checkpoint

PERCENTILES = {
    "p01": 0.01,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
    "p999": 0.999,
}


def price_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics of price and price per square metre by operation type.

    Returns the mean, sample standard deviation, min, max and exact percentiles up to p99.9 of each
    `measure` over the priced rows of `listing_features`.
    """
    keys = ["operation_type", "measure"]
    measures = {"price_usd": col("price_usd"), "price_per_m2": price_per_m2()}
    unpivoted = read_priced_listings(spark, source).select(
        "operation_type",
        explode_records(
            {"measure": name, "value": expr} for name, expr in measures.items()
        ),
    )
    stats = unpivoted.groupBy(*keys).agg(
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    summary = stats.join(exact_quantiles(unpivoted, keys, "value", PERCENTILES), keys)
    return summary.select(*keys, "n", "mean", "std", "minimum", *PERCENTILES, "maximum")


def median_price_per_m2(
    spark: SparkSession, source: Source, *, min_district_rows: int = 20
) -> DataFrame:
    """Rank districts and property types by their median price per square metre.

    A wide spread within an operation type indicates that the column is a useful model feature.
    Districts with fewer than `min_district_rows` rows in `listing_features` are excluded.
    """
    partition_keys = ["operation_type", "dimension"]
    median_column = "median_price_per_m2"
    unpivoted = read_priced_listings(spark, source).select(
        "operation_type",
        explode_categories(CATEGORICAL_FEATURES).alias("dimension", "value"),
        price_per_m2().alias("x"),
    )
    has_enough_rows = (col("dimension") != "district") | (col("n") >= min_district_rows)
    medians = exact_quantiles(
        unpivoted,
        [*partition_keys, "value"],
        "x",
        {median_column: 0.5},
        has_enough_rows,
    )
    ranked = with_row_number(
        medians, partition_keys, [-F.round(median_column, 4), "value"], "position"
    )
    return ranked.withColumn("position", col("position").cast("int"))


def monthly_listing_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count listings by month and operation type to help choose a holdout month.

    Includes every row of `listing_features`; unmodelled operation types are counted in `n_other`.
    """
    counts = {
        f"n_{name.lower()}": count_if(col("operation_type") == name)
        for name in MODELLED_OPERATIONS
    }
    listings = read_table(spark, source, "listing_features")
    return listings.groupBy(month_start("created_on").alias("month")).agg(
        *alias_columns(counts), count_if(~is_modelled_operation()).alias("n_other")
    )


def target_bin_chi2(spark: SparkSession, source: Source, *, bins: int = 5) -> DataFrame:
    """Compute the chi-squared statistic of each categorical feature against price quantile bins.

    Returns one row per operation type and feature in `listing_features`. A `chi2` far above its
    degrees of freedom, `dof`, indicates that the feature is associated with price.
    """
    keys = ["operation_type", "feature"]
    bin_columns = [f"bin_{k}" for k in range(bins)]
    listings = read_priced_listings(spark, source)
    binned = with_quantile_bin(
        listings, ["operation_type"], "price_usd", bins, "bin"
    ).select(
        "operation_type",
        "bin",
        explode_categories(CATEGORICAL_FEATURES).alias("feature", "value"),
    )
    observed = checkpoint(
        binned.groupBy(*keys, "value").agg(
            count("*").alias("value_rows"),
            *(
                count_if(col("bin") == k).alias(name)
                for k, name in enumerate(bin_columns)
            ),
        )
    )
    marginal_totals = observed.groupBy(*keys).agg(
        F.sum("value_rows").alias("n"),
        *(F.sum(name).alias(f"{name}_rows") for name in bin_columns),
    )

    def chi2_term(bin_column: str) -> Column:
        expected = col(f"{bin_column}_rows") * (col("value_rows") / col("n"))
        return zeroifnull(try_divide((col(bin_column) - expected) ** 2, expected))

    n_nonempty_bins = sum((col(f"{name}_rows") > 0).cast("int") for name in bin_columns)
    dof = (count("*") - 1) * (F.max(n_nonempty_bins) - 1)
    chi2 = when(dof > 0, F.sum(sum(map(chi2_term, bin_columns)))).otherwise(0.0)
    contingency_table = join_lookup(observed, marginal_totals, keys)
    return contingency_table.groupBy(*keys, "n").agg(
        chi2.alias("chi2"), dof.alias("dof")
    )


def target_leakage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure target leakage by comparing naive and leave-one-out district means.

    For each priced row of `listing_features`, `naive_mean` includes its own price per square metre
    and `loo_mean` excludes it. A large `diff_pct` means the naive mean would leak the target.
    """
    listings = read_priced_listings(spark, source)
    group_sum = col("district_sum")
    group_size = col("district_rows")
    naive_mean = group_sum / group_size
    loo_mean = try_divide(group_sum - price_per_m2(), group_size - 1)
    audit_columns = {
        "group_size": group_size,
        "price_per_m2": price_per_m2(),
        "naive_mean": naive_mean,
        "loo_mean": loo_mean,
        "diff_pct": 100 * try_divide(F.abs(naive_mean - loo_mean), loo_mean),
    }
    with_totals = join_lookup(
        listings, compute_district_totals(listings), ["operation_type", "district"]
    )
    return with_totals.select(
        "id", "operation_type", "district", *alias_columns(audit_columns)
    )


def smallest_district_listings(
    spark: SparkSession, source: Source, *, limit: int = 3
) -> DataFrame:
    """Return the listings in the `limit` smallest districts of each operation type.

    These districts have the least reliable means. District size is the number of priced rows in
    `listing_features`, with ties broken by district name.
    """
    keys = ["operation_type", "district"]
    listings = read_priced_listings(spark, source)
    district_sizes = listings.groupBy(*keys).agg(count("*").alias("district_size"))
    smallest_districts = top_n_per_group(
        district_sizes, ["operation_type"], ["district_size", "district"], limit
    )
    return join_lookup(listings, smallest_districts, keys, "inner").select(
        "id",
        *keys,
        col("position").alias("district_position"),
        "district_size",
        price_per_m2().alias("price_per_m2"),
    )
