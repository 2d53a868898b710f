"""Raw export profiling: completeness, cardinality, value counts and correlations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    log,
    when,
    xxhash64,
    zeroifnull,
)

from listinglab.functions.numbers import is_positive
from listinglab.functions.reshape import alias_columns, explode_records
from listinglab.functions.statistics import correlation
from listinglab.operators.dictionary import explode_categories
from listinglab.operators.lookup import join_lookup, null_safe_join
from listinglab.operators.ordering import top_n_per_group
from listinglab.operators.quantiles import exact_quantiles
from listinglab.sources.readers import Source, read_advertisements
from listinglab.sources.workspace import checkpoint

LOCATION_LEVELS = ("l1", "l2", "l3", "l4", "l5", "l6")
SURFACE_COLUMNS = ("surface_total", "surface_covered")
TYPE_COLUMNS = ("property_type", "operation_type")
MODEL_COLUMNS = (
    "price",
    "currency",
    *SURFACE_COLUMNS,
    "l4",
    "lat",
    "lon",
    *TYPE_COLUMNS,
)
CATEGORY_COLUMNS = ("l3", "currency", "price_period", *TYPE_COLUMNS)
TEXT_COLUMNS = (
    "id",
    *LOCATION_LEVELS,
    "currency",
    "title",
    "description",
    *TYPE_COLUMNS,
)
NUMERIC_CANDIDATES = (
    "bathrooms",
    "bedrooms",
    "lat",
    "lon",
    "rooms",
    *sorted(SURFACE_COLUMNS),
)

# 2 ** 14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def null_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing values per region for each column required by the price model.

    Returns one row per region and column of `raw_listings`. Non-finite numbers count as missing;
    empty strings and zeros do not.
    """
    raw = read_advertisements(spark, source)
    counts = raw.groupBy("l2").agg(
        count("*").alias("n_rows"), *(count(name).alias(name) for name in MODEL_COLUMNS)
    )
    column_stats = explode_records(
        {
            "column_name": name,
            "n_rows": col("n_rows"),
            "n_missing": col("n_rows") - col(name),
        }
        for name in MODEL_COLUMNS
    )
    missing_pct = 100 * col("n_missing") / col("n_rows")
    return counts.select("l2", column_stats).withColumn("missing_pct", missing_pct)


def surface_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report the completeness and consistency of the two surface columns per region.

    Quantifies the benefit of falling back to `surface_covered`: `n_usable_strict` counts the rows
    of `raw_listings` usable with `surface_total` alone, and `n_usable_either` those usable with the
    fallback. The gap is `surface_total - surface_covered`.
    """
    has_total, has_covered = map(isnotnull, SURFACE_COLUMNS)
    has_required_fields = isnotnull("price") & isnotnull("l4") & isnotnull("currency")
    raw = read_advertisements(spark, source)
    raw = raw.withColumn("gap", col("surface_total") - col("surface_covered"))
    fallback_count = count_if(~has_total & has_covered)
    coverage_stats = {
        "n_rows": count("*"),
        "n_total": count_if(has_total),
        "n_rescued": fallback_count,
        "n_neither": count_if(~has_total & ~has_covered),
        "rescued_pct": 100 * fallback_count / count("*"),
        "n_both": count("gap"),
        "n_covered_larger": count_if(col("gap") < 0),
        "gap_mean": avg("gap"),
    }
    usable_counts = {
        "n_usable_strict": count_if(has_required_fields & has_total),
        "n_usable_either": count_if(has_required_fields & (has_total | has_covered)),
    }
    counts = raw.groupBy("l2").agg(*alias_columns({**coverage_stats, **usable_counts}))
    medians = exact_quantiles(raw, ["l2"], "gap", {"gap_median": 0.5})
    return null_safe_join(counts, medians, ["l2"], "left").select(
        "l2", *coverage_stats, "gap_median", *usable_counts
    )


def surface_price_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate ln(price) with the logarithm of each surface column, per region.

    Similar correlations suggest that one column can substitute for the other. Prices in
    `raw_listings` are used without currency conversion. Correlation is null for a constant column.
    """

    def log_transform_pair(name: str) -> dict:
        both_positive = is_positive("price") & is_positive(name)
        return {
            "x": when(both_positive, log(name)),
            "y": when(both_positive, log("price")),
        }

    pairs = read_advertisements(spark, source).select(
        "l2",
        explode_records(
            {"surface_column": name, **log_transform_pair(name)}
            for name in SURFACE_COLUMNS
        ),
    )
    return pairs.groupBy("l2", "surface_column").agg(
        count("x").alias("n"), correlation(col("x"), col("y")).alias("correlation")
    )


def feature_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations per operation type to find redundant numeric features.

    Each pair uses the `n` rows of `raw_listings` in which both values are finite.
    """
    pairs = list(combinations(NUMERIC_CANDIDATES, 2))
    raw = read_advertisements(spark, source).dropna(subset="operation_type")
    # Identify pairs by index until after aggregation, since grouping by strings is slow.
    exploded_pairs = explode_records(
        {"pair": i, "a": col(a), "b": col(b)} for i, (a, b) in enumerate(pairs)
    )
    x = when(isnotnull("b"), col("a"))
    y = when(isnotnull("a"), col("b"))
    correlations = (
        raw.select("operation_type", exploded_pairs)
        .groupBy("operation_type", "pair")
        .agg(count(x).alias("n"), correlation(x, y).alias("correlation"))
    )
    name_a, name_b = (
        lit(list(feature_names))[col("pair")] for feature_names in zip(*pairs)
    )
    name_columns = alias_columns({"feature_a": name_a, "feature_b": name_b})
    return correlations.select("operation_type", *name_columns, "n", "correlation")


def location_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct and null values at each level of the location hierarchy.

    Returns one row for each of `l1` to `l6` in `raw_listings`, to help identify which levels
    represent regions and districts.
    """
    unpivoted = read_advertisements(spark, source).select(
        explode_categories(LOCATION_LEVELS)
    )
    counts = unpivoted.groupBy("column_name", "value").count()

    def build_level_stats(level: str) -> dict:
        matches_level = col("column_name") == level
        return {
            "column_name": level,
            "n_distinct": count_if(matches_level & isnotnull("value")),
            "n_null": zeroifnull(
                F.sum(when(matches_level & isnull("value"), col("count")))
            ),
        }

    return counts.select(explode_records(map(build_level_stats, LOCATION_LEVELS)))


def approx_column_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of each text column in one pass, without shuffling input rows.

    Intended for `raw_listings` exports with too many distinct ids and descriptions to count
    exactly. Null counts are exact.
    """

    def build_column_stats(name: str) -> dict:
        # Hash the values first, since the HLL sketch ignores empty strings.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), SKETCH_BITS)
        return {
            "column_name": name,
            "n_null": count_if(isnull(name)),
            "approx_distinct": hll_sketch_estimate(sketch),
        }

    return read_advertisements(spark, source).select(
        explode_records(map(build_column_stats, TEXT_COLUMNS))
    )


def category_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count values per region, including nulls, for the categorical columns used downstream.

    Returns one row per region, column and value in `raw_listings`, with the value's `share` of the
    region. Useful for spotting unexpected currencies and misspelt types.
    """
    raw = read_advertisements(spark, source)
    unpivoted = raw.select("l2", explode_categories(CATEGORY_COLUMNS))
    keys = ["l2", "column_name"]
    counts = checkpoint(unpivoted.groupBy(*keys, "value").agg(count("*").alias("n")))
    with_totals = join_lookup(
        counts, counts.groupBy(*keys).agg(F.sum("n").alias("total")), keys
    )
    return with_totals.withColumn("share", col("n") / col("total")).drop("total")


def top_districts(spark: SparkSession, source: Source, *, limit: int = 20) -> DataFrame:
    """Return the top `limit` districts in each region by advertisement count.

    Reposts in `raw_listings` are included, and rows with a null district are ranked as one group.
    Ties are broken by district name.
    """
    counts = (
        read_advertisements(spark, source)
        .groupBy("l2", "l4")
        .agg(count("*").alias("n"))
    )
    ranked = top_n_per_group(counts, ["l2"], [desc("n"), asc_nulls_last("l4")], limit)
    return ranked.select("l2", "position", "l4", "n")
