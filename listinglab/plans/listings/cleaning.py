"""Jobs that clean raw advertisements, and the reports that justify each cleaning rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from listinglab.functions.listings import (
    price_per_m2,
    price_usd,
    with_surface_and_price,
)
from listinglab.functions.reshape import explode_values, alias_columns
from listinglab.market import HOME_REGION
from listinglab.operators.cleaning import (
    COORDINATES,
    REJECTION_REASONS,
    CleaningRules,
    centroid_aggregates,
    fill_coordinates,
    is_accepted,
    is_complete,
)
from listinglab.operators.duplicates import count_duplicates
from listinglab.operators.lookup import Lookup
from listinglab.operators.ordering import with_row_number
from listinglab.operators.quantiles import approx_quantiles, exact_quantiles
from listinglab.plans.listings.reposts import CONTENT_COLUMNS, drop_reposts
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, read_advertisements, read_table
from listinglab.sources.tables import Table, output_table
from listinglab.sources.workspace import checkpoint_columnar

# District names are not unique across regions, so the key includes the region.
DISTRICT_KEYS = ["l2", "l4"]
# Names of the remaining-row counts after filtering out each of the `REJECTION_REASONS`.
STAGE_COUNTS = ("n_complete", "n_currency", "n_in_range", "n_clean")


class CleaningPipeline:
    """Applies the cleaning rules per region to deduplicated rows with a `copies` count.

    The input is checkpointed once. The price bounds, stage counts and district centroids
    then each read a few narrow columns, and no later step shuffles full rows.
    """

    def __init__(self, deduplicated: DataFrame, rules: CleaningRules):
        df = with_surface_and_price(
            checkpoint_columnar(deduplicated), rules.pen_per_usd
        )
        bounds = rules.fit_bounds(df.where(is_complete("l4")), ["l2", "operation_type"])
        self.judged = rules.with_status(df, bounds, "l4")
        counts = _stage_counts()
        district_stats = self.judged.groupBy(*DISTRICT_KEYS).agg(
            *alias_columns(counts), *centroid_aggregates(is_accepted())
        )
        # A null centroid coordinate means that every clean row in the district is missing it.
        unfilled_count = when(
            isnull("centre_lat") | isnull("centre_lon"), col("n_clean")
        )
        self._funnel = {name: zeroifnull(F.sum(name)) for name in counts}
        self._funnel["n_geo_unfilled"] = zeroifnull(F.sum(unfilled_count))
        self.districts = Lookup.of(district_stats, DISTRICT_KEYS, **self._funnel)

    def listings(self) -> DataFrame:
        """Return the clean rows with missing coordinates imputed."""
        accepted = self.judged.where(is_accepted()).drop("copies", "status")
        return fill_coordinates(accepted, self.districts)

    def funnel(self) -> DataFrame:
        """Return per-region counts of rows left after each stage and rows missing coordinates."""
        return self.districts.entries.groupBy("l2").agg(*alias_columns(self._funnel))

    def totals(self) -> dict:
        """Return the `funnel` metrics summed over all regions."""
        return {name: self.districts.figures[name] for name in self._funnel}


def _stage_counts() -> dict[str, Column]:
    counts = {"n_raw": F.sum("copies"), "n_deduped": count("*")}
    for stage, name in enumerate(STAGE_COUNTS, start=1):
        counts[name] = count_if(~col("status").isin(*REJECTION_REASONS[:stage]))
    counts["n_geo_missing"] = count_if(is_accepted() & (isnull("lat") | isnull("lon")))
    return counts


def write_listings(
    advertisements: DataFrame,
    listings_table: Table,
    region: str,
    rules: CleaningRules,
    tag: str | None = None,
) -> None:
    """Clean one region, overwrite `listings_table`, and log the row count after each stage."""
    regional_ads = advertisements.where(col("l2") == region)
    pipeline = CleaningPipeline(
        drop_reposts(regional_ads, undescribed=~is_complete("l4")), rules
    )
    listings_table.replace(pipeline.listings(), tag)
    log_metrics("clean_listings", region=region, **pipeline.totals())


def clean_listings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    region: str = HOME_REGION,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Clean a region's raw advertisements and write the `listings` table.

    Reposts, incomplete rows, price outliers and tiny surfaces are dropped, in that order.
    Each listing gets one `surface` and a `price_usd`, and missing coordinates are imputed with
    the district centroid.
    """
    listings_table = output_table(spark, output_dir, "listings")
    write_listings(read_advertisements(spark, source), listings_table, region, rules)
    return listings_table.read()


def cleaning_funnel(
    spark: SparkSession, source: Source, *, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count the advertisements that would remain after each cleaning stage, per region.

    Price bounds are fitted per region of `raw_listings`, and no table is written. Of the clean
    rows, `n_geo_missing` lack a coordinate and `n_geo_unfilled` still would after imputation.
    """
    raw = read_advertisements(spark, source).dropna(subset="l2")
    rule_columns = [
        "surface_total",
        "surface_covered",
        "price",
        "currency",
        "operation_type",
    ]
    deduplicated = count_duplicates(
        raw, CONTENT_COLUMNS, [*DISTRICT_KEYS, *COORDINATES, *rule_columns]
    )
    return CleaningPipeline(deduplicated, rules).funnel()


def price_bounds(
    spark: SparkSession, source: Source, *, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compare outlier counts under per-operation-type and global price bounds.

    Sale prices are hundreds of times higher than rents, so global bounds would mostly drop cheap
    rentals and expensive sales. Uses all USD prices in `raw_listings`, including reposts.
    """
    keys = ["operation_type"]
    prices = _read_usd_prices(spark, source, keys, rules)
    # Duplicate each price under a null operation type, which represents the global group.
    rollup_prices = prices.withColumn(
        "operation_type", explode_values([col("operation_type"), None])
    )
    bounds = Lookup.of(
        exact_quantiles(rollup_prices, keys, "price_usd", rules.bound_shares), keys
    )
    global_row = (
        bounds.entries.where(isnull("operation_type")).select(struct("*")).scalar()
    )
    global_bounds = {
        f"global_{name}": col(f"overall.{name}") for name in rules.bound_shares
    }
    prices_with_bounds = (
        bounds.join(prices).withColumn("overall", global_row).withColumns(global_bounds)
    )

    def count_outliers(lower_column: str, upper_column: str) -> Column:
        return count_if(~col("price_usd").between(col(lower_column), col(upper_column)))

    return prices_with_bounds.groupBy(
        *keys, "n", *rules.bound_shares, *global_bounds
    ).agg(
        count_outliers(*rules.bound_shares).alias("n_outside"),
        count_outliers(*global_bounds).alias("n_outside_global"),
    )


def approx_price_bounds(
    spark: SparkSession, source: Source, *, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Estimate the price bounds and median of every region and operation type in one pass.

    Exact bounds take two passes over `raw_listings`. Each estimate is an observed price with a
    relative rank error below 0.1%.
    """
    keys = ["l2", "operation_type"]
    prices = _read_usd_prices(spark, source, keys, rules)
    probabilities = {
        "lower_usd": rules.lower,
        "median_usd": 0.5,
        "upper_usd": rules.upper,
    }
    return approx_quantiles(prices, keys, "price_usd", probabilities)


def _read_usd_prices(
    spark: SparkSession, source: Source, keys: list[str], rules: CleaningRules
) -> DataFrame:
    raw = read_table(spark, source, "raw_listings")
    return raw.select(*keys, price_usd(rules.pen_per_usd).alias("price_usd")).dropna()


def impute_coordinates(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing coordinates in all regions with the district centroid.

    Returns every row of `raw_listings`. Latitude and longitude are imputed independently, and stay
    null if the district is unknown or has no values for that coordinate.
    """
    raw = read_advertisements(spark, source).select("id", *DISTRICT_KEYS, *COORDINATES)
    centroids = Lookup.of(
        raw.dropna(subset=DISTRICT_KEYS)
        .groupBy(*DISTRICT_KEYS)
        .agg(*centroid_aggregates()),
        DISTRICT_KEYS,
    )
    flag_columns = {name: f"{name}_filled" for name in COORDINATES}
    flagged = raw.withColumns(
        {flag: isnull(name) for name, flag in flag_columns.items()}
    )
    imputed_flags = {
        flag: col(flag) & isnotnull(name) for name, flag in flag_columns.items()
    }
    return fill_coordinates(flagged, centroids).withColumns(imputed_flags)


def tiny_surface_listings(
    spark: SparkSession, source: Source, *, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Rank advertisements below the minimum surface by price per square metre, to expose typos.

    Ranks by descending price within each operation type of `raw_listings`. Rows with a surface of
    zero or less have a null price per square metre and sort last.
    """
    raw = with_surface_and_price(
        read_table(spark, source, "raw_listings"), rules.pen_per_usd
    )
    below_min_surface = (
        raw.where(col("surface") < rules.min_surface)
        .dropna(subset=["price_usd", "operation_type"])
        .select("id", "operation_type", "l4", "property_type", "surface", "price_usd")
        .withColumn("price_per_m2", price_per_m2())
    )
    price_desc_order = [isnull("price_per_m2"), -F.round("price_per_m2", 4), "id"]
    return with_row_number(
        below_min_surface, ["operation_type"], price_desc_order, "position"
    )
