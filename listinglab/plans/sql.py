"""Shared SQL fragments for the DuckDB job definitions. Input tables are views of the same name."""

from listinglab.sources.schemas import NEW_LISTINGS_SCHEMA, RAW_LISTINGS_SCHEMA, Schema


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def nan_to_null(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def parse_iso_date(column: str) -> str:
    is_well_formed = (
        rf"regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') AND {column} >= '0001'"
    )
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({column} AS DATE) END"


def bucket(num_buckets: int) -> str:
    return f"('0x' || left(md5(id || ':42'), 8))::BIGINT % {num_buckets}"


def r2(predicted: str) -> str:
    ratio = f"avg(({predicted} - price_usd) ** 2) / var_pop(price_usd)"
    return f"CASE WHEN min(price_usd) < max(price_usd) THEN 1 - {ratio} END"


def mape(predicted: str) -> str:
    return f"100 * avg(abs({predicted} - price_usd) / price_usd)"


def percentile(column: str, percent: int) -> str:
    """Build SQL for a linearly interpolated percentile.

    The position uses integer arithmetic, so a percentile that falls on a value equals it exactly.
    """
    sorted_values = f"list_sort(list({column}), 'ASC', 'NULLS LAST')"
    position = f"{percent} * (count({column}) - 1)"
    lower = f"{sorted_values}[{position} // 100 + 1]"
    upper = f"{sorted_values}[({position} + 99) // 100 + 1]"
    return f"{lower} + ({upper} - {lower}) * ({position} % 100 / 100)"


def _with_surface_and_price(table: str, schema: Schema) -> str:
    double_columns = [name for name, dtype in schema.items() if dtype == "double"]
    replacements = ", ".join(
        f"{finite_or_null(name)} AS {name}" for name in double_columns
    )
    return f"""(
        SELECT *, coalesce(surface_total, surface_covered) AS surface,
            CASE currency WHEN 'USD' THEN price WHEN 'PEN' THEN price / 3.5 END AS price_usd
        FROM (SELECT DISTINCT * REPLACE ({replacements}) FROM {table})
    )"""


ADVERTISEMENTS = _with_surface_and_price("raw_listings", RAW_LISTINGS_SCHEMA)
NEW_LISTINGS_BATCH = _with_surface_and_price("new_listings", NEW_LISTINGS_SCHEMA)

PRICED_LISTINGS = """(
    SELECT *, price_usd / surface AS price_per_m2
    FROM listing_features
    WHERE isfinite(surface) AND surface > 0 AND isfinite(price_usd) AND price_usd > 0
)"""

BOUND_COLUMNS = f"{percentile('price_usd', 1)} AS lower_usd, {percentile('price_usd', 99)} AS upper_usd"

HISTORY_BOUNDS = f"""(
    SELECT operation_type, {BOUND_COLUMNS}
    FROM listing_features WHERE isfinite(price_usd) GROUP BY operation_type
)"""
