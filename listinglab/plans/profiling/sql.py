"""DuckDB SQL for the profiling jobs."""

from itertools import combinations

from listinglab.plans.sql import ADVERTISEMENTS, PRICED_LISTINGS

_UNION = " UNION ALL "
_RAW = f"WITH raw AS MATERIALIZED {ADVERTISEMENTS} "
_CORRELATION = (
    "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation"
)

NULL_REPORT = _RAW + _UNION.join(
    f"""
    SELECT l2, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_missing,
        100 * n_missing / n_rows AS missing_pct
    FROM raw GROUP BY l2
    """
    for name in (
        "price currency surface_total surface_covered l4 lat lon property_type operation_type"
    ).split()
)

SURFACE_COVERAGE = f"""
SELECT l2, count(*) AS n_rows, count(surface_total) AS n_total,
    count(surface) - n_total AS n_rescued, n_rows - count(surface) AS n_neither,
    100 * n_rescued / n_rows AS rescued_pct, count(gap) AS n_both,
    count(*) FILTER (surface_covered > surface_total) AS n_covered_larger,
    avg(gap) AS gap_mean, quantile_cont(gap, 0.5) AS gap_median,
    count(surface_total) FILTER (usable) AS n_usable_strict,
    count(surface) FILTER (usable) AS n_usable_either
FROM (
    SELECT *, surface_total - surface_covered AS gap,
        price IS NOT NULL AND l4 IS NOT NULL AND currency IS NOT NULL AS usable
    FROM {ADVERTISEMENTS}
)
GROUP BY l2
"""

SURFACE_PRICE_CORRELATION = _RAW + _UNION.join(f"""
    SELECT l2, '{name}' AS surface_column, count(x) AS n, {_CORRELATION}
    FROM (
        SELECT l2, price > 0 AND {name} > 0 AS usable,
            CASE WHEN usable THEN ln({name}) END AS x, CASE WHEN usable THEN ln(price) END AS y
        FROM raw
    )
    GROUP BY l2
    """ for name in ("surface_total", "surface_covered"))

FEATURE_CORRELATION = _RAW + _UNION.join(
    f"""
    SELECT operation_type, '{a}' AS feature_a, '{b}' AS feature_b, count(x) AS n, {_CORRELATION}
    FROM (
        SELECT operation_type, if({b} IS NULL, NULL, {a}) AS x, if({a} IS NULL, NULL, {b}) AS y
        FROM raw WHERE operation_type IS NOT NULL
    )
    GROUP BY operation_type
    """
    for a, b in combinations(
        "bathrooms bedrooms lat lon rooms surface_covered surface_total".split(), 2
    )
)

LOCATION_CARDINALITY = _UNION.join(f"""
    SELECT 'l{level}' AS column_name, count(DISTINCT l{level}) AS n_distinct,
        count(*) - count(l{level}) AS n_null
    FROM raw_listings
    """ for level in range(1, 7))

CATEGORY_VALUE_COUNTS = _UNION.join(
    f"""
    SELECT l2, '{name}' AS column_name, {name} AS value, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY l2) AS share
    FROM raw_listings GROUP BY l2, {name}
    """
    for name in ("l3", "currency", "price_period", "operation_type", "property_type")
)

TOP_DISTRICTS = """
SELECT l2, row_number() OVER (PARTITION BY l2 ORDER BY n DESC, l4 NULLS LAST)::INT AS position,
    l4, n
FROM (SELECT l2, l4, count(*) AS n FROM raw_listings GROUP BY l2, l4)
QUALIFY position <= 20
"""

PRICE_STATISTICS = _UNION.join(f"""
    SELECT operation_type, '{name}' AS measure, count(*) AS n, avg(x) AS mean,
        stddev_samp(x) AS std, min(x) AS minimum,
        quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99,
        quantile_cont(x, 0.999) AS p999, max(x) AS maximum
    FROM (SELECT operation_type, {name} AS x FROM {PRICED_LISTINGS}) GROUP BY operation_type
    """ for name in ("price_usd", "price_per_m2"))

MEDIAN_PRICE_PER_M2 = f"""
SELECT *, row_number() OVER (
        PARTITION BY operation_type, dimension ORDER BY round(median_price_per_m2, 4) DESC, value
    )::INT AS position
FROM (
    SELECT operation_type, dimension, value, count(*) AS n,
        median(price_per_m2) AS median_price_per_m2
    FROM {PRICED_LISTINGS} UNPIVOT (value FOR dimension IN (district, property_type))
    GROUP BY ALL
)
WHERE dimension = 'property_type' OR n >= 20
"""

MONTHLY_LISTING_COUNTS = """
SELECT date_trunc('month', created_on)::DATE AS month,
    count(*) FILTER (operation_type = 'Venta') AS n_venta,
    count(*) FILTER (operation_type = 'Alquiler') AS n_alquiler,
    count(*) - n_venta - n_alquiler AS n_other
FROM listing_features GROUP BY 1
"""

TARGET_BIN_CHI2 = f"""
WITH cuts AS (
    SELECT operation_type, [prices[(k * len(prices) + 4) // 5] FOR k IN [1, 2, 3, 4]] AS cuts
    FROM (
        SELECT operation_type, list_sort(list(price_usd)) AS prices
        FROM {PRICED_LISTINGS} GROUP BY 1
    )
),
binned AS (
    SELECT operation_type, feature, value, len([cut FOR cut IN cuts IF cut < price_usd]) AS bin
    FROM (FROM {PRICED_LISTINGS} JOIN cuts USING (operation_type))
    UNPIVOT (value FOR feature IN (district, property_type))
),
cells AS (
    SELECT *, value_rows * bin_rows / n AS expected
    FROM (SELECT operation_type, feature, count(*) AS n FROM binned GROUP BY ALL)
    NATURAL JOIN (SELECT * EXCLUDE (bin), count(*) AS value_rows FROM binned GROUP BY ALL)
    NATURAL JOIN (SELECT * EXCLUDE (value), count(*) AS bin_rows FROM binned GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT *, count(*) AS observed FROM binned GROUP BY ALL)
)
SELECT operation_type, feature, n, sum((coalesce(observed, 0) - expected) ** 2 / expected) AS chi2,
    (count(DISTINCT value) - 1) * (count(DISTINCT bin) - 1) AS dof
FROM cells GROUP BY ALL
"""

TARGET_LEAKAGE_AUDIT = f"""
SELECT id, operation_type, district, count(*) OVER whole AS group_size, price_per_m2,
    avg(price_per_m2) OVER whole AS naive_mean, avg(price_per_m2) OVER rest AS loo_mean,
    100 * abs(naive_mean - loo_mean) / loo_mean AS diff_pct
FROM {PRICED_LISTINGS}
WINDOW whole AS (PARTITION BY operation_type, district),
    rest AS (
        PARTITION BY operation_type, district ORDER BY id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
"""

SMALLEST_DISTRICT_LISTINGS = f"""
SELECT id, operation_type, district,
    dense_rank() OVER (PARTITION BY operation_type ORDER BY district_size, district)::INT
        AS district_position,
    district_size, price_per_m2
FROM (
    SELECT *, count(*) OVER (PARTITION BY operation_type, district) AS district_size
    FROM {PRICED_LISTINGS}
)
QUALIFY district_position <= 3
"""
