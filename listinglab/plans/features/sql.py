"""DuckDB definitions of the feature, encoding and split jobs."""

from listinglab.plans.listings.sql import CLEAN_LISTINGS
from listinglab.plans.sql import PRICED_LISTINGS, bucket, parse_iso_date


def _district_price_sql(
    train_filter: str = "true", group: str = "operation_type"
) -> str:
    """Build SQL for the smoothed leave-one-out district mean over rows matching `train_filter`."""
    leave_one_out_window = f"""FILTER ({train_filter}) OVER (
        PARTITION BY {group}, district ORDER BY id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )"""
    group_mean = (
        f"avg(price_per_m2) FILTER ({train_filter}) OVER (PARTITION BY {group})"
    )
    return f"""(coalesce(sum(price_per_m2) {leave_one_out_window}, 0) + 10 * {group_mean})
        / (count(price_per_m2) {leave_one_out_window} + 10) AS district_avg_price_per_m2"""


_OUT_OF_TIME = f"""(
    SELECT *, if(created_on < '2020-02-01', 'train', 'test') AS split
    FROM {PRICED_LISTINGS} WHERE created_on < '2020-03-01'
)"""

BUILD_FEATURES = f"""
SELECT id, created_on, district, surface, property_type, operation_type, {_district_price_sql()},
    price_usd
FROM {PRICED_LISTINGS}
"""

RAW_TO_FEATURES = f"""
SELECT id, ({parse_iso_date("created_on")})::TIMESTAMP AS created_on, district, surface, property_type,
    operation_type, {_district_price_sql()}, price_usd
FROM (SELECT *, l4 AS district, price_usd / surface AS price_per_m2 FROM ({CLEAN_LISTINGS}))
"""

KFOLD_TARGET_ENCODING = f"""
SELECT id, fold, if(fold = own_fold, 'valid', 'train') AS role, operation_type, district,
    {_district_price_sql("fold <> own_fold", "operation_type, fold")}
FROM (SELECT *, {bucket(5)} AS own_fold, unnest([0, 1, 2, 3, 4]) AS fold FROM {PRICED_LISTINGS})
"""

OUT_OF_TIME_ENCODING = f"""
SELECT id, split, operation_type, district, {_district_price_sql("split = 'train'")},
    bool_and(split = 'test') OVER (PARTITION BY operation_type, district) AS unseen_district
FROM {_OUT_OF_TIME}
"""

DISTRICT_PRICE_LOOKUP = f"""
WITH types AS (SELECT operation_type, avg(price_per_m2) AS mean FROM {PRICED_LISTINGS} GROUP BY 1),
    districts AS (
        SELECT operation_type, district, sum(price_per_m2) AS total, count(*) AS n
        FROM {PRICED_LISTINGS} GROUP BY 1, 2
    )
SELECT id, operation_type, district,
    coalesce((total + 10 * mean) / (n + 10), mean) AS district_avg_price_per_m2,
    CASE WHEN n > 0 THEN 'district' WHEN mean IS NOT NULL THEN 'fallback' ELSE 'none' END AS source
FROM prediction_logs
LEFT JOIN types USING (operation_type)
LEFT JOIN districts USING (operation_type, district)
"""

SPLIT_THREE_WAY = f"""
SELECT id, operation_type,
    CASE WHEN draw < 20 THEN 'test' WHEN draw < 40 THEN 'validation' ELSE 'train' END AS split
FROM (SELECT *, {bucket(100)} AS draw FROM listing_features)
"""

CATEGORY_DICTIONARY = f"""
SELECT DISTINCT operation_type, column_name, value,
    dense_rank() OVER (PARTITION BY operation_type, column_name ORDER BY value)::INT - 1 AS code
FROM {PRICED_LISTINGS} UNPIVOT (value FOR column_name IN (district, property_type))
WHERE operation_type IN ('Venta', 'Alquiler') AND {bucket(100)} >= 20
"""

ONE_HOT_FEATURES = """
SELECT id, (districts + property_types + operation_types)::INT AS width,
    (dense_rank() OVER (ORDER BY district) - 1)::INT AS district_index,
    (districts + dense_rank() OVER (ORDER BY property_type) - 1)::INT AS property_type_index,
    (districts + property_types + dense_rank() OVER (ORDER BY operation_type) - 1)::INT
        AS operation_type_index
FROM (
    SELECT *, count(DISTINCT district) OVER () AS districts,
        count(DISTINCT property_type) OVER () AS property_types,
        count(DISTINCT operation_type) OVER () AS operation_types
    FROM listing_features
)
"""

UNSEEN_CATEGORIES = f"""
SELECT split_kind, operation_type, column_name, value, count(*) AS n_test_rows
FROM (
    SELECT *, if({bucket(100)} < 20, 'test', 'train') AS split, 'random' AS split_kind
    FROM {PRICED_LISTINGS}
    UNION ALL
    SELECT *, 'out_of_time' FROM {_OUT_OF_TIME}
) UNPIVOT (value FOR column_name IN (district, property_type))
GROUP BY ALL HAVING bool_and(split = 'test')
"""

SMOOTHING_COMPARISON = f"""
WITH totals AS (
    SELECT operation_type, price_per_m2 AS x, unnest([0, 1, 3, 10, 30, 100]) AS k,
        sum(price_per_m2) OVER own - x AS others_total, count(*) OVER own AS size,
        avg(price_per_m2) OVER (PARTITION BY operation_type) AS type_mean
    FROM {PRICED_LISTINGS} WINDOW own AS (PARTITION BY operation_type, district)
)
SELECT operation_type, (10 ** (length(size::VARCHAR) - 1))::BIGINT AS size_from, k, count(*) AS n,
    count(feature) AS n_priced, 100 * avg(abs(feature - x) / x) AS mape_pct
FROM (SELECT *, (others_total + k * type_mean) / nullif(size - 1 + k, 0) AS feature FROM totals)
GROUP BY 1, 2, 3
"""

DISTRICT_SPLIT_CHECK = """
SELECT operation_type, count(*) AS n_districts, count(*) FILTER (size = 1) AS n_single,
    count(*) FILTER (size < 5) AS n_below_folds,
    n_single = 0 AS can_stratify_split, n_below_folds = 0 AS can_stratify_folds
FROM (SELECT operation_type, district, count(*) AS size FROM listing_features GROUP BY ALL)
GROUP BY operation_type
"""
