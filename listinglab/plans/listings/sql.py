"""DuckDB SQL for the listing cleaning and repost deduplication jobs."""

from listinglab.plans.sql import ADVERTISEMENTS, NEW_LISTINGS_BATCH, BOUND_COLUMNS

_CONTENT = """
    lat, lon, l1, l2, l3, l4, l5, rooms, bedrooms, bathrooms, surface_total, surface_covered,
    price, currency, price_period, title, description, property_type, operation_type
"""

_POSTINGS = f"""(
    SELECT *, row_number() OVER posted AS copy_no, first_value(id) OVER posted AS original_id,
        count(*) OVER (PARTITION BY {_CONTENT}) AS copies
    FROM {ADVERTISEMENTS}
    WINDOW posted AS (PARTITION BY {_CONTENT} ORDER BY created_on NULLS LAST, id)
)"""

_STAGES = f"""
    originals AS (
        SELECT * EXCLUDE (copy_no, original_id, copies) FROM {_POSTINGS} WHERE copy_no = 1
    ),
    complete AS (FROM originals WHERE price IS NOT NULL AND surface IS NOT NULL AND l4 IS NOT NULL),
    with_currency AS (FROM complete WHERE currency IS NOT NULL),
    bounds AS (SELECT l2, operation_type, {BOUND_COLUMNS} FROM with_currency GROUP BY 1, 2),
    in_range AS (
        SELECT c.* FROM with_currency c JOIN bounds USING (l2, operation_type)
        WHERE price_usd BETWEEN lower_usd AND upper_usd
    ),
    clean AS (FROM in_range WHERE surface >= 10),
    filled AS (
        SELECT * REPLACE (
            coalesce(lat, avg(lat) OVER (PARTITION BY l2, l4)) AS lat,
            coalesce(lon, avg(lon) OVER (PARTITION BY l2, l4)) AS lon
        ) FROM clean
    )
"""

CLEAN_LISTINGS = f"WITH {_STAGES} SELECT * FROM filled WHERE l2 = 'Quelmara'"

CLEANING_FUNNEL = f"""
WITH {_STAGES}
SELECT l2, n_raw,
    (SELECT count(*) FROM originals WHERE l2 = r.l2) AS n_deduped,
    (SELECT count(*) FROM complete WHERE l2 = r.l2) AS n_complete,
    (SELECT count(*) FROM with_currency WHERE l2 = r.l2) AS n_currency,
    (SELECT count(*) FROM in_range WHERE l2 = r.l2) AS n_in_range,
    (SELECT count(*) FROM clean WHERE l2 = r.l2) AS n_clean,
    (SELECT count(*) FROM clean WHERE l2 = r.l2 AND lat + lon IS NULL) AS n_geo_missing,
    (SELECT count(*) FROM filled WHERE l2 = r.l2 AND lat + lon IS NULL) AS n_geo_unfilled
FROM (SELECT l2, count(*) AS n_raw FROM raw_listings WHERE l2 IS NOT NULL GROUP BY l2) r
"""

DEDUP_REPOSTS = (
    f"SELECT id, created_on, l2, l4, title, copies FROM {_POSTINGS} WHERE copy_no = 1"
)

REPOST_GROUPS = f"""
SELECT id, created_on, dense_rank() OVER (ORDER BY original_id) - 1 AS group_no,
    original_id, copy_no, copies AS group_size
FROM {_POSTINGS} WHERE copies > 1
"""

DUPLICATE_REPORT = f"""
SELECT l2, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
    count(*) FILTER (copy_no = 2) AS n_groups,
    count(*) FILTER (copies > 1) AS n_involved,
    count(*) FILTER (copy_no > 1) AS n_excess,
    count(*) FILTER (copies > 1 AND title IS NULL) AS n_involved_untitled
FROM {_POSTINGS} GROUP BY l2
"""

MERGE_RAW_BATCH = f"""
SELECT origin, row_id, id, created_on, l2, l4, surface_total, surface_covered,
    price, currency, property_type, operation_type
FROM (
    SELECT *, 'history' AS origin FROM {ADVERTISEMENTS}
    UNION ALL BY NAME
    SELECT *, 'batch' AS origin, 'Quelmara' AS l2, district AS l4 FROM {NEW_LISTINGS_BATCH}
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY {_CONTENT} ORDER BY created_on NULLS LAST, id NULLS LAST, row_id NULLS FIRST
)
"""

PRICE_BOUNDS = f"""
WITH prices AS (FROM {ADVERTISEMENTS} WHERE price_usd IS NOT NULL AND operation_type IS NOT NULL),
    own AS (SELECT operation_type, {BOUND_COLUMNS} FROM prices GROUP BY 1),
    overall AS (SELECT {BOUND_COLUMNS} FROM prices),
    bounded AS (
        SELECT *, (SELECT lower_usd FROM overall) AS global_lower_usd,
            (SELECT upper_usd FROM overall) AS global_upper_usd
        FROM prices JOIN own USING (operation_type)
    )
SELECT operation_type, count(*) AS n, lower_usd, upper_usd, global_lower_usd, global_upper_usd,
    count(*) FILTER (price_usd NOT BETWEEN lower_usd AND upper_usd) AS n_outside,
    count(*) FILTER (price_usd NOT BETWEEN global_lower_usd AND global_upper_usd)
        AS n_outside_global
FROM bounded GROUP BY ALL
"""

IMPUTE_COORDINATES = f"""
WITH centres AS (
    SELECT l2, l4, avg(lat) AS centre_lat, avg(lon) AS centre_lon
    FROM {ADVERTISEMENTS} GROUP BY 1, 2
)
SELECT id, l2, l4, coalesce(a.lat, centre_lat) AS lat, coalesce(a.lon, centre_lon) AS lon,
    a.lat IS NULL AND centre_lat IS NOT NULL AS lat_filled,
    a.lon IS NULL AND centre_lon IS NOT NULL AS lon_filled
FROM {ADVERTISEMENTS} a LEFT JOIN centres USING (l2, l4)
"""

TINY_SURFACE_LISTINGS = f"""
SELECT *, row_number() OVER (
        PARTITION BY operation_type ORDER BY round(price_per_m2, 4) DESC NULLS LAST, id
    ) AS position
FROM (
    SELECT id, operation_type, l4, property_type, surface, price_usd,
        CASE WHEN surface > 0 THEN price_usd / surface END AS price_per_m2
    FROM {ADVERTISEMENTS}
    WHERE surface < 10 AND price_usd IS NOT NULL AND operation_type IS NOT NULL
)
"""
