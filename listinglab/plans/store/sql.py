"""DuckDB definitions of the feature store jobs."""

from listinglab.plans.features.sql import BUILD_FEATURES
from listinglab.plans.sql import (
    NEW_LISTINGS_BATCH,
    HISTORY_BOUNDS,
    parse_iso_date,
    nan_to_null,
)

_STORED = "id, created_on, district, surface, property_type, operation_type, price_usd"
_LATEST = "QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_on DESC, update_id DESC) = 1"

_UPDATES = f"""(
    SELECT * REPLACE ({nan_to_null("surface")} AS surface, {nan_to_null("price_usd")} AS price_usd)
    FROM feature_updates
)"""

_VERSIONS = f"""(
    FROM {_UPDATES} WHERE id IS NOT NULL AND created_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, created_on ORDER BY update_id DESC) = 1
)"""

MATERIALIZE_ONLINE_STORE = f"""
SELECT id, created_on, district, surface, property_type, operation_type
FROM {_VERSIONS} WHERE created_on BETWEEN '2019-01-01' AND '2020-04-01' {_LATEST}
"""

ONLINE_LOOKUP = f"""
SELECT id, created_on IS NOT NULL AS found, created_on AS feature_time, district, surface
FROM (SELECT DISTINCT id FROM entity_rows WHERE id IS NOT NULL)
LEFT JOIN ({MATERIALIZE_ONLINE_STORE}) USING (id)
"""

REPLACE_FEATURE_TABLE = (
    f"SELECT {_STORED} FROM {_UPDATES} WHERE COLUMNS(*) IS NOT NULL {_LATEST}"
)

_NOT_NULL_RULES = "".join(
    f" UNION ALL SELECT 'not_null', '{name}', count(*) - count({name}), count(*) FROM {_UPDATES}"
    for name in _STORED.split(", ")
)

FEATURE_CONSTRAINT_REPORT = f"""
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'unique' AS rule, 'id' AS column_name, count(*) FILTER (copies > 1) AS violations,
        count(*) AS n_rows
    FROM (SELECT count(id) OVER (PARTITION BY id) AS copies FROM feature_updates)
    {_NOT_NULL_RULES}
)
"""

UPSERT_FEATURE_ROWS = f"""
SELECT {_STORED},
    CASE WHEN NOT is_new OR count(*) OVER (PARTITION BY {_STORED}) = 2 THEN 'unchanged'
        WHEN count(*) OVER (PARTITION BY id) = 2 THEN 'updated' ELSE 'inserted' END AS action
FROM (
    SELECT *, false AS is_new FROM listing_features
    UNION ALL
    SELECT *, true FROM ({REPLACE_FEATURE_TABLE})
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_on DESC, is_new DESC) = 1
"""

INGEST_NEW_LISTINGS = f"""
SELECT {_STORED}, if(row_id IS NULL, 'stored', 'new') AS origin
FROM (
    FROM listing_features
    UNION ALL BY NAME
    SELECT row_id, {_STORED}
    FROM (SELECT * REPLACE (({parse_iso_date("created_on")})::TIMESTAMP AS created_on) FROM {NEW_LISTINGS_BATCH})
    JOIN {HISTORY_BOUNDS} USING (operation_type)
    WHERE id IS NOT NULL AND district IS NOT NULL AND property_type IS NOT NULL
        AND created_on IS NOT NULL AND surface >= 10 AND price_usd BETWEEN lower_usd AND upper_usd
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_on DESC, row_id DESC NULLS LAST) = 1
"""

POINT_IN_TIME_JOIN = f"""
SELECT e.id, event_timestamp, {nan_to_null("e.price_usd")} AS price_usd, created_on AS feature_time,
    district, surface, property_type, operation_type
FROM entity_rows e ASOF LEFT JOIN {_VERSIONS} v ON e.id = v.id AND event_timestamp >= created_on
"""

POINT_IN_TIME_JOIN_TTL = f"""
SELECT id, event_timestamp,
    CASE WHEN feature_time IS NULL THEN 'missing'
        WHEN event_timestamp <= feature_time + INTERVAL 30 DAY THEN 'fresh'
        ELSE 'expired' END AS status,
    feature_time,
    if(status = 'fresh', district, NULL) AS district,
    if(status = 'fresh', surface, NULL) AS surface,
    if(status = 'fresh', property_type, NULL) AS property_type,
    if(status = 'fresh', operation_type, NULL) AS operation_type
FROM ({POINT_IN_TIME_JOIN})
"""

_STORE_JOINS = {
    "offline": f"ASOF LEFT JOIN {_VERSIONS} v ON s.id = v.id AND s.created_on >= v.created_on",
    "online": f"LEFT JOIN ({MATERIALIZE_ONLINE_STORE}) v ON s.id = v.id",
}

STORE_CONSISTENCY = " UNION ALL ".join(
    f"""
    SELECT '{store}' AS store, '{name}' AS feature, count(v.id) AS n_compared,
        count(*) - n_compared AS n_missing,
        count(v.id) FILTER (s.{name} IS DISTINCT FROM v.{name}) AS n_mismatches,
        n_missing = 0 AND n_mismatches = 0 AS consistent
    FROM (SELECT * REPLACE ({nan_to_null("surface")} AS surface) FROM listing_features) s {join}
    """
    for store, join in _STORE_JOINS.items()
    for name in ("district", "surface", "property_type", "operation_type")
)

PUBLISH_FEATURE_STORE = " UNION ALL ".join(
    f"""
    SELECT e.id, event_timestamp, '{store}' AS store, f.id IS NOT NULL AS found,
        created_on AS feature_time, district, surface, property_type, operation_type,
        district_avg_price_per_m2
    FROM (SELECT DISTINCT id, event_timestamp FROM entity_rows) e
    LEFT JOIN ({BUILD_FEATURES}) f ON e.id = f.id AND created_on {time_filter}
    WHERE e.id IS NOT NULL AND event_timestamp IS NOT NULL
    """
    for store, time_filter in (
        ("offline", "<= event_timestamp"),
        ("online", "BETWEEN '2019-01-01' AND '2020-04-01'"),
    )
)

UPSERT_FEATURE_CATALOG = f"""
WITH loads AS (SELECT * REPLACE ({parse_iso_date("created_at")} AS created_at) FROM catalog_loads),
    sizes AS (SELECT load_id, count(*) AS n FROM loads GROUP BY load_id),
    sound_names AS (
        SELECT load_id, count(DISTINCT name) AS n
        FROM loads WHERE COLUMNS(*) IS NOT NULL GROUP BY load_id
    ),
    catalog AS (
        FROM loads WHERE load_id IN (SELECT load_id FROM sizes NATURAL JOIN sound_names)
        QUALIFY load_id = max(load_id) OVER (PARTITION BY name)
    )
SELECT * EXCLUDE (load_id), row_number() OVER (ORDER BY name) AS position FROM catalog
"""
