"""DuckDB definitions of the validation and scoring jobs."""

from listinglab.plans.monitoring.sql import DRIFT_REPORT
from listinglab.plans.sql import (
    NEW_LISTINGS_BATCH,
    HISTORY_BOUNDS,
    PRICED_LISTINGS,
    mape,
    r2,
)

_LATEST_MODELS = """(
    FROM served_models QUALIFY version = max(version) OVER (PARTITION BY operation_type)
)"""


def _scored(rows: str, key: str, models: str = _LATEST_MODELS) -> str:
    """Build SQL that adds `version`, `is_unseen` and `predicted` to `rows` by tree traversal."""
    return f"""(
        WITH RECURSIVE
        tree_nodes AS (SELECT model_id, unnest(nodes, max_depth := 2) FROM served_models),
        coded AS MATERIALIZED (
            SELECT r.*, model_id, version, base_score,
                list_position(districts, district) - 1 AS district_code,
                list_position(property_types, property_type) - 1 AS type_code
            FROM {rows} r JOIN {models} USING (operation_type)
        ),
        walk AS (
            SELECT {key}, model_id, surface, district_code, type_code, tree, node
            FROM coded JOIN tree_nodes USING (model_id) WHERE node = 0
            UNION ALL
            SELECT {key}, model_id, surface, district_code, type_code, tree,
                CASE WHEN feature = 'surface' THEN if(surface < threshold, yes_node, no_node)
                    WHEN if(feature = 'district', district_code, type_code) IS NULL
                        THEN missing_node
                    WHEN list_contains(codes, if(feature = 'district', district_code, type_code))
                        THEN yes_node
                    ELSE no_node END
            FROM walk JOIN tree_nodes USING (model_id, tree, node) WHERE feature IS NOT NULL
        ),
        sums AS (
            SELECT {key}, model_id, sum(leaf) AS leaves
            FROM walk JOIN tree_nodes USING (model_id, tree, node)
            WHERE feature IS NULL GROUP BY ALL
        )
        SELECT *, district_code + type_code IS NULL AS is_unseen,
            exp(base_score + leaves) AS predicted
        FROM coded JOIN sums USING ({key}, model_id)
    )"""


def _extract_json_field(name: str, json_types: str) -> str:
    last_match = f"list_filter(members, lambda m: m.key = '{name}')[-1]"
    return f"CASE WHEN {last_match}.type IN ({json_types}) THEN {last_match}.value ->> '$' END"


_CHECKED_REQUESTS = f"""(
    WITH bodies AS (
        SELECT DISTINCT request_id, received_at,
            CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
        FROM score_requests
    ),
    typed AS (
        SELECT request_id, received_at, object IS NULL AS is_unreadable,
            {_extract_json_field("district", "'VARCHAR'")} AS district,
            ({_extract_json_field("surface", "'BIGINT', 'UBIGINT', 'DOUBLE'")})::DOUBLE AS surface,
            {_extract_json_field("property_type", "'VARCHAR'")} AS property_type,
            {_extract_json_field("operation_type", "'VARCHAR'")} AS operation_type
        FROM (
            SELECT *, (
                SELECT list(struct_pack(key, type, value) ORDER BY id) FROM json_each(object)
            ) AS members
            FROM bodies
        )
    )
    SELECT *, if(is_unreadable, 'body', concat_ws(',',
        if(district <> '', NULL, 'district'),
        if(surface > 0, NULL, 'surface'),
        if(property_type <> '', NULL, 'property_type'),
        if(operation_type IN ('Venta', 'Alquiler'), NULL, 'operation_type')
    )) AS errors
    FROM typed
)"""

VALIDATE_REQUESTS = (
    f"SELECT request_id, errors = '' AS valid, errors FROM {_CHECKED_REQUESTS}"
)

_VALID_REQUESTS = f"(FROM {_CHECKED_REQUESTS} WHERE errors = '')"

SERVE_PREDICTIONS = f"""
SELECT request_id, received_at AS requested_at, operation_type, district, surface, property_type,
    predicted AS predicted_price_usd, version::VARCHAR AS model_version
FROM {_scored(_VALID_REQUESTS, "request_id")}
"""

RECENT_PREDICTIONS = """
SELECT row_number() OVER (ORDER BY requested_at DESC, id DESC)::INT AS position, *
FROM prediction_logs QUALIFY position <= 20
"""

ENCODE_MODEL_INPUTS = f"""
SELECT id, model_id, (list_position(districts, district) - 1)::FLOAT AS district_code,
    if(isnan(surface), NULL, coalesce(TRY_CAST(surface AS FLOAT), sign(surface) * 'inf'::FLOAT))
        AS surface,
    (list_position(property_types, property_type) - 1)::FLOAT AS property_type_code
FROM prediction_logs l
LEFT JOIN served_models m
    ON l.operation_type = m.operation_type AND model_version = version::VARCHAR
"""

COMPARE_MODEL_VERSIONS = f"""
SELECT operation_type, version, count(*) AS n, count(*) FILTER (is_unseen) AS n_unseen,
    {r2("predicted")} AS r2, avg(abs(predicted - price_usd)) AS mae,
    {mape("predicted")} AS mape_pct,
    version = max(version) OVER (PARTITION BY operation_type) AS is_latest
FROM {_scored(PRICED_LISTINGS, "id", "served_models")}
GROUP BY operation_type, version
"""

_ASKING = f"""(
    FROM {NEW_LISTINGS_BATCH} JOIN {HISTORY_BOUNDS} USING (operation_type)
    WHERE district IS NOT NULL AND property_type IS NOT NULL AND surface >= 10
        AND price_usd > 0 AND price_usd BETWEEN lower_usd AND upper_usd
)"""

PRICE_GAP_REPORT = f"""
SELECT operation_type, version AS model_version, count(*) AS n,
    avg(abs(predicted - price_usd)) AS mae_usd, avg(abs(gap)) AS mape_pct,
    quantile_cont(gap, 0.1) AS gap_p10, quantile_cont(gap, 0.5) AS gap_median,
    quantile_cont(gap, 0.9) AS gap_p90
FROM (SELECT *, 100 * (predicted - price_usd) / price_usd AS gap FROM {_scored(_ASKING, "row_id")})
GROUP BY operation_type, version
"""

CURRENT_MARKET_DRIFT = f"""
WITH prediction_logs AS (FROM {_ASKING} SEMI JOIN served_models USING (operation_type))
FROM ({DRIFT_REPORT})
"""
