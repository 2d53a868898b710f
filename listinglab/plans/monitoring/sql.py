"""DuckDB SQL for the service monitoring and drift reports."""

from listinglab.plans.sql import finite_or_null

RESPONSES = f"""(
    SELECT DISTINCT * REPLACE (
        coalesce(route, 'unknown') AS route, {finite_or_null("duration_s")} AS duration_s
    ) FROM http_requests
)"""

MONITORING_SUMMARY = f"""
SELECT method, route, status_code, method || ' ' || route || ' (' || status_code || ')' AS label,
    count(*) AS requests, coalesce(1000 * avg(duration_s), 0) AS avg_latency_ms
FROM {RESPONSES} GROUP BY method, route, status_code
"""

REQUEST_ERROR_RATES = f"""
SELECT route, date_trunc('hour', ts) AS hour_start, count(*) AS requests,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status_code >= 500) AS server_errors,
    (client_errors + server_errors) / requests AS error_rate, requests / 3600 AS requests_per_second
FROM {RESPONSES} GROUP BY 1, 2
"""

LATENCY_HISTOGRAM = f"""
SELECT method, route, status_code, le, count(*) FILTER (duration_s <= le::DOUBLE) AS bucket_count,
    count(*) AS duration_count, sum(duration_s) AS duration_sum_s
FROM (
    SELECT *, unnest(split('0.005 0.01 0.025 0.05 0.1 0.25 0.5 1 2.5 5 10 +Inf', ' ')) AS le
    FROM {RESPONSES} WHERE duration_s IS NOT NULL
)
GROUP BY ALL
"""

REQUEST_COUNTER_SERIES = f"""
SELECT method, route, status_code, scraped_at, count(*) AS increase,
    (sum(count(*)) OVER so_far)::BIGINT AS requests_total,
    coalesce(sum(sum(duration_s)) OVER so_far, 0) AS duration_sum_s
FROM (
    SELECT *, time_bucket(INTERVAL 15 SECOND, ts) + INTERVAL 15 SECOND AS scraped_at
    FROM {RESPONSES}
)
GROUP BY method, route, status_code, scraped_at
WINDOW so_far AS (PARTITION BY method, route, status_code ORDER BY scraped_at)
"""


def _value_distributions(feature: str, period: str, rows: str) -> str:
    """Build a subquery of value frequencies per operation type and period.

    `a` and `b` are the reference and current counts; `p` and `q` are the corresponding proportions.
    `rows` is a SQL predicate applied to both datasets.
    """
    return f"""(
        WITH traffic AS (SELECT *, {period} AS period FROM prediction_logs WHERE {rows}),
        periods AS (SELECT DISTINCT operation_type, period FROM traffic),
        counts AS (
            SELECT operation_type, period, value,
                count(*) FILTER (is_reference) AS a, count(*) - a AS b
            FROM (
                SELECT operation_type, period, {feature} AS value, false AS is_reference
                FROM traffic
                UNION ALL
                SELECT operation_type, period, {feature}, true
                FROM listing_features JOIN periods USING (operation_type) WHERE {rows}
            )
            GROUP BY 1, 2, 3
        )
        SELECT *, (sum(a) OVER side)::BIGINT AS n_reference,
            (sum(b) OVER side)::BIGINT AS n_current,
            a / n_reference AS p, b / n_current AS q
        FROM counts WINDOW side AS (PARTITION BY operation_type, period) QUALIFY n_reference > 0
    )"""


def surface_distances(period: str = "0") -> str:
    return f"""(
        SELECT operation_type, period, n_reference, n_current, max(gap) AS ks_distance,
            coalesce(sum(gap * width), 0) AS wasserstein,
            wasserstein / greatest(sqrt(sum(p * (value - mean) ** 2)), 0.001) AS wasserstein_normed
        FROM (
            SELECT *, lead(value) OVER up - value AS width,
                abs(sum(a) OVER up / n_reference - sum(b) OVER up / n_current) AS gap,
                sum(p * value) OVER (PARTITION BY operation_type, period) AS mean
            FROM {_value_distributions("surface", period, "isfinite(surface)")}
            WINDOW up AS (PARTITION BY operation_type, period ORDER BY value)
        )
        GROUP BY 1, 2, 3, 4
    )"""


def category_distances(
    feature: str, period: str = "0", rows: str = "isfinite(surface)"
) -> str:
    return f"""(
        SELECT operation_type, period, n_reference, n_current, '{feature}' AS feature,
            count(*) AS n_values, count(*) FILTER (a = 0) AS n_new_values,
            sum(if(a = 0, b, 0))::BIGINT AS n_new_rows,
            sqrt(greatest(0, sum(
                if(p > 0, p * ln(p / middle), 0) + if(q > 0, q * ln(q / middle), 0)
            ) / 2)) AS js_distance,
            sum((some_q - some_p) * ln(some_q / some_p)) AS psi,
            sum(
                (a - pooled * n_reference) ** 2 / (pooled * n_reference)
                + (b - pooled * n_current) ** 2 / (pooled * n_current)
            ) AS chi2
        FROM (
            SELECT *, (p + q) / 2 AS middle, (a + b) / (n_reference + n_current) AS pooled,
                if(p > 0, p, 0.0001) AS some_p, if(q > 0, q, 0.0001) AS some_q
            FROM {_value_distributions(feature, period, rows)}
        )
        GROUP BY 1, 2, 3, 4
    )"""


def _drift_statistics(period: str) -> str:
    return f"""(
        SELECT *, 'surface' AS feature, 'wasserstein' AS method, wasserstein_normed AS statistic
        FROM {surface_distances(period)}
        UNION ALL BY NAME
        SELECT *, 'jensen_shannon' AS method, js_distance AS statistic
        FROM (
            FROM {category_distances("district", period)}
            UNION ALL
            FROM {category_distances("property_type", period)}
        )
    )"""


DRIFT_NUMERIC = f"""
SELECT * EXCLUDE (period), ks_distance >= 0.1 AS ks_drifted,
    wasserstein_normed >= 0.1 AS wasserstein_drifted
FROM {surface_distances()}
"""

DRIFT_CATEGORICAL = " UNION ALL ".join(f"""
    SELECT operation_type, feature, n_values, n_new_values, js_distance, psi, chi2,
        js_distance >= 0.1 AS drifted
    FROM {category_distances(feature, rows="true")}
    """ for feature in ("district", "property_type"))

DRIFT_REPORT = f"""
SELECT operation_type, feature, method, statistic, statistic >= 0.1 AS drifted,
    n_reference, n_current, avg(drifted::INT) OVER (PARTITION BY operation_type) AS drift_share,
    drift_share >= 0.5 AS dataset_drift
FROM {_drift_statistics("0")} WHERE operation_type IN ('Venta', 'Alquiler')
"""

DRIFT_BY_WEEK = f"""
SELECT operation_type, period AS week_start, n_current,
    max(statistic) FILTER (feature = 'surface') AS surface_distance,
    max(statistic) FILTER (feature = 'district') AS district_distance,
    max(statistic) FILTER (feature = 'property_type') AS property_type_distance,
    count(*) FILTER (statistic >= 0.1)::INT AS n_drifted, n_drifted >= 2 AS dataset_drift
FROM {_drift_statistics("date_trunc('week', requested_at)::DATE")} GROUP BY 1, 2, 3
"""

SERVED_VERSION_SUMMARY = f"""
SELECT operation_type, model_version, count(*) AS predictions,
    min(requested_at) AS first_served_at, max(requested_at) AS last_served_at,
    avg({finite_or_null("predicted_price_usd")}) AS mean_price_usd,
    quantile_cont({finite_or_null("latency_ms")}, 0.5) AS latency_p50_ms,
    quantile_cont({finite_or_null("latency_ms")}, 0.99) AS latency_p99_ms
FROM prediction_logs GROUP BY ALL
"""
