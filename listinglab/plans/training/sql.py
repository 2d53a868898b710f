"""DuckDB definitions of the trial evaluation and run log jobs."""

from listinglab.plans.sql import (
    PRICED_LISTINGS,
    bucket,
    finite_or_null,
    mape,
    nan_to_null,
    r2,
)

_PREDICTIONS = """(
    SELECT DISTINCT *, exp(log_prediction) AS predicted
    FROM trial_predictions WHERE isfinite(log_prediction) AND isfinite(price_usd) AND price_usd > 0
)"""

_METRICS = f"""
    {r2("predicted")} AS r2, sqrt(avg((predicted - price_usd) ** 2)) AS rmse,
    avg(abs(predicted - price_usd)) AS mae, {mape("predicted")} AS mape_pct
"""

REGRESSION_METRICS = f"""
SELECT operation_type, config, fold, split, count(*) AS n, {_METRICS}
FROM {_PREDICTIONS} GROUP BY ALL
"""

OVERFIT_GAP = f"""
SELECT operation_type, config, fold,
    max(r2) FILTER (split = 'train') AS train_r2, max(r2) FILTER (split = 'test') AS test_r2,
    train_r2 - test_r2 AS r2_gap,
    max(mape_pct) FILTER (split = 'train') AS train_mape_pct,
    max(mape_pct) FILTER (split = 'test') AS test_mape_pct,
    test_mape_pct - train_mape_pct AS mape_gap
FROM ({REGRESSION_METRICS}) WHERE split IN ('train', 'test') GROUP BY 1, 2, 3
"""

CV_SUMMARY = f"""
SELECT operation_type, config, count(*) AS n_folds, avg(r2) AS mean_r2, stddev_pop(r2) AS std_r2,
    avg(mape_pct) AS mean_mape_pct
FROM ({REGRESSION_METRICS}) WHERE split = 'test' GROUP BY ALL
"""

BEST_CONFIG = f"""
SELECT operation_type,
    row_number() OVER (PARTITION BY operation_type ORDER BY round(val_mape_pct, 6), config)::INT
        AS position,
    config, n, val_mape_pct
FROM (
    SELECT operation_type, config, count(*) AS n, {mape("predicted")} AS val_mape_pct
    FROM {_PREDICTIONS} WHERE split = 'test' GROUP BY ALL
)
QUALIFY position <= 3
"""

BASELINE_VERDICT = f"""
SELECT operation_type, config, fold, {r2("predicted")} AS r2, {mape("predicted")} AS mape_pct,
    {mape("train_mean")} AS naive_mape_pct,
    naive_mape_pct / nullif(mape_pct, 0) AS mape_improvement,
    coalesce(r2 > 0, false) AS beats_baseline
FROM (
    SELECT *, avg(price_usd) FILTER (split = 'train')
        OVER (PARTITION BY operation_type, config, fold) AS train_mean
    FROM {_PREDICTIONS}
)
WHERE split = 'test' AND train_mean IS NOT NULL GROUP BY 1, 2, 3
"""

PREDICTION_PARITY = f"""
SELECT operation_type, config, count(*) AS n, count(*) - count(a - b) AS n_missing,
    count(*) FILTER (abs(a - b) > 0.001 + 0.001 * abs(b)) AS n_mismatches,
    max(abs(a - b)) AS max_abs_diff, n_missing = 0 AND n_mismatches = 0 AS matches
FROM (
    SELECT DISTINCT *, {finite_or_null("log_prediction")} AS a, {finite_or_null("exported_log_prediction")} AS b
    FROM trial_predictions WHERE split = 'test'
)
GROUP BY 1, 2
"""

NAIVE_BASELINE = f"""
SELECT operation_type, n_train, count(*) AS n_test, predicted AS train_mean_usd, {_METRICS}
FROM {PRICED_LISTINGS}
JOIN (
    SELECT operation_type, count(*) AS n_train, avg(price_usd) AS predicted
    FROM {PRICED_LISTINGS} WHERE {bucket(100)} >= 20 GROUP BY operation_type
) USING (operation_type)
WHERE {bucket(100)} < 20 GROUP BY ALL
"""

REGISTER_MODEL_RUNS = """
SELECT *, version = max(version) OVER (PARTITION BY model_name) AS is_latest
FROM (
    SELECT run_id, model_name,
        coalesce(
            r.version,
            coalesce(max(r.version) OVER (PARTITION BY model_name), 0)
                + row_number() OVER (PARTITION BY model_name, r.version ORDER BY created_at, run_id)
        )::INT AS version,
        r.version IS NULL AS newly_registered
    FROM model_runs r
)
"""

LATEST_MODEL_METRICS = f"""
WITH latest AS (
    FROM model_runs WHERE version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC, run_id DESC) = 1
),
entries AS (
    SELECT run_id, entry.key AS metric, {nan_to_null("entry.value")} AS value
    FROM (
        SELECT run_id, unnest(metrics) AS entry, generate_subscripts(metrics, 1) AS place
        FROM latest
    )
    WHERE entry.key IS NOT NULL QUALIFY place = max(place) OVER (PARTITION BY run_id, entry.key)
)
SELECT model_name, version, run_id, metric, value FROM latest LEFT JOIN entries USING (run_id)
"""
