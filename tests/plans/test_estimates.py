"""Check that approximate jobs stay within their stated error bounds of the exact results."""

import math

import pytest

from listinglab.plans.listings.cleaning import approx_price_bounds
from listinglab.plans.monitoring.drift import approx_drift_numeric
from listinglab.plans.monitoring.service import approx_latency_quantiles
from listinglab.plans.monitoring.sql import RESPONSES
from listinglab.plans.profiling.raw_export import (
    TEXT_COLUMNS,
    approx_column_cardinality,
)
from listinglab.plans.sql import ADVERTISEMENTS
from tests.operators.test_distances import reference_numeric_distances
from tests.support import collect_by_key, run_sql


@pytest.fixture(params=["medium", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def collect_sorted_values(source, table, group_keys, value_col):
    groups = run_sql(
        source,
        f"SELECT {group_keys}, list({value_col} ORDER BY {value_col}) FROM {table} "
        f"WHERE isfinite({value_col}) GROUP BY ALL",
    )
    rows = (list(group.values()) for group in groups)
    return {tuple(key): values for *key, values in rows if None not in key}


def assert_quantiles(actual, groups, quantiles):
    assert set(actual) == set(groups)
    for key, values in groups.items():
        n = len(values)
        assert actual[key]["n"] == n
        for name, probability in quantiles.items():
            min_rank = max(1, math.floor((probability - 0.001) * n))
            max_rank = min(n, math.ceil((probability + 0.001) * n) + 1)
            assert values[min_rank - 1] <= actual[key][name] <= values[max_rank - 1]


def test_price_bounds(spark, source):
    assert_quantiles(
        collect_by_key(approx_price_bounds(spark, source), "l2", "operation_type"),
        collect_sorted_values(
            source, ADVERTISEMENTS, "l2, operation_type", "price_usd"
        ),
        {"lower_usd": 0.01, "median_usd": 0.5, "upper_usd": 0.99},
    )


def test_latency_quantiles(spark, source):
    assert_quantiles(
        collect_by_key(
            approx_latency_quantiles(spark, source), "route", "request_date"
        ),
        collect_sorted_values(source, RESPONSES, "route, ts::DATE", "duration_s"),
        {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99},
    )


def test_distinct_counts(spark, source):
    actual = collect_by_key(approx_column_cardinality(spark, source), "column_name")
    assert set(actual) == set(TEXT_COLUMNS)
    for name, row in actual.items():
        count_exprs = f"count(DISTINCT {name}) AS distinct_values, count(*) - count({name}) AS nulls"
        [exact] = run_sql(source, f"SELECT {count_exprs} FROM raw_listings")
        assert row["n_null"] == exact["nulls"]
        assert row["approx_distinct"] == pytest.approx(
            exact["distinct_values"], rel=0.03
        )


def test_surface_drift_per_district(spark, source):
    actual = collect_by_key(
        approx_drift_numeric(spark, source), "operation_type", "district"
    )
    reference, current = (
        collect_sorted_values(source, table, "operation_type, district", "surface")
        for table in ("listing_features", "prediction_logs")
    )
    assert set(actual) == set(reference) & set(current)
    for key, row in actual.items():
        assert (row["n_reference"], row["n_current"]) == (
            len(reference[key]),
            len(current[key]),
        )
        assert row["ks_estimate"] == pytest.approx(
            reference_numeric_distances(reference[key], current[key])[0], abs=0.004
        )
        assert row["drifted"] == (row["ks_estimate"] >= 0.1)
