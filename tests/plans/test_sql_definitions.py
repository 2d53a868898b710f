"""Check each job that has a SQL definition against DuckDB's result for that query."""

import pytest

from listinglab.jobs import JOBS
from listinglab.plans.features import sql as features
from listinglab.plans.listings import sql as listings
from listinglab.plans.monitoring import sql as monitoring
from listinglab.plans.profiling import sql as profiling
from listinglab.plans.serving import sql as serving
from listinglab.plans.store import sql as store
from listinglab.plans.training import sql as training
from listinglab.session import configured
from tests.support import assert_same_rows, get_query_plan, run_sql

SQL_DEFINITIONS = {
    name: getattr(module, name.upper())
    for module in (listings, profiling, features, store, training, serving, monitoring)
    for name in JOBS
    if hasattr(module, name.upper())
}

# Together, these jobs cover every operator whose query plan depends on the data size.
SIZE_DEPENDENT_JOBS = (
    "raw_to_features",
    "repost_groups",
    "price_bounds",
    "one_hot_features",
    "point_in_time_join",
    "upsert_feature_catalog",
    "feature_constraint_report",
    "upsert_feature_rows",
    "register_model_runs",
    "request_counter_series",
    "drift_report",
)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_typical_data(spark, medium, name):
    result_df = JOBS[name](spark, medium)
    assert not any(
        join in get_query_plan(result_df) for join in ("Cartesian", "NestedLoop")
    )
    assert_same_rows(result_df, run_sql(medium, SQL_DEFINITIONS[name]))


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_edge_cases_in_non_default_time_zone(spark, odd, name):
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_same_rows(JOBS[name](spark, odd), run_sql(odd, SQL_DEFINITIONS[name]))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_matches_sql_with_large_data_plans(spark, odd, large_data_plans, name):
    assert_same_rows(JOBS[name](spark, odd), run_sql(odd, SQL_DEFINITIONS[name]))
