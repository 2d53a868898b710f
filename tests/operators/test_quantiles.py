import math

import numpy as np
import pytest

from listinglab.operators.quantiles import exact_quantiles, with_quantile_bin
from tests.support import INF, NAN, make_df, collect_by_key, records

QUANTILES = {"lowest": 0.0, "p01": 0.01, "median": 0.5, "p999": 0.999, "highest": 1.0}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(2)
    return {
        "wide": rng.lognormal(10, 3, 700).tolist(),
        "both signs": [*rng.normal(0, 5, 300).tolist(), 0.0, -0.0, -1e300, 1e300],
        "one bucket": (1000 + rng.random(900) / 1000).tolist(),
        "ties": [5.0] * 400 + [1.0, 9.0],
        "single": [3.5],
        None: [1.0, 2.0],
    }


def make_grouped_df(spark, groups):
    rows = [(group, x) for group, values in groups.items() for x in values]
    return make_df(spark, "group string, x double", rows)


def test_exact_quantiles_match_numpy_on_finite_values(spark, either_plan, groups):
    invalid_values = [None, NAN, INF, -INF]
    dirty_groups = {
        name: [*values, *invalid_values] for name, values in groups.items()
    } | {"none": invalid_values}
    actual = collect_by_key(
        exact_quantiles(
            make_grouped_df(spark, dirty_groups), ["group"], "x", QUANTILES
        ),
        "group",
    )
    assert set(actual) == set(groups)
    for group, values in groups.items():
        assert actual[group]["n"] == len(values)
        for name, probability in QUANTILES.items():
            assert actual[group][name] == pytest.approx(
                np.quantile(values, probability), rel=1e-11
            )


def test_quantile_at_integer_rank_returns_exact_value(spark):
    values = [k / 7 for k in range(101)]
    result_df = exact_quantiles(
        make_grouped_df(spark, {"a": values}), [], "x", {"p07": 0.07, "p57": 0.57}
    )
    assert records(result_df) == [{"n": 101, "p07": values[7], "p57": values[57]}]


def test_bin_index_counts_edges_below_value(spark, groups):
    binned_df = with_quantile_bin(
        make_grouped_df(spark, groups), ["group"], "x", 4, "bin"
    )
    bin_edges = {
        group: [sorted(values)[math.ceil(k * len(values) / 4) - 1] for k in (1, 2, 3)]
        for group, values in groups.items()
    }
    for row in records(binned_df):
        assert row["bin"] == sum(edge < row["x"] for edge in bin_edges[row["group"]])


def test_rejects_probability_outside_unit_interval(spark, groups):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(make_grouped_df(spark, groups), [], "x", {"p": 99})
