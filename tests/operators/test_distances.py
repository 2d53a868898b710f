from collections import Counter

import numpy as np
import pytest

from listinglab.operators.distances import (
    DistributionComparison,
    approx_ks_distance,
    explode_features,
)
from listinglab.operators.period_distances import (
    PeriodComparison,
    to_cdf_steps,
    build_profile,
)
from tests.support import make_df, collect_by_key

SCHEMA = "group string, period int, x double, kind string"


def reference_numeric_distances(reference, current):
    """Compute the KS and normalized Wasserstein distances from the full empirical CDFs."""
    grid = np.unique([*reference, *current])
    ref_cdf, cur_cdf = (
        np.searchsorted(np.sort(x), grid, "right") / len(x)
        for x in (reference, current)
    )
    area = (abs(ref_cdf - cur_cdf)[:-1] * np.diff(grid)).sum()
    return abs(ref_cdf - cur_cdf).max(), area / max(np.std(reference), 0.001)


def jensen_shannon(reference, current):
    categories = sorted({*reference, *current})
    p, q = (
        np.array([Counter(x)[v] / len(x) for v in categories])
        for x in (reference, current)
    )
    kl_divergences = (s[s > 0] @ np.log(2 * s[s > 0] / (p + q)[s > 0]) for s in (p, q))
    return np.sqrt(sum(kl_divergences) / 2)


def to_categories(values):
    return [f"kind {x // 40:.0f}" for x in values]


@pytest.fixture(scope="module")
def samples():
    """Return a reference sample and current samples ranging from identical to disjoint."""
    rng = np.random.default_rng(4)
    reference = rng.lognormal(4.5, 0.6, 500).round().tolist()
    return reference, [
        reference,
        rng.lognormal(4.5, 0.6, 300).round(1).tolist(),
        rng.lognormal(4.5, 1.5, 200).round().tolist(),
        [90.0] * 50,
        [-5.0],
        [1e6, 2e6],
    ]


def make_rows(group, period, values):
    return [
        (group, period, x, category)
        for x, category in zip(values, to_categories(values))
    ]


def assert_distances(numeric_row, categorical_row, reference, current):
    actual = (
        numeric_row["ks_distance"],
        numeric_row["wasserstein_normed"],
        categorical_row["js_distance"],
    )
    expected = *reference_numeric_distances(reference, current), jensen_shannon(
        to_categories(reference), to_categories(current)
    )
    assert actual == pytest.approx(expected, rel=1e-10, abs=1e-12)
    assert numeric_row["n_current"] == categorical_row["n_current"] == len(current)


def test_distribution_comparison_matches_numpy(spark, either_plan, samples):
    reference, current_samples = samples
    reference_rows = [
        row
        for n in range(len(current_samples) + 1)
        for row in make_rows(str(n), 0, reference)
    ]
    current_rows = [
        row for n, x in enumerate(current_samples) for row in make_rows(str(n), 0, x)
    ]
    dfs = make_df(spark, SCHEMA, reference_rows), make_df(
        spark, SCHEMA, current_rows + make_rows("only new", 0, [1.0])
    )
    comparison = DistributionComparison(
        *dfs, ["group"], explode_features(["x"], ["kind"])
    )
    actual = collect_by_key(comparison.distances(), "group", "feature")
    assert len(actual) == 2 * len(current_samples)
    for n, current in enumerate(current_samples):
        assert_distances(
            actual[str(n), "x"], actual[str(n), "kind"], reference, current
        )
    assert actual["0", "x"]["wasserstein"] == actual["0", "kind"]["psi"] == 0


def test_period_comparison_matches_numpy(spark, either_plan, samples):
    reference, current_samples = samples
    feature_values = explode_features(["x"], ["kind"])
    reference_rows = make_rows("a", 0, reference) + make_rows("only old", 0, [1.0])
    current_rows = [
        row for n, x in enumerate(current_samples) for row in make_rows("a", n, x)
    ]
    comparison = PeriodComparison(
        to_cdf_steps(
            build_profile(
                make_df(spark, SCHEMA, reference_rows), ["group"], feature_values
            ),
            ["group"],
        ),
        build_profile(
            make_df(spark, SCHEMA, current_rows + make_rows("b", 0, [1.0])),
            ["group", "period"],
            feature_values,
        ),
        ["group"],
        "period",
    )
    actual = collect_by_key(
        comparison.distances_with_wasserstein(), "period", "feature"
    )
    assert len(actual) == 2 * len(current_samples)
    for n, current in enumerate(current_samples):
        assert_distances(actual[n, "x"], actual[n, "kind"], reference, current)
        assert actual[n, "kind"]["n_new_rows"] == sum(
            k not in to_categories(reference) for k in to_categories(current)
        )


def test_approx_ks_distance_is_within_tolerance(spark, samples):
    reference, current_samples = samples
    reference_rows = [
        row
        for n in range(len(current_samples))
        for row in make_rows(str(n), 0, reference * 20)
    ]
    current_rows = [
        row for n, x in enumerate(current_samples) for row in make_rows(str(n), 0, x)
    ]
    dfs = make_df(spark, SCHEMA, reference_rows), make_df(spark, SCHEMA, current_rows)
    actual = collect_by_key(approx_ks_distance(*dfs, ["group"], "x"), "group")
    for n, current in enumerate(current_samples):
        assert actual[str(n)]["ks_estimate"] == pytest.approx(
            reference_numeric_distances(reference, current)[0], abs=0.004
        )
