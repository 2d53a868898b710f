import math

import pytest

from listinglab.plans.training import trials
from tests.support import NAN

# Columns: id, config, fold, split, actual price, predicted price.
ROWS = [
    ("a", "deep", 0, "train", 100.0, 100.0),
    ("b", "deep", 0, "train", 300.0, 300.0),
    *[("c", "deep", 0, "test", 100.0, 150.0)] * 2,
    ("d", "deep", 0, "test", 200.0, 200.0),
    ("e", "deep", 0, "test", 200.0, NAN),
    ("a", "deep", 1, "test", 100.0, 90.0),
    ("a", "flat", 1, "test", 100.0, 115.0),
]


@pytest.fixture
def source(given):
    rows = [
        (key, "Venta", *rest, math.log(predicted), None)
        for key, *rest, predicted in ROWS
    ]
    return given(trial_predictions=rows)


def test_regression_metrics(spark, source, expect):
    expect(
        trials.regression_metrics(spark, source),
        ("Venta", "deep", 0, "train", 2, 1.0, 0.0, 0.0, 0.0),
        ("Venta", "deep", 0, "test", 2, 0.5, 1250**0.5, 25.0, 25.0),
        ("Venta", "deep", 1, "test", 1, None, 10.0, 10.0, 10.0),
        ("Venta", "flat", 1, "test", 1, None, 15.0, 15.0, 15.0),
    )


def test_overfit_gap(spark, source, expect):
    expect(
        trials.overfit_gap(spark, source).where("config = 'deep'"),
        ("Venta", "deep", 0, 1.0, 0.5, 0.5, 0.0, 25.0, 25.0),
        ("Venta", "deep", 1, None, None, None, None, 10.0, None),
    )


def test_cv_summary(spark, source, expect):
    expected = ("Venta", "deep", 2, 0.5, 0.0, 17.5), (
        "Venta",
        "flat",
        1,
        None,
        None,
        15.0,
    )
    expect(trials.cv_summary(spark, source), *expected)


def test_best_config(spark, source, expect):
    expected = ("Venta", 1, "flat", 1, 15.0), ("Venta", 2, "deep", 3, 20.0)
    expect(trials.best_config(spark, source), *expected)


def test_baseline_verdict(spark, source, expect):
    expect(
        trials.baseline_verdict(spark, source),
        ("Venta", "deep", 0, 0.5, 25.0, 50.0, 2.0, True),
    )
