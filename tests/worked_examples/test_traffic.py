import math
from datetime import timedelta

import pytest

from listinglab.plans.monitoring import drift, service
from listinglab.plans.serving import current_market
from listinglab.plans.serving.predictions import encode_model_inputs
from tests.support import NAN, read_output_table
from tests.worked_examples.rows import MONDAY, make_listing, make_prediction_log_row

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DISJOINT_JS = math.log(2) ** 0.5

# Model version 2 predicts 100 USD below 50 square metres, and 300 USD otherwise.
STUMP = [
    {
        "tree": 0,
        "node": 0,
        "feature": "surface",
        "threshold": 50.0,
        "yes_node": 1,
        "no_node": 2,
    },
    {"tree": 0, "node": 1, "leaf": 0.0},
    {"tree": 0, "node": 2, "leaf": math.log(3)},
]
MODELS = [
    (7, "Venta", 1, 0.0, ["B", "A"], ["Casa"], STUMP),
    (8, "Venta", 2, math.log(100), ["A"], ["Lote"], STUMP),
]


@pytest.fixture
def market(given):
    base_listing = {
        "district": "B",
        "property_type": "Casa",
        "operation_type": "Venta",
        "currency": "PEN",
    }
    rows = [
        (1, 49.0, 700.0),
        (2, 50.0, 700.0),
        (2, 50.0, 700.0),
        (3, 9.0, 700.0),
        (4, 50.0, 7.0),
    ]
    batch = [
        {"row_id": row_id, "surface_total": surface, "price": price, **base_listing}
        for row_id, surface, price in rows
    ]
    history = [
        make_listing(surface, price=200, surface=surface) for surface in (49, 50)
    ]
    return given(new_listings=batch, listing_features=history, served_models=MODELS)


@pytest.fixture
def moved(given):
    logs = [
        make_prediction_log_row(1, "B", 3, at=MONDAY - SECOND),
        make_prediction_log_row(2, "B", 5),
    ]
    return given(
        listing_features=[make_listing(n, surface=n) for n in (1, 3)],
        prediction_logs=logs,
    )


@pytest.fixture
def responses(given):
    rows = [
        *[(1, MONDAY, "POST", "/predict", 200, 0.1)] * 2,
        (2, MONDAY + 15 * SECOND, "POST", "/predict", 200, 0.3),
        (3, MONDAY + 15 * SECOND, "POST", "/predict", 500, NAN),
        (4, MONDAY + HOUR, "GET", None, 404, None),
    ]
    return given(http_requests=rows)


def test_encode_model_inputs(spark, given, expect):
    logs = [
        make_prediction_log_row(1, "A", 2**24 + 1),
        make_prediction_log_row(2, version="2"),
        make_prediction_log_row(3, "A", NAN, version="01"),
    ]
    expect(
        encode_model_inputs(spark, given(prediction_logs=logs, served_models=MODELS)),
        (1, 7, 1.0, 2.0**24, 0.0),
        (2, 8, 0.0, 1.0, None),
        (3, None, None, None, None),
    )


def test_price_gap_report(spark, market, expect, out):
    actual_df = current_market.price_gap_report(spark, market, out)
    expect(actual_df, ("Venta", 2, 2, 100.0, 50.0, -40.0, 0.0, 40.0))
    prices_df = read_output_table(spark, out, "price_gaps").select(
        "row_id", "predicted_price_usd"
    )
    expect(prices_df, (1, 100.0), (2, 300.0))


def test_current_market_drift(spark, market, expect):
    actual_df = current_market.current_market_drift(spark, market).select(
        "feature", "drifted"
    )
    expect(actual_df, ("district", True), ("surface", False), ("property_type", False))


def test_drift_numeric(spark, moved, expect):
    expect(
        drift.drift_numeric(spark, moved), ("Venta", 2, 2, 0.5, 2.0, 2.0, True, True)
    )


def test_drift_categorical(spark, moved, expect):
    expect(
        drift.drift_categorical(spark, moved),
        (
            "Venta",
            "district",
            2,
            1,
            DISJOINT_JS,
            2 * 0.9999 * math.log(10_000),
            4.0,
            True,
        ),
        ("Venta", "property_type", 1, 0, 0.0, 0.0, 0.0, False),
    )


def test_drift_by_week(spark, moved, expect):
    expect(
        drift.drift_by_week(spark, moved),
        ("Venta", (MONDAY - timedelta(7)).date(), 1, 1.0, DISJOINT_JS, 0.0, 2, True),
        ("Venta", MONDAY.date(), 1, 3.0, DISJOINT_JS, 0.0, 2, True),
    )


def test_monitoring_summary(spark, responses, expect):
    expect(
        service.monitoring_summary(spark, responses),
        ("POST", "/predict", 200, "POST /predict (200)", 2, 200.0),
        ("POST", "/predict", 500, "POST /predict (500)", 1, 0.0),
        ("GET", "unknown", 404, "GET unknown (404)", 1, 0.0),
    )


def test_request_error_rates(spark, responses, expect):
    expect(
        service.request_error_rates(spark, responses),
        ("/predict", MONDAY, 3, 0, 1, 1 / 3, 3 / 3600),
        ("unknown", MONDAY + HOUR, 1, 1, 0, 1.0, 1 / 3600),
    )


def test_request_counter_series(spark, responses, expect):
    expect(
        service.request_counter_series(spark, responses).where("method = 'POST'"),
        ("POST", "/predict", 200, MONDAY + 15 * SECOND, 1, 1, 0.1),
        ("POST", "/predict", 200, MONDAY + 30 * SECOND, 1, 2, 0.4),
        ("POST", "/predict", 500, MONDAY + 30 * SECOND, 1, 1, 0.0),
    )


def test_served_version_summary(spark, given, expect):
    logs = [
        make_prediction_log_row(1),
        make_prediction_log_row(2, at=MONDAY + HOUR, latency=3.0),
        make_prediction_log_row(3, version="2"),
    ]
    expect(
        service.served_version_summary(spark, given(prediction_logs=logs)),
        ("Venta", "1", 2, MONDAY, MONDAY + HOUR, 15.0, 2.0, 2.98),
        ("Venta", "2", 1, MONDAY, MONDAY, 30.0, 1.0, 1.0),
    )
