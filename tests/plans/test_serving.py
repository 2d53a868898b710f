from datetime import datetime

import pytest

from listinglab.plans.monitoring.drift import drift_report, fetch_drift_report
from listinglab.plans.monitoring.service import latency_histogram
from listinglab.plans.serving.predictions import recent_predictions, serve_predictions
from listinglab.plans.serving.requests import validate_requests
from listinglab.sources.readers import read_table, with_table_overrides
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_output_table,
    write_rows,
    write_source,
)

NOW = datetime(2026, 7, 1)


def make_request_body(district='"Centre"', surface="80", operation='"Venta"', more=""):
    fields = (
        f'"district": {district}, "surface": {surface}, "operation_type": {operation}'
    )
    return f'{{{fields}, "property_type": "Casa"{more}}}'


# Synthetic request bodies mapped to their expected validation errors.
EXPECTED_ERRORS_BY_BODY = {
    make_request_body(): "",
    f" \n{make_request_body()}\r\n": "",
    make_request_body(district='" "'): "",
    make_request_body(district='"12"'): "",
    make_request_body(operation=r'"Venta"'): "",
    make_request_body(surface="1e-3"): "",
    make_request_body(surface="1" + "0" * 50): "",
    make_request_body(more=', "extra": {"surface": -1, "a": 1, "a": 2}'): "",
    make_request_body(surface='"big"', more=', "surface": 5'): "",
    make_request_body(surface='{"a": 1, "a": 2}', more=', "surface": 5'): "",
    make_request_body(more=', "Surface": -1'): "",
    make_request_body(more=f', "{"n" * 60_000}": 1'): "",
    make_request_body(more=f', "extra": {"7" * 9_000}'): "",
    make_request_body(more=f', "extra": {"[" * 1_100}{"]" * 1_100}'): "",
    make_request_body(surface="true", more=f', "extra": {"7" * 1_200}'): "surface",
    make_request_body(more=f', "extra": {"[" * 1_100}{"]" * 1_099}'): "body",
    make_request_body(more=', "surface": null'): "surface",
    make_request_body(more=', "surface": "80"'): "surface",
    make_request_body(surface="0"): "surface",
    make_request_body(surface="-0.0"): "surface",
    make_request_body(surface="true"): "surface",
    make_request_body(surface="[80]"): "surface",
    make_request_body(district="12"): "district",
    make_request_body(district='""'): "district",
    make_request_body(district='[{"a": 1, "a": 2}, 3]'): "district",
    make_request_body(operation='"venta"'): "operation_type",
    "{}": "district,surface,property_type,operation_type",
    None: "body",
    "": "body",
    "null": "body",
    "12": "body",
    f"[{make_request_body()}]": "body",
    make_request_body()[:-1]: "body",
    make_request_body() + " x": "body",
    make_request_body() + make_request_body(): "body",
    make_request_body() + "," + make_request_body(): "body",
    make_request_body() + "]": "body",
    make_request_body(more=","): "body",
    make_request_body(more=', "district": {+}'): "body",
    make_request_body(more=', "district": "open\t'): "body",
    make_request_body(surface="NaN"): "body",
    make_request_body(surface="080"): "body",
    make_request_body(district="'Centre'"): "body",
    make_request_body(district='"raw\nbreak"'): "body",
    make_request_body(more=r', "extra": "\x"'): "body",
}


def test_request_validation_is_strict(spark, tmp_path, out):
    requests = [
        (request_id, NOW, body)
        for request_id, body in enumerate(EXPECTED_ERRORS_BY_BODY)
    ]
    source = write_source(tmp_path / "in", score_requests=requests * 2)
    actual = collect_by_key(validate_requests(spark, source, out), "request_id")
    assert {
        body: actual[request_id]["errors"] for request_id, _, body in requests
    } == EXPECTED_ERRORS_BY_BODY
    written = collect_by_key(
        read_output_table(spark, out, "checked_requests"), "request_id"
    )
    assert (written[0]["verdict"], written[0]["surface"]) == ("valid", 80.0)
    assert all(
        written[request_id]["body"] == body
        for request_id, _, body in requests
        if EXPECTED_ERRORS_BY_BODY[body]
    )


def test_prediction_log_deduplicates_requests(spark, small, tmp_path, out, reported):
    requests_path = tmp_path / "requests.parquet"
    source = with_table_overrides(small, score_requests=str(requests_path))
    first_batch = [
        (1, NOW, make_request_body()),
        (1, NOW, make_request_body()),
        (2, NOW, "{}"),
    ]
    for requests in (
        first_batch,
        first_batch,
        [*first_batch, (3, NOW, make_request_body())],
    ):
        write_rows(requests_path, "score_requests", requests)
        serve_predictions(spark, source, out)
    assert [
        (run["invalid"], run["logged"]) for run in reported("serve_predictions")
    ] == [
        (1, 1),
        (1, 0),
        (1, 1),
    ]
    log = collect_by_key(read_output_table(spark, out, "prediction_logs"), "id")
    assert set(log) == {1, 3}
    assert log[1]["predicted_price_usd"] == log[3]["predicted_price_usd"]
    assert log[1]["latency_ms"] > 0
    latest_df = recent_predictions(
        spark, {"prediction_logs": f"{out}/prediction_logs"}, limit=1
    )
    assert list(collect_by_key(latest_df, "id")) == [3]


def test_drift_report_skips_operation_type_without_traffic(spark, small, out, reported):
    sales_df = read_table(spark, small, "prediction_logs").where(
        "operation_type = 'Venta'"
    )
    report_df = drift_report(
        spark, with_table_overrides(small, prediction_logs=sales_df), out
    )
    assert reported("drift_report") == [{"written": ["Venta"], "skipped": ["Alquiler"]}]
    assert_same_rows(fetch_drift_report(spark, out, "venta"), report_df)
    with pytest.raises(FileNotFoundError):
        fetch_drift_report(spark, out, "alquiler")
    with pytest.raises(ValueError):
        fetch_drift_report(spark, out, "../venta")


def test_latency_histogram_accepts_custom_bounds(spark, tmp_path):
    durations = [0.2, 0.2, 0.7, 3.0, None]
    log = [
        (request_id, NOW, "GET", None, 200, seconds)
        for request_id, seconds in enumerate(durations)
    ]
    histogram_df = latency_histogram(
        spark, write_source(tmp_path, http_requests=log), bounds=[2, 0.2]
    )
    counts = {
        bound: row["bucket_count"]
        for bound, row in collect_by_key(histogram_df, "le").items()
    }
    assert counts == {"0.2": 2, "2": 3, "+Inf": 4}
