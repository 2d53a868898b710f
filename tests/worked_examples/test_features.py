import json
from pathlib import Path

import pytest

from listinglab.plans.features import categories, district_price, splits
from listinglab.plans.profiling import prices
from listinglab.plans.store.history import store_consistency
from listinglab.plans.training.validation import naive_baseline
from tests.worked_examples.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    generate_ids_in_bucket,
    make_listing,
    make_prediction_log_row,
)

# Three January training rows in fold 1, and two February test rows in fold 0.
(A, B, C), (D, E) = generate_ids_in_bucket(51, 3), generate_ids_in_bucket(10, 2)
TRAIN = [make_listing(A, "a", 10), make_listing(B, "a", 20), make_listing(C, "Z", 60)]


def held_out(factor=1):
    return [
        make_listing(D, "a", 30 * factor, on=FEBRUARY),
        make_listing(E, "é", 80 * factor, on=FEBRUARY),
    ]


# The training mean is 30, so a smoothing weight of 10 adds 300 to the numerator.
EXPECTED_ENCODINGS = {A: 320 / 11, B: 310 / 11, C: 30.0, D: 330 / 12, E: 30.0}


@pytest.fixture
def source(given):
    return given(listing_features=TRAIN + held_out())


@pytest.mark.parametrize("factor", [1, 1000])
def test_kfold_encoding_does_not_leak_holdout_prices(spark, given, expect, factor):
    source = given(listing_features=TRAIN + held_out(factor))
    actual_df = district_price.kfold_target_encoding(spark, source).where("fold = 0")
    expected = (
        (key, "valid" if key in (D, E) else "train", x)
        for key, x in EXPECTED_ENCODINGS.items()
    )
    expect(actual_df.drop("fold", "operation_type", "district"), *expected)


@pytest.mark.parametrize("factor", [1, 1000])
def test_out_of_time_encoding_does_not_leak_future_prices(spark, given, expect, factor):
    source = given(
        listing_features=[
            *TRAIN,
            *held_out(factor),
            make_listing("late", "a", 9, on=MARCH),
        ]
    )
    actual_df = district_price.out_of_time_encoding(spark, source).drop(
        "operation_type", "district"
    )
    expect(
        actual_df,
        *(
            (k, "test" if k in (D, E) else "train", x, k == E)
            for k, x in EXPECTED_ENCODINGS.items()
        )
    )


def test_district_price_lookup(spark, given, expect):
    logs = [
        make_prediction_log_row(1, "a"),
        make_prediction_log_row(2, "A"),
        make_prediction_log_row(3, "a", operation="Alquiler"),
    ]
    source = given(listing_features=TRAIN, prediction_logs=logs)
    actual_df = district_price.district_price_lookup(spark, source)
    expected = (1, 27.5, "district"), (2, 30.0, "fallback"), (3, None, "none")
    expect(actual_df.drop("operation_type", "district"), *expected)


def test_smoothing_comparison(spark, given, expect):
    expect(
        district_price.smoothing_comparison(
            spark, given(listing_features=TRAIN), strengths=[0, 1]
        ),
        ("Venta", 1, 0, 3, 2, (100 + 50) / 2),
        ("Venta", 1, 1, 3, 3, (150 + 0 + 50) / 3),
    )


def test_category_dictionary(spark, source, expect, out):
    actual_df = categories.category_dictionary(spark, source, out).drop(
        "operation_type"
    )
    expect(
        actual_df,
        ("district", "Z", 0),
        ("district", "a", 1),
        ("property_type", "Casa", 0),
    )
    [file] = Path(out).glob("**/venta_categories/*/*.json")
    assert json.loads(file.read_text())["district"] == ["Z", "a"]


def test_one_hot_features(spark, source, expect):
    district_indices = {A: 1, B: 1, C: 0, D: 1, E: 2}
    actual_df = categories.one_hot_features(spark, source)
    expect(
        actual_df, *((key, 5, index, 3, 4) for key, index in district_indices.items())
    )


def test_unseen_categories(spark, source, expect):
    expected = (
        (split_type, "Venta", "district", "é", 1)
        for split_type in ("random", "out_of_time")
    )
    expect(categories.unseen_categories(spark, source), *expected)


def test_split_three_way(spark, given, expect):
    boundary_buckets = {19: "test", 20: "validation", 39: "validation", 40: "train"}
    expected = [
        (generate_ids_in_bucket(bucket, 1)[0], "Venta", split)
        for bucket, split in boundary_buckets.items()
    ]
    source = given(listing_features=[make_listing(row[0], price=0) for row in expected])
    expect(splits.split_three_way(spark, source), *expected)


def test_district_split_check(spark, source, expect):
    expect(
        splits.district_split_check(spark, source, folds=3),
        ("Venta", 3, 2, 2, False, False),
    )


def test_price_statistics(spark, source, expect):
    expected_stats = (
        5,
        40.0,
        850**0.5,
        10.0,
        10.4,
        20.0,
        30.0,
        60.0,
        76.0,
        79.2,
        79.92,
        80.0,
    )
    actual_df = prices.price_statistics(spark, source)
    expect(
        actual_df,
        *(
            ("Venta", measure, *expected_stats)
            for measure in ("price_usd", "price_per_m2")
        )
    )


def test_median_price_per_m2(spark, given, expect):
    rows = [
        make_listing(n, "large" if n <= 20 else "small", 2 * n, surface=2)
        for n in range(1, 40)
    ]
    expect(
        prices.median_price_per_m2(spark, given(listing_features=rows)),
        ("Venta", "district", "large", 20, 10.5, 1),
        ("Venta", "property_type", "Casa", 39, 20.0, 1),
    )


def test_monthly_listing_counts(spark, given, expect):
    source = given(
        listing_features=[
            *TRAIN,
            make_listing("x", price=0, operation="venta", on=MARCH),
        ]
    )
    expected = (JANUARY.date(), 3, 0, 0), (MARCH.date(), 0, 0, 1)
    expect(prices.monthly_listing_counts(spark, source), *expected)


def test_target_bin_chi2(spark, source, expect):
    expected = ("Venta", "district", 5, 10.0, 8), ("Venta", "property_type", 5, 0.0, 0)
    expect(prices.target_bin_chi2(spark, source), *expected)


def test_target_leakage_audit(spark, given, expect):
    expect(
        prices.target_leakage_audit(spark, given(listing_features=TRAIN)),
        (A, "Venta", "a", 2, 10.0, 15.0, 20.0, 25.0),
        (B, "Venta", "a", 2, 20.0, 15.0, 10.0, 50.0),
        (C, "Venta", "Z", 1, 60.0, 60.0, None, None),
    )


def test_smallest_district_listings(spark, given, expect):
    source = given(
        listing_features=[*TRAIN, *(make_listing(name, name) for name in "ébc")]
    )
    actual_df = prices.smallest_district_listings(spark, source).drop("operation_type")
    expect(
        actual_df, (C, "Z", 1, 1, 60.0), ("b", "b", 2, 1, 1.0), ("c", "c", 3, 1, 1.0)
    )


def test_naive_baseline(spark, source, expect):
    expect(
        naive_baseline(spark, source),
        ("Venta", 3, 2, 30.0, -1.0, 1250**0.5, 25.0, 31.25),
    )


def test_store_consistency(spark, given, expect):
    versions = [
        TRAIN[0],
        make_listing(A, "moved", on=MARCH),
        make_listing(B, "a", on=FEBRUARY),
    ]
    updates = [(update_id, *row, MARCH) for update_id, row in enumerate(versions)]
    actual_df = store_consistency(
        spark, given(listing_features=TRAIN[:2], feature_updates=updates)
    )
    expect(
        actual_df.where("feature IN ('district', 'surface')"),
        ("offline", "district", 1, 1, 0, False),
        ("offline", "surface", 1, 1, 0, False),
        ("online", "district", 2, 0, 1, False),
        ("online", "surface", 2, 0, 0, True),
    )
