import math
from datetime import datetime
from pathlib import Path

import pytest

from listinglab.plans.features.splits import (
    kfold_assignment,
    split_stratified_by_price,
    split_train_test,
)
from tests.support import NAN, assert_same_rows, write_source

GROUP_SIZES = {"Venta": 9003, "Alquiler": 104, "pair": 2, "single": 1}


@pytest.fixture(scope="module")
def listings():
    return [
        (
            f"{operation}-{n}",
            datetime(2020, 1, 1),
            f"d{3 * n // size}",
            50.0,
            "Casa",
            operation,
            n // 7 * 1.0,
        )
        for operation, size in GROUP_SIZES.items()
        for n in range(size)
    ]


@pytest.fixture
def source(spark, tmp_path, listings):
    return write_source(tmp_path / "in", listing_features=listings)


def test_holdout_fraction_is_exact_and_balanced_across_districts(
    spark, source, out, listings
):
    splits = split_train_test(spark, source, out).toPandas()
    assert len(splits) == splits.id.nunique() == len(listings)
    test_counts = splits[splits.split == "test"].operation_type.value_counts().to_dict()
    assert test_counts == {
        operation: math.ceil(size / 5) for operation, size in GROUP_SIZES.items()
    }
    districts = splits.id.map({row[0]: row[2] for row in listings})
    assert (splits.split == "test").groupby(districts).mean().between(0.17, 0.23).all()
    assert {path.name for path in Path(out).glob("*/*/split=*")} == {
        "split=train",
        "split=test",
    }


@pytest.mark.parametrize(
    "share, held_out", [(0, 0), (0.7, 6303 + 73 + 2 + 1), (1, 9110)]
)
def test_split_accepts_custom_holdout_fraction(spark, source, share, held_out):
    splits_df = split_train_test(spark, source, test_share=share)
    assert splits_df.where("split = 'test'").count() == held_out


def test_fold_sizes_differ_by_at_most_one_row(spark, source, either_plan):
    sizes = (
        kfold_assignment(spark, source)
        .toPandas()
        .groupby(["operation_type", "fold"])
        .size()
    )
    expected = {
        (operation, k): n // 5 + (k < n % 5)
        for operation, n in GROUP_SIZES.items()
        for k in range(5)
    }
    assert sizes.to_dict() == {fold: size for fold, size in expected.items() if size}


def test_fold_assignment_depends_only_on_seed_and_rows_in_group(
    spark, source, tmp_path, listings
):
    rentals = [row for row in reversed(listings) if row[5] == "Alquiler"]
    rentals_source = write_source(tmp_path / "rents", listing_features=rentals)
    baseline_df = kfold_assignment(spark, source).where("operation_type = 'Alquiler'")
    assert_same_rows(kfold_assignment(spark, rentals_source), baseline_df)
    assert (
        kfold_assignment(spark, rentals_source, seed=1).exceptAll(baseline_df).count()
        > 50
    )


def test_stratified_split_applies_holdout_fraction_per_price_bin(
    spark, tmp_path, listings
):
    nan_price_row = ("unpriced", *listings[0][1:6], NAN)
    source = write_source(tmp_path, listing_features=[*listings, nan_price_row])
    splits = split_stratified_by_price(spark, source).toPandas()
    splits["price"] = splits.id.map({row[0]: row[6] for row in listings})
    assert len(splits) == len(listings)
    for _, rows in splits.groupby("operation_type"):
        deciles = [
            sorted(rows.price)[math.ceil(k * len(rows) / 10) - 1] for k in range(1, 10)
        ]
        assert (rows.price_bin == sum(decile < rows.price for decile in deciles)).all()
        for _, bin_rows in rows.groupby("price_bin"):
            assert (bin_rows.split == "test").sum() == math.ceil(len(bin_rows) / 5)
