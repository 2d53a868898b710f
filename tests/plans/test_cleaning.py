from datetime import datetime

import pytest

from listinglab.operators.cleaning import CleaningRules
from listinglab.operators.target_encoding import DISTRICT_PRICE
from listinglab.plans.features.district_price import build_features, raw_to_features
from listinglab.plans.listings.cleaning import clean_listings
from listinglab.plans.listings.reposts import dedup_reposts, merge_raw_batch
from listinglab.sources.csv_files import write_csv
from listinglab.sources.readers import read_table
from tests.support import (
    NAN,
    assert_same_rows,
    collect_by_key,
    records,
    count_rows_per_write,
    read_output_table,
    write_source,
)

NO_PRICE_TRIM_RULES = CleaningRules(lower=0, upper=1)


def make_advertisement(listing_id, **overrides):
    location = {"l2": "Quelmara", "l4": "Centre", "lat": -10.0, "lon": -70.0}
    offer = {
        "surface_total": 100.0,
        "price": 1000.0,
        "currency": "USD",
        "operation_type": "Venta",
    }
    return {
        "id": listing_id,
        "title": listing_id,
        "created_on": "2020-01-05",
        **location,
        **offer,
        **overrides,
    }


@pytest.fixture
def flawed(spark, tmp_path):
    rows = [
        make_advertisement("plain"),
        make_advertisement("elsewhere", l2="Other"),
        make_advertisement("a repost", title="plain", created_on="2020-02-01"),
        make_advertisement("no price", price=NAN),
        make_advertisement("no district", l4=None),
        make_advertisement("no surface", surface_total=None),
        make_advertisement("no currency", currency=None),
        make_advertisement("euros", currency="EUR"),
        make_advertisement("no operation", operation_type=None),
        make_advertisement("tiny", surface_total=9.99, lat=50.0),
        make_advertisement(
            "covered", surface_total=NAN, surface_covered=10.0, lat=-12.0, lon=None
        ),
        make_advertisement("soles", price=7000.0, currency="PEN", lat=None),
        make_advertisement("unmapped", l4="Hills", lat=None),
    ]
    return write_source(tmp_path / "in", raw_listings=rows)


def test_cleaning_rules_drop_rows_at_expected_stages(spark, flawed, reported):
    listings = collect_by_key(
        clean_listings(spark, flawed, rules=NO_PRICE_TRIM_RULES), "id"
    )
    derived = {
        k: (r["surface"], r["price_usd"], r["lat"], r["lon"])
        for k, r in listings.items()
    }
    assert derived == {
        "plain": (100, 1000, -10, -70),
        "covered": (10, 1000, -12, -70),
        "soles": (100, 2000, -11, -70),
        "unmapped": (100, 1000, None, -70),
    }
    [metrics] = reported("clean_listings")
    stages = ("raw", "deduped", "complete", "currency", "in_range", "clean")
    assert [metrics[f"n_{stage}"] for stage in stages] == [12, 11, 8, 7, 5, 4]
    assert (metrics["n_geo_missing"], metrics["n_geo_unfilled"]) == (3, 1)


def test_price_bounds_are_inclusive(spark, tmp_path):
    rows = [make_advertisement(str(price), price=price / 3) for price in range(101)]
    listings_df = clean_listings(spark, write_source(tmp_path, raw_listings=rows))
    assert sorted(map(int, collect_by_key(listings_df, "id"))) == list(range(1, 100))


def test_rerun_from_csv_matches_parquet_run(spark, small, tmp_path, out):
    # Empty CSV fields are read as null, so the Parquet input must not contain empty strings either.
    raw_df = read_table(spark, small, "raw_listings").replace("", None)
    csv_path = str(tmp_path / "export")
    write_csv(raw_df, csv_path)
    source = write_source(tmp_path / "in", raw_listings=records(raw_df))
    features = records(raw_to_features(spark, source, out))
    assert_same_rows(raw_to_features(spark, {"raw_listings": csv_path}, out), features)
    assert read_output_table(spark, out, "listings").count() == len(features) > 0


def test_region_without_advertisements_produces_empty_tables(spark, flawed, reported):
    assert raw_to_features(spark, flawed, region="Nowhere").isEmpty()
    assert (
        reported("clean_listings")[0]["n_raw"]
        == reported("build_features")[0]["rows"]
        == 0
    )


def test_single_listing_district_falls_back_to_operation_type_mean(spark, tmp_path):
    rows = [
        (listing_id, datetime(2020, 1, 1), district, 10.0, "Casa", operation, price)
        for listing_id, district, operation, price in [
            ("a", "Centre", "Venta", 100.0),
            ("b", "Centre", "Venta", 200.0),
            ("alone", "Hills", "Venta", 900.0),
            ("rent", "Centre", "Alquiler", 10.0),
        ]
    ]
    features = collect_by_key(
        build_features(spark, write_source(tmp_path, listing_features=rows)), "id"
    )
    actual = {listing_id: row[DISTRICT_PRICE] for listing_id, row in features.items()}
    assert actual == pytest.approx(
        {"a": 420 / 11, "b": 410 / 11, "alone": 40, "rent": 1}
    )


def test_dedup_reposts_is_idempotent(spark, medium, out, reported):
    dedup_reposts(spark, medium, out)
    dedup_reposts(spark, {"raw_listings": f"{out}/originals"})
    first_run, second_run = reported("dedup_reposts")
    assert first_run["reposts_dropped"] > 0
    assert second_run == {"rows": first_run["rows"], "reposts_dropped": 0}


def test_merge_raw_batch_is_idempotent(spark, small, out, reported):
    merged_rows = records(merge_raw_batch(spark, small, out))
    assert_same_rows(merge_raw_batch(spark, small, out), merged_rows)
    first_run, second_run = reported("merge_raw_batch")
    assert (first_run["rows_added"] > 0, second_run["rows_added"]) == (True, 0)


def test_incremental_merge_writes_only_added_rows(spark, tmp_path, out):
    def make_batch_row(row_id, day, price):
        return {"row_id": row_id, "created_on": f"2026-05-0{day}", "price": price}

    source = write_source(
        tmp_path / "in", raw_listings=[make_advertisement(str(n)) for n in range(50)]
    )
    earlier_duplicate = make_batch_row(3, 1, 1.0)
    later_duplicate = make_batch_row(4, 9, 2.0)
    new_row = make_batch_row(5, 5, 3.0)
    first_batch = [make_batch_row(1, 5, 1.0), make_batch_row(2, 5, 2.0)]
    second_batch = [earlier_duplicate, later_duplicate, new_row]
    for batch in (first_batch, second_batch, second_batch):
        write_source(tmp_path / "in", new_listings=batch)
        merged_rows = records(merge_raw_batch(spark, source, out))
    assert sorted(row["row_id"] or 0 for row in merged_rows) == [0] * 50 + [2, 3, 5]
    assert count_rows_per_write(out, "raw_history") == [52, 2]
