"""Tests for CSV exports and JSON category lists."""

import json
from datetime import date
from pathlib import Path

import pytest

from listinglab.plans.listings.csv_export import ingest_listings_csv
from listinglab.session import configured
from listinglab.sources import category_lists
from listinglab.sources.category_lists import CategoryLists
from listinglab.sources.csv_files import write_csv
from listinglab.sources.readers import read_table
from listinglab.sources.schemas import RAW_LISTINGS_SCHEMA, to_ddl
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    collect_by_key,
    records,
    read_output_table,
)

# Synthetic edge-case strings for the CSV round trip.
TEXTS = [
    'a, "b" and c',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "windows\r\nbreak",
    "bare\rreturn",
    "\n",
    "  padded\t",
    " ",
    "# no comment",
    "null",
    "ñ 😀",
    "nul\x00byte",
    "﻿marked",
    "long, " * 6000,
]
HEADER = ",".join(RAW_LISTINGS_SCHEMA)


def make_csv_line(**values):
    return ",".join(values.get(name, "") for name in RAW_LISTINGS_SCHEMA)


def ingest_rows(spark, tmp_path, rows):
    csv_path = str(tmp_path / "export")
    write_csv(make_df(spark, to_ddl(RAW_LISTINGS_SCHEMA), rows), csv_path)
    return collect_by_key(ingest_listings_csv(spark, {"raw_listings": csv_path}), "id")


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = [{"id": text, "description": text, "operation_type": text} for text in TEXTS]
    actual = ingest_rows(spark, tmp_path, rows)
    assert {
        key: (row["description"], row["operation_type"]) for key, row in actual.items()
    } == {text: (text, text) for text in TEXTS}


def test_parses_numbers_and_dates(spark, tmp_path):
    rows = [
        {
            "id": "a",
            "price": 0.1 + 0.2,
            "lat": 1e-300,
            "end_date": "9999-12-31",
            "title": "",
        },
        {
            "id": "b",
            "price": NAN,
            "lat": -INF,
            "created_on": "2020-02-30",
            "end_date": "",
        },
        {"id": "c", "start_date": "2020-1-5"},
    ]
    actual = ingest_rows(spark, tmp_path, rows)
    columns = ("price", "lat", "end_date", "title", "bad_date")
    assert [actual["a"][name] for name in columns] == [
        0.1 + 0.2,
        1e-300,
        date.max,
        None,
        False,
    ]
    assert [actual["b"][name] for name in columns] == [None, None, None, None, True]
    assert (actual["c"]["start_date"], actual["c"]["bad_date"]) == (None, True)


def test_quarantines_malformed_records(spark, tmp_path, out, reported):
    # Synthetic malformed records.
    malformed_lines = [
        make_csv_line(id="worded", price="cheap"),
        "short,record",
        make_csv_line(id="long") + ",extra",
    ]
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "\n".join([HEADER, make_csv_line(id="fine", price="5"), *malformed_lines])
    )
    assert list(
        collect_by_key(
            ingest_listings_csv(spark, {"raw_listings": csv_path}, out), "id"
        )
    ) == ["fine"]
    quarantined_rows = records(read_output_table(spark, out, "misfits"))
    assert sorted(row["raw_record"].strip() for row in quarantined_rows) == sorted(
        malformed_lines
    )
    assert reported("ingest_listings_csv") == [
        {"rows": 1, "bad_dates": 0, "misfits": 3}
    ]


def test_rejects_header_with_reordered_columns(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        HEADER.replace("lat,lon", "lon,lat") + "\n" + make_csv_line(id="a")
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_table(spark, {"raw_listings": csv_path}, "raw_listings").collect()


@pytest.mark.parametrize("per_line, lines", [(50_000, 1), (2, 3)])
def test_category_lists_round_trip_through_single_json_file(
    spark, out, monkeypatch, per_line, lines
):
    monkeypatch.setattr(category_lists, "VALUES_PER_LINE", per_line)
    districts = ["", 'A "b"', "a\n", "é", "😀"]
    entries = [("Venta", "district", name, code) for code, name in enumerate(districts)]
    entries.append(("Venta", "property_type", "Casa", 0))
    schema = "operation_type string, column_name string, value string, code int"
    categories = CategoryLists(spark, out, "Venta")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        categories.write(
            make_df(spark, schema, [*entries, ("Alquiler", "district", "other", 0)])
        )

    [json_path] = Path(out).glob("venta_categories/*/*.json")
    chunks = list(map(json.loads, json_path.read_text().splitlines()))
    assert len(chunks) == lines
    assert [name for chunk in chunks for name in chunk["district"]] == districts
    assert_same_rows(
        categories.read().drop("export_id"), make_df(spark, schema, entries)
    )
