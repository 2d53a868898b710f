from datetime import date, datetime, timedelta

import pytest

from listinglab.market import DISTRICT_PRICE
from listinglab.operators.constraints import ConstraintError
from listinglab.plans.store.catalog import upsert_feature_catalog
from listinglab.plans.store.history import point_in_time_join_ttl
from listinglab.plans.store.ingest import ingest_new_listings
from listinglab.plans.store.offline import (
    feature_constraint_report,
    overwrite_features,
    offline_table,
    replace_feature_table,
    upsert_feature_rows,
)
from listinglab.plans.store.online import (
    OnlineTable,
    materialize_online_store,
    online_lookup,
)
from listinglab.plans.store.publishing import (
    audit_written_stores,
    publish_feature_store,
)
from listinglab.sources.csv_files import write_csv
from listinglab.sources.readers import read_table, with_table_overrides
from listinglab.sources.schemas import (
    CATALOG_FILE_SCHEMA,
    LISTING_FEATURES_SCHEMA,
    to_ddl,
)
from tests.support import (
    NAN,
    assert_same_rows,
    make_df,
    collect_by_key,
    records,
    count_rows_per_write,
    stopped_at,
    read_output_table,
    write_source,
)

DAY = datetime(2020, 1, 10)


def make_listing(key, **overrides):
    values = (key, DAY, "Centre", 80.0, "Casa", "Venta", 1000.0)
    return {**dict(zip(LISTING_FEATURES_SCHEMA, values)), **overrides}


def update(update_id, key, **overrides):
    return {
        "update_id": update_id,
        "received_at": DAY,
        **make_listing(key, **overrides),
    }


def make_new_listing(row_id, key, price=1000.0, created_on="2026-05-01"):
    raw_fields = {"price": price, "currency": "USD", "surface_total": 80.0}
    return {
        "row_id": row_id,
        "received_at": DAY,
        **make_listing(key, created_on=created_on),
        **raw_fields,
    }


def test_rejected_load_leaves_table_unchanged(spark, out):
    def make_features_df(*rows):
        return make_df(spark, to_ddl(LISTING_FEATURES_SCHEMA), rows)

    table = offline_table(spark, out)
    overwrite_features(table, make_features_df(make_listing("old")))
    invalid_loads = [
        (make_features_df(make_listing("a"), make_listing("a")), {"unique:id": 2}),
        (make_features_df(make_listing(None), make_listing(None)), {"not_null:id": 2}),
        (make_features_df(make_listing("a", surface=NAN)), {"not_null:surface": 1}),
        (
            make_features_df(make_listing("a")).drop("district"),
            {"type:district": "absent"},
        ),
    ]
    for df, violations in invalid_loads:
        with pytest.raises(ConstraintError) as exc_info:
            overwrite_features(table, df)
        assert exc_info.value.violations == violations
    assert records(table.read()) == [make_listing("old")]


def test_strict_replace_raises_without_fallback_load(spark, small, out, reported):
    with pytest.raises(ConstraintError):
        replace_feature_table(spark, small, out, strict=True)
    assert reported("load_refused")[0]["unique:id"] > 0
    assert_same_rows(
        offline_table(spark, out).read(), read_table(spark, small, "listing_features")
    )


def test_constraint_report_classifies_every_input_row(spark, small, out):
    feature_constraint_report(spark, small, out)
    validated_df = read_output_table(spark, out, "checked_load")
    input_df = read_table(spark, small, "feature_updates")
    assert_same_rows(validated_df.select(input_df.columns), input_df)
    verdicts = {
        (row["verdict"], bool(row["broken_rules"])) for row in records(validated_df)
    }
    assert verdicts == {("offending", True), ("conforming", False)}


def test_upsert_is_idempotent(spark, small, out, reported):
    upsert_feature_rows(spark, small, out)
    snapshot = records(read_output_table(spark, out, "offline_features"))
    assert (
        upsert_feature_rows(spark, small, out).where("action <> 'unchanged'").isEmpty()
    )
    assert_same_rows(read_output_table(spark, out, "offline_features"), snapshot)
    assert reported("upsert_feature_rows")[0]["inserted"] > 0


def test_upsert_writes_only_changed_rows(spark, tmp_path, out, either_plan):
    history = [make_listing(str(n)) for n in range(100)]
    stale_update = update(3, "3", created_on=DAY - timedelta(1))
    batch = [update(1, "1", surface=1.0), update(2, "2"), stale_update]
    source = write_source(
        tmp_path / "in", listing_features=history, feature_updates=batch
    )
    for _ in range(2):
        upsert_feature_rows(spark, source, out)
    assert count_rows_per_write(out, "offline_features") == [100, 1]
    history[1]["surface"] = 1.0
    assert_same_rows(read_output_table(spark, out, "offline_features"), history)


def test_ingest_into_published_store_populates_district_price(spark, tmp_path, out):
    history = [
        make_listing("a", surface=100.0),
        make_listing("b", surface=50.0, district="Hill"),
    ]
    tables = {
        "listing_features": history,
        "entity_rows": [],
        "new_listings": [make_new_listing(1, "c")],
    }
    source = write_source(tmp_path / "in", **tables)
    publish_feature_store(spark, source, out)
    ingest_new_listings(spark, source, out)
    for store_df in (
        read_output_table(spark, out, "offline_features"),
        OnlineTable(spark, out).read(),
    ):
        prices = {
            key: row[DISTRICT_PRICE]
            for key, row in collect_by_key(store_df, "id").items()
        }
        assert prices == pytest.approx({"a": 15, "b": 15, "c": (10 + 10 * 15) / 11})


def test_audit_detects_all_online_offline_inconsistencies(
    spark, tmp_path, out, reported
):
    history = [
        make_listing(key) for key in ("stale", "ahead", "mismatch", "consistent")
    ]
    batch = [
        update(1, "missing"),
        update(2, "stale", created_on=DAY + timedelta(1)),
        update(3, "mismatch", property_type="casa", district="Hill"),
        update(4, "not due", created_on=datetime(2021, 1, 1)),
    ]
    tables = {"listing_features": history, "feature_updates": batch, "entity_rows": []}
    source = write_source(tmp_path / "in", **tables)
    publish_feature_store(spark, source, out)
    upsert_feature_rows(spark, source, out)
    online_only_rows = [
        make_listing("orphaned"),
        make_listing("ahead", created_on=DAY + timedelta(1)),
    ]
    OnlineTable(spark, out).push(
        make_df(spark, to_ddl(LISTING_FEATURES_SCHEMA), online_only_rows)
    )
    actual = collect_by_key(audit_written_stores(spark, {}, store_dir=out), "id")
    assert len(actual) == 6 and all(row["status"] == key for key, row in actual.items())
    differing_features = [
        actual[key]["differing_features"]
        for key in ("mismatch", "consistent", "missing")
    ]
    assert differing_features == ["district,property_type", "", None]
    [metrics] = reported("audit_written_stores")
    assert (
        metrics["stale"],
        metrics["district_differs"],
        metrics["surface_differs"],
    ) == (1, 1, 0)


def test_incremental_materialization_keeps_latest_row_per_key(
    spark, tmp_path, out, reported
):
    updates = [
        update(1, "a", created_on=datetime(2019, 5, 1), surface=1.0),
        update(2, "a", surface=2.0),
        update(3, "b", created_on=datetime(2019, 12, 31), surface=3.0),
        update(4, "c", surface=NAN),
    ]
    entity_rows = [{"id": key} for key in ("a", "b", "c", "unknown")]
    source = write_source(
        tmp_path / "in", feature_updates=updates, entity_rows=entity_rows
    )
    for year in (2020, 2019, 2019):
        materialize_online_store(
            spark, source, out, start=f"{year}-01-01", end=f"{year}-12-31"
        )
    assert [metrics["keys"] for metrics in reported("materialize_online_store")] == [
        2,
        3,
        3,
    ]
    actual = collect_by_key(
        online_lookup(spark, source, features=["surface"], store_dir=out), "id"
    )
    assert {key: (row["found"], row["surface"]) for key, row in actual.items()} == {
        "a": (True, 2.0),
        "b": (True, 3.0),
        "c": (True, None),
        "unknown": (False, None),
    }


def test_online_lookup_raises_for_label_column_or_missing_store(spark, small, out):
    with pytest.raises(ValueError, match="price_usd"):
        online_lookup(spark, small, features=["price_usd"])
    with pytest.raises(FileNotFoundError):
        online_lookup(spark, small, store_dir=out)


@pytest.mark.parametrize("ttl_days, last", [(30, "expired"), (0, "fresh")])
def test_ttl_boundary_is_inclusive(spark, tmp_path, ttl_days, last):
    microsecond = timedelta(microseconds=1)
    month = timedelta(days=30)
    events = [
        {"id": "a", "event_timestamp": DAY + offset}
        for offset in (-microsecond, month, month + microsecond)
    ]
    source = write_source(
        tmp_path, feature_updates=[update(1, "a")], entity_rows=events
    )
    actual = collect_by_key(
        point_in_time_join_ttl(spark, source, ttl_days=ttl_days), "event_timestamp"
    )
    assert [actual[timestamp]["status"] for timestamp in sorted(actual)] == [
        "missing",
        "fresh",
        last,
    ]


def test_ingest_reuses_initial_price_bounds_and_pushes_only_changes(
    spark, tmp_path, out, reported
):
    history = [make_listing(f"old-{n}", price_usd=900.0 + n) for n in range(201)]
    first_batch = [
        *(make_new_listing(n, f"dear-{n}", 1098.0) for n in range(300)),
        make_new_listing(300, "old-1"),
        make_new_listing(301, "old-2", created_on="2019-01-01"),
        make_new_listing(302, "old-100", created_on="2020-01-10"),
        make_new_listing(303, "undated", created_on="yesterday"),
    ]
    source = write_source(
        tmp_path / "in", listing_features=history, new_listings=first_batch
    )
    with stopped_at("online_features"):
        ingest_new_listings(spark, source, out)

    second_batch = [
        make_new_listing(400, "cheap", 902.0),
        make_new_listing(401, "too cheap", 901.0),
    ]
    write_source(tmp_path / "in", new_listings=second_batch)
    merged = collect_by_key(ingest_new_listings(spark, source, out), "id")
    inserted_ids = {"cheap", *(f"dear-{n}" for n in range(300))}
    assert set(merged) == inserted_ids | {row["id"] for row in history}
    assert set(collect_by_key(OnlineTable(spark, out).read(), "id")) == inserted_ids | {
        "old-1"
    }
    rejections = reported("rejected_listings")
    assert [(counts["bad_date"], counts["price_range"]) for counts in rejections] == [
        (1, 0),
        (0, 1),
    ]


def test_reingesting_same_batch_as_csv_is_idempotent(
    spark, small, tmp_path, out, reported
):
    csv_path = str(tmp_path / "batch")
    write_csv(read_table(spark, small, "new_listings"), csv_path)
    merged = records(ingest_new_listings(spark, small, out))
    rerun_df = ingest_new_listings(
        spark, with_table_overrides(small, new_listings=csv_path), out
    )
    assert_same_rows(rerun_df, merged)
    first_run, second_run = reported("ingest_new_listings")
    assert first_run["pushed"] == first_run["inserted"] + first_run["updated"] > 0
    assert second_run["pushed"] == 0


def test_catalog_csv_upsert_is_atomic(spark, tmp_path, out, reported):
    def upsert_csv_lines(*lines):
        csv_path = tmp_path / "catalog.csv"
        csv_path.write_text("\n".join([",".join(CATALOG_FILE_SCHEMA), *lines]))
        return collect_by_key(
            upsert_feature_catalog(spark, {}, out, csv_load=str(csv_path)), "name"
        )

    surface = 'surface,"Total, else ""covered""\nsurface",double,"a,b",first,view,team,2026-07-27'
    district = "district,Where it is,string,l4,rename,view,team,2026-07-27"
    initial_catalog = upsert_csv_lines(f"{surface},2", f"{district},1")
    assert initial_catalog["surface"]["description"] == 'Total, else "covered"\nsurface'
    assert initial_catalog["surface"]["created_at"] == date(2026, 7, 27)
    assert (
        upsert_csv_lines(f"{surface},9", f"{district},1", f"{district},1")
        == initial_catalog
    )
    assert records(read_output_table(spark, out, "refused_loads"))[0]["reasons"] == [
        "repeated_name"
    ]
    assert [run["repeated_name"] for run in reported("refused_loads")] == [0, 1]
    downgraded = upsert_csv_lines(f"{surface},1")
    assert downgraded == {
        **initial_catalog,
        "surface": {**initial_catalog["surface"], "version": 1},
    }
    assert upsert_csv_lines(f"{surface},1") == downgraded
