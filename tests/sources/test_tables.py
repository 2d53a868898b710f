from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from listinglab.operators.versions import latest_per_key
from listinglab.sources import files, tables
from listinglab.sources.readers import compute_input_fingerprint, read_table
from listinglab.sources.tables import WRITE_NUMBER, KeyedTable, Table
from listinglab.sources.workspace import new_folder, get_shared_folder
from tests.support import assert_same_rows, make_df, records, write_source


def ids(df):
    return sorted(row["id"] for row in records(df))


def test_appends_extend_latest_overwrite(spark, out):
    table = Table(spark, out)
    table.append(spark.range(100, 102))
    assert table.replace(spark.range(3), total=F.sum("id")) == {"rows": 3, "total": 3}
    table.append(spark.range(7, 8))
    assert ids(Table(spark, out).read()) == [0, 1, 2, 7]


def test_reads_have_snapshot_isolation(spark, out):
    table = Table(spark, out)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10, 11])


def test_failed_write_leaves_table_unchanged(spark, out):
    table = Table(spark, out)
    table.replace(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('broken row'), id) AS id"
    )
    with pytest.raises(Exception, match="broken row"):
        table.replace(failing_df, "load")
    assert ids(Table(spark, out).read()) == [0, 1]
    assert not table.has("load")
    table.replace(spark.range(5, 6), "load")
    assert ids(table.read()) == [5]


def test_tagged_writes_are_idempotent(spark, out):
    table = Table(spark, out)
    row_counts = [
        table.append(spark.range(1), tag)["rows"] for tag in ("b-1", "b-1", "1", "b-11")
    ]
    assert row_counts == [1, 0, 1, 1]
    with pytest.raises(ValueError, match="a tag may hold"):
        table.append(spark.range(1), "../elsewhere")


def test_read_excludes_metadata_columns(spark, out):
    table = Table(spark, out)
    table.replace(spark.range(1).withColumn("_action", lit("inserted")))
    assert (table.read().columns, table.read_with_notes().columns) == (
        ["id"],
        ["id", "_action"],
    )


def test_missing_table_is_empty_with_schema_and_raises_without(spark, out):
    assert Table(spark, out, "id bigint").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, out).read()


def test_upserts_are_compacted_and_keep_their_tags(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UNMERGED_WRITES", 2)
    schema = "id int, value int"
    table = KeyedTable(
        spark, out, lambda df: latest_per_key(df, ["id"], [WRITE_NUMBER])
    )
    for batch_id in (1, 2, 3, 4, 1):
        table.upsert(
            make_df(spark, schema, [(0, batch_id), (batch_id, batch_id)]),
            f"batch-{batch_id}",
        )
    assert_same_rows(
        table.read(), make_df(spark, schema, [(0, 4), (1, 1), (2, 2), (3, 3), (4, 4)])
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    with pytest.raises(TypeError, match="upserts"):
        Table(spark, out).read()


def test_small_updates_do_not_rewrite_large_table(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UNMERGED_WRITES", 3)
    table = Table(spark, out)
    table.replace(
        spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS value")
    )
    for batch_id in range(7):
        changes = [(0, str(batch_id)), (-1 - batch_id, "new")]
        table.amend(make_df(spark, "id bigint, value string", changes), "id")
    df = Table(spark, out).read()
    assert (df.count(), df.where("id = 0").first().value) == (20_007, "6")
    active_dirs = {Path(file).parent.name for file in df.inputFiles()}
    assert "00000001-full" in active_dirs and len(active_dirs) <= 3
    assert files.get_size_bytes(spark, out) < 1.1 * files.get_size_bytes(
        spark, f"{out}/00000001-full"
    )
    superseded_dirs = {Path(folder).name for folder in table.superseded()}
    assert superseded_dirs and not superseded_dirs & active_dirs


def test_manifest_avoids_existence_check_per_part(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "WRITES_PER_MANIFEST", 4)
    table = Table(spark, out)
    exists_calls = []
    original_exists = files.exists
    for batch_id in range(9):
        table.append(spark.range(batch_id, batch_id + 1))
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert (ids(table.read()), len(exists_calls)) == (list(range(9)), 2)
    monkeypatch.setattr(files, "read_note", lambda *_: "00000007-part\n0000")
    assert ids(table.read()) == list(range(9))


def test_read_table_accepts_output_table_as_input(spark, small, out):
    listings_df = read_table(spark, small, "listing_features")
    Table(spark, out).replace(listings_df.withColumn("extra", lit(1)))
    assert_same_rows(
        read_table(spark, {"listing_features": out}, "listing_features"), listings_df
    )
    with pytest.raises(ValueError, match="was not given"):
        read_table(spark, {"listing_features": out}, "raw_listings")


def test_read_table_accepts_dataframe_as_input(spark, small):
    listings_df = read_table(spark, small, "listing_features")
    history_df = read_table(spark, {"feature_updates": listings_df}, "feature_updates")
    assert history_df.dtypes == read_table(spark, small, "feature_updates").dtypes
    with pytest.raises(ValueError, match="surface"):
        read_table(
            spark, {"feature_updates": listings_df.drop("surface")}, "feature_updates"
        )


def test_input_fingerprint_depends_on_rows_and_options(spark, tmp_path):
    source = write_source(tmp_path, entity_rows=[])
    baseline, same_options, other_options = (
        compute_input_fingerprint(spark, source, ["entity_rows"], x) for x in (1, 1, 2)
    )
    write_source(tmp_path, entity_rows=[{"id": "a"}])
    assert baseline == same_options
    assert (
        len(
            {
                baseline,
                other_options,
                compute_input_fingerprint(spark, source, ["entity_rows"], 1),
            }
        )
        == 3
    )


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert new_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
