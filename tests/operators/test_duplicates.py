from listinglab.functions.sorting import nulls_last
from listinglab.operators.duplicates import (
    count_duplicates,
    deduplicate_keep_first,
    deduplicate_within_batches,
)
from tests.support import make_df, collect_by_key, records

SCHEMA = "id int, day string, a string, b string, x double"
CONTENT_COLUMNS = ["a", "b", "x"]
LONG_TEXT = "w" * 30_000
ROWS = [
    (1, None, "same", None, None),
    (2, "2020-02-01", "same", None, None),
    (3, "2020-02-01", "same", None, None),
    (4, "2020-01-01", None, "same", None),
    (5, "2020-01-01", "same", "", None),
    (6, "2020-01-01", "ab", "c", 0.0),
    (7, "2019-01-01", "ab", "c", -0.0),
    (8, "2020-01-01", "a", "bc", 0.0),
    (9, "2020-01-01", LONG_TEXT + "1", None, 1.0),
    (10, "2020-01-01", LONG_TEXT + "2", None, 1.0),
]


def test_deduplication_keeps_first_row_in_sort_order(spark):
    deduped_df = deduplicate_keep_first(
        make_df(spark, SCHEMA, ROWS), CONTENT_COLUMNS, [*nulls_last("day"), "id"]
    )
    copies_by_id = {
        key: row["copies"] for key, row in collect_by_key(deduped_df, "id").items()
    }
    assert copies_by_id == {2: 3, 4: 1, 5: 1, 7: 2, 8: 1, 9: 1, 10: 1}
    assert deduped_df.columns == ["id", "day", *CONTENT_COLUMNS, "copies"]


def test_fingerprints_group_only_duplicate_rows(spark):
    groups = records(
        count_duplicates(make_df(spark, SCHEMA, ROWS), CONTENT_COLUMNS, [])
    )
    assert sorted(group["copies"] for group in groups) == [1, 1, 1, 1, 1, 2, 3]


def test_batch_deduplication_preserves_keys_and_removes_most_duplicates(spark):
    df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    remaining_keys = [
        row["key"] for row in records(deduplicate_within_batches(df, "key"))
    ]
    assert len(set(remaining_keys)) == 40_001
    assert remaining_keys.count(None) <= 6
