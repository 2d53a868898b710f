import random
from itertools import groupby

from pyspark.sql.functions import col, desc

from listinglab.functions.sorting import nulls_last
from listinglab.operators.ordering import (
    top_n_per_group,
    with_row_number,
    with_exclusive_prefix_sums,
)
from listinglab.operators.slices import SLICE_COLUMN, SkewSlices
from listinglab.session import configured
from tests.support import assert_same_rows, make_df, get_query_plan, records


def test_exclusive_prefix_sums_per_group(spark, either_plan):
    rng = random.Random(1)
    groups = (
        ["hot"] * 900 + [None] * 300 + [f"g{rng.randrange(60)}" for _ in range(300)]
    )
    rows = [
        {"group": group, "time": time, "amount": rng.choice([None, 1, 5, -2])}
        for group, time in zip(groups, rng.sample(range(10_000), len(groups)))
    ]
    expected = []
    sorted_rows = sorted(rows, key=lambda row: (str(row["group"]), row["time"]))
    for _, group_rows in groupby(sorted_rows, lambda row: row["group"]):
        running_total = 0
        for row in group_rows:
            expected.append({**row, "before": running_total})
            running_total += row["amount"] or 0
    df = make_df(spark, "group string, time int, amount int", rows)
    result_df = with_exclusive_prefix_sums(
        df, ["group"], ["time"], {"before": col("amount")}
    )
    assert_same_rows(result_df, expected)


def test_global_row_numbers_follow_code_point_order(spark, either_plan):
    names = [
        f"{prefix}{n}"
        for prefix in ("a", "Z", "é", "～", "😀", " ")
        for n in range(150)
    ]
    df = make_df(spark, "name string", [(name,) for name in [None, *names]])
    numbered_rows = records(
        with_row_number(df, [], nulls_last("name"), "position", start=0)
    )
    assert {row["position"]: row["name"] for row in numbered_rows} == dict(
        enumerate([*sorted(names), None])
    )


def test_row_number_handles_empty_input(spark, either_plan):
    assert with_row_number(
        make_df(spark, "key int, x int", []), ["key"], ["x"], "position"
    ).isEmpty()


def test_splits_only_skewed_groups_into_balanced_slices(spark):
    row_count = 300_000
    df = spark.range(row_count).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "hash(id) AS x"
    )
    sliced_df = SkewSlices.find(df, row_count, ["key"], ["x"]).assign(df)
    slice_counts = records(
        sliced_df.dropna(subset=SLICE_COLUMN).groupBy("key", SLICE_COLUMN).count()
    )
    assert {row["key"] for row in slice_counts} == {-1}
    assert max(row["count"] for row in slice_counts) < 3 * (row_count / 3) / len(
        slice_counts
    )
    assert len(slice_counts) > 1


def test_query_plan_stays_small_with_many_shuffle_partitions(spark):
    df = spark.range(120_000).selectExpr("id % 2 AS key", "-id AS x")
    with configured(spark, {"spark.sql.shuffle.partitions": "2000"}):
        numbered_df = with_row_number(df, ["key"], ["x"], "position")
        assert len(get_query_plan(numbered_df)) < 30_000
        assert numbered_df.where("position <> 60000 + (x + key) / 2").count() == 0


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    top_df = top_n_per_group(df, ["key"], [desc("id")], 2)
    assert "Partial" in get_query_plan(top_df)
    assert sorted((row["id"], row["position"]) for row in records(top_df)) == [
        (96, 2),
        (97, 2),
        (98, 1),
        (99, 1),
    ]
