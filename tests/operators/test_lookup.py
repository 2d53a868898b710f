import pytest
from pyspark.sql.functions import spark_partition_id

from listinglab.operators.lookup import Lookup, join_lookup
from listinglab.session import BROADCAST_THRESHOLD_BYTES, configured
from tests.support import assert_same_rows, make_df, get_query_plan

ENTRIES = {"hot": 1, "rare": 2, None: 3, "unused": 4}
SKEWED_KEYS = ["hot"] * 400 + ["missing"] * 200 + ["rare", None, "", "HOT"]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_matches_dict_lookup(spark, either_plan, how):
    rows = [{"row": row_id, "key": key} for row_id, key in enumerate(SKEWED_KEYS)]
    enriched_rows = [{**row, "value": ENTRIES.get(row["key"])} for row in rows]
    expected = {
        "left": enriched_rows,
        "inner": [row for row in enriched_rows if row["value"]],
        "left_semi": [row for row in rows if row["key"] in ENTRIES],
        "left_anti": [row for row in rows if row["key"] not in ENTRIES],
    }
    lookup_df = make_df(spark, "key string, value int", list(ENTRIES.items()))
    joined_df = join_lookup(
        make_df(spark, "row int, key string", rows), lookup_df, ["key"], how
    )
    assert_same_rows(joined_df, expected[how])


def test_string_length_counts_towards_broadcast_threshold(spark):
    short_df, long_df = (
        make_df(spark, "key string", [(text,)]) for text in ("a", "a" * 2000)
    )
    with configured(spark, {BROADCAST_THRESHOLD_BYTES.key: "1000"}):
        assert Lookup.of(short_df, ["key"]).is_small
        assert not Lookup.of(long_df, ["key"]).is_small


def test_small_lookup_avoids_shuffle(spark):
    joined_df = join_lookup(spark.range(100), spark.range(10), ["id"])
    assert "hashpartitioning" not in get_query_plan(joined_df)


def test_large_lookup_keeps_hot_key_spread_across_partitions(spark, large_data_plans):
    df = spark.range(0, 24_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_lookup(
        df, spark.range(24_000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    result = joined_df.select("key", spark_partition_id().alias("task")).toPandas()
    assert result[result.key == 0].task.value_counts().max() <= 1000
