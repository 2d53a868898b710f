import random

from pyspark.sql.functions import spark_partition_id

from listinglab.operators.as_of import as_of_join
from listinglab.session import configured
from tests.support import assert_same_rows, make_df


def test_matches_latest_version_at_or_before_event_time(spark, either_plan):
    rng = random.Random(3)

    def sample_key_and_time():
        key = rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"])
        return key, rng.choice([None, *range(60)])

    versions = [
        (*sample_key_and_time(), tie, rng.choice([None, tie])) for tie in range(400)
    ]
    versions += [("hot", 30, 1000, 7)] * 300
    events = (
        [sample_key_and_time() for _ in range(600)]
        + [("hot", 30)] * 300
        + [("unknown", 5)]
    )

    def build_expected_row(key, time):
        key_versions = [
            v for v in versions if None not in (key, time, v[1]) and v[0] == key
        ]
        candidates = [version for version in key_versions if version[1] <= time]
        latest = max(candidates, key=lambda version: version[1:3], default=None)
        match = latest and {"since": latest[1], "value": latest[3]}
        return {"key": key, "time": time, "match": match}

    joined_df = as_of_join(
        make_df(spark, "key string, time int", events),
        make_df(spark, "key string, since int, tie int, value int", versions),
        ["key"],
        "time",
        "since",
        tie_break="tie",
    )
    assert_same_rows(joined_df, [build_expected_row(*event) for event in events])


def test_identical_events_match_same_version_across_partitions(spark, large_data_plans):
    events_df = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "id DIV 40000 AS key", "9 AS time"
    )
    history_df = make_df(
        spark, "key bigint, since int, value string", [(0, 1, "old"), (0, 10, "new")]
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = as_of_join(events_df, history_df, ["key"], "time", "since")
        result = joined_df.select(
            "match.value", spark_partition_id().alias("task")
        ).toPandas()
    assert result.value.value_counts().to_dict() == {"old": 40_000}
    assert result.task.value_counts().max() <= 20_000
