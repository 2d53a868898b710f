"""Tests for input fingerprinting."""

from listinglab.sources.readers import compute_input_fingerprint
from tests.support import get_query_plan, write_source


def test_fingerprint_distinguishes_columns_without_json_serialization(
    spark, tmp_path, monkeypatch
):
    df_class, plans = type(spark.range(0)), []

    def spy_on_first(df):
        plans.append(get_query_plan(df))
        return df.head()

    monkeypatch.setattr(df_class, "first", spy_on_first)
    rows = [{"title": "a"}, {"description": "a"}, {"title": "a", "description": ""}, {}]
    sources = [
        write_source(tmp_path / str(n), raw_listings=[row])
        for n, row in enumerate(rows)
    ]
    assert len(
        {
            compute_input_fingerprint(spark, source, ["raw_listings"])
            for source in sources
        }
    ) == len(rows)
    assert len(plans) == len(rows)
    assert all("xxhash64" in plan and "json" not in plan.lower() for plan in plans)
