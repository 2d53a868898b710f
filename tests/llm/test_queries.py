"""Check the production queries on full tables against reference SQL or by holdout accuracy."""

import zlib

import duckdb
import pytest

from listinglab.llm import queries, sql
from tests.support import assert_same_rows, get_query_plan, records


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "jaccard_groups", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, small, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
        expected = (
            connection.sql(getattr(sql, name.upper())).to_arrow_table().to_pylist()
        )
    result_df = getattr(queries, name)(spark, small)
    assert not any(
        join in get_query_plan(result_df) for join in ("Cartesian", "NestedLoop")
    )
    assert_same_rows(result_df, expected)


def test_language_prediction_holdout_accuracy(spark, medium):
    predictions_df = queries.predicted_languages(spark, medium)
    rows = records(predictions_df.join(queries.read_documents(spark, medium), "doc_id"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(is_correct) > 0.98 * len(is_correct)
