from collections import Counter

import corpus_pipeline
from listinglab.llm.bpe import ByteBpe
from listinglab.llm.queries import read_documents
from listinglab.llm.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import records

# A fake credential.
SECRET = "3f9a0c71be52d8846a1f07c3e9b5d2406e8c1a7b"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(100, seed) for seed in range(60)]
    text_with_secret = f'{generate_text(97, "leak")} token = "{SECRET}"'
    texts = [
        *clean_texts,
        text_with_secret,
        clean_texts[0],
        f"{clean_texts[1]} again",
        "buy now " * 90,
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, source=(["b", "a"] * len(texts)))
    with_conflicting_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")

    docs, stage_outputs = read_documents(spark, tmp_path), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_documents(spark, tmp_path).dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs[name] = records(docs)

    assert sorted(row["doc_id"] for row in stage_outputs["quality_rules"]) == list(
        range(63)
    )
    assert sorted(row["doc_id"] for row in stage_outputs["jaccard_join"]) == list(
        range(61)
    )
    masked_texts = {*clean_texts, text_with_secret.replace(SECRET, "<SECRET>")}
    assert {row["text"] for row in stage_outputs["secret_scan"]} == masked_texts
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_outputs["source_mix"]
    )
    word_counts = Counter(
        row["source"]
        for row in stage_outputs["source_mix"]
        for _ in split_words(row["text"])
    )
    assert (
        abs(word_counts["a"] - 6_100 / 3) < 5
        and abs(word_counts["b"] - 2 * 6_100 / 3) < 5
    )
    decoded = Counter(row["text"] for row in records(ByteBpe.load().decode(docs)))
    assert decoded == Counter(row["text"] for row in stage_outputs["source_mix"])


def test_all_low_quality_corpus_returns_no_rows(spark, tmp_path, reported):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
    assert [reported(name) for name, _ in corpus_pipeline.STAGES] == [[{"rows": 0}]] * 5
