import random
from collections import Counter
from fractions import Fraction

import pytest

from listinglab.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    apportion_sainte_lague,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_by_key, records

SMALL_SHARD_MIX = MixConfig((1, 2, 3), block_words=16, min_blocks=1, shard_words=1_500)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    sources = ["hot"] * 200 + ["Z"] * 40 + ["a"] * 3 + ["é"] * 50 + [None] * 45
    texts = [generate_text(rng.randrange(120), seed) for seed in range(len(sources))]
    return [*texts, *EDGE_CASE_TEXTS, None], [
        *sources,
        *["hot"] * len(EDGE_CASE_TEXTS),
        "void",
    ]


def reference_apportionment(votes, seats):
    allocation = [0] * len(votes)
    for _ in range(seats * any(votes)):
        allocation[
            max(
                range(len(votes)),
                key=lambda i: Fraction(votes[i], 2 * allocation[i] + 1),
            )
        ] += 1
    return allocation


def reference_capped_allocation(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        scale = remaining / sum(
            weight for name, weight in weights.items() if name not in capped
        )
        over_cap = {name for name in sizes if scale * weights[name] > 3 * sizes[name]}
        if over_cap <= capped:
            return {name: min(3 * sizes[name], scale * weights[name]) for name in sizes}
        capped |= over_cap


def sampled_totals_by_source(rows):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row["taken"]
    return totals


def test_apportionment_matches_sequential_sainte_lague(spark, either_plan):
    rng = random.Random(1)
    houses = [
        ([5, 5, 5], 4),
        ([0, 0], 3),
        ([3, 1], 2),
        ([1000, *[1] * 30], 9),
        ([7], 0),
    ]
    houses += [
        (rng.choices(range(40), k=1 + n % 9), rng.randrange(300)) for n in range(40)
    ]
    rows = [
        (h, *party_votes, seats)
        for h, (votes, seats) in enumerate(houses)
        for party_votes in enumerate(votes)
    ]
    parties_df = make_df(
        spark, "house int, party int, votes bigint, house_seats bigint", rows
    )
    actual = collect_by_key(
        apportion_sainte_lague(parties_df, ["house"], "party"), "house", "party"
    )
    for house, (votes, seats) in enumerate(houses):
        assert [
            actual[house, p]["seats"] for p in range(len(votes))
        ] == reference_apportionment(votes, seats)


def test_sources_reach_their_capped_targets(spark, corpus):
    texts, sources = corpus
    docs = documents(spark, texts, source=sources)
    rows = records(plan_mix(docs, SMALL_SHARD_MIX, ["doc_id", "source"]))
    sizes = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(split_words(text))
    targets = reference_capped_allocation(
        sizes, {"Z": 1, "a": 2, "hot": 3, "void": 1, "é": 2, None: 3}
    )
    assert targets["a"] == 3 * sizes["a"]
    assert len(rows) == len(texts)
    for row in rows:
        assert row["size"] == len(split_words(texts[row["doc_id"]]))
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
    assert sampled_totals_by_source(rows) == pytest.approx(targets, abs=16)

    hot_source_rows = [row for row in rows if row["source"] == "hot"]
    quotas = {row["shard"]: row["quota"] for row in hot_source_rows}
    assert len(quotas) > 5
    for shard, quota in quotas.items():
        shard_rows = [row for row in hot_source_rows if row["shard"] == shard]
        assert sum(row["taken"] for row in shard_rows) == 16 * quota
        assert sum(row["taken"] % max(1, row["size"]) > 0 for row in shard_rows) <= 2


def test_mix_matches_planned_spans_regardless_of_partitioning(spark, corpus):
    texts, sources = corpus
    docs = with_conflicting_columns(documents(spark, texts, source=sources))
    mixed_df = mix_documents(docs.repartition(7), SMALL_SHARD_MIX)
    assert mixed_df.dtypes == docs.dtypes
    assert_same_rows(
        [
            {"doc_id": row["doc_id"], "words": split_words(row["text"])}
            for row in records(mixed_df)
        ],
        [
            {
                "doc_id": row["doc_id"],
                "words": split_words(row["text"])[start : start + count],
            }
            for row in records(
                plan_mix(docs, SMALL_SHARD_MIX, ["doc_id", "text", "size"])
            )
            for start, count in map(dict.values, row["spans"])
        ],
    )


def test_plan_respects_named_weights_budget_and_seed(spark):
    docs = documents(
        spark, [generate_text(50, n) for n in range(90)], source=["a", None, "c"] * 30
    )
    first, second = (
        collect_by_key(
            plan_mix(docs, MixConfig({"a": 3, None: 1}, 800, seed=seed), docs.columns),
            "doc_id",
        )
        for seed in (1, 2)
    )
    assert sampled_totals_by_source(first.values()) == {"a": 600, None: 200, "c": 0}
    assert any(first[doc_id]["taken"] != second[doc_id]["taken"] for doc_id in first)


def test_handles_duplicate_rows_null_ids_and_long_text(spark):
    texts = [generate_text(10, 1), generate_text(10, 1), generate_text(100_000, 2)]
    docs = documents(spark, texts, doc_id=[1, 1, None], source="aab")
    mixed_rows = records(mix_documents(docs, MixConfig((1,), block_words=1)))
    size_counts = Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in mixed_rows
    )
    assert size_counts.pop((1, 10)) == 6
    assert sum(size * count for (_, size), count in size_counts.items()) == 100_020 - 60


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_samples_nothing(spark, texts):
    rows = records(plan_mix(documents(spark, texts), SMALL_SHARD_MIX))
    assert [(row["target"], row["taken"]) for row in rows] == [(0.0, 0)] * len(texts)


@pytest.mark.parametrize(
    "wrong", [{"weights": ()}, {"weights": (-1,)}, {"max_epochs": 0}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        MixConfig(**{"weights": (1,), **wrong})
