import random
from collections import Counter
from itertools import combinations

import pytest

from listinglab.llm import jaccard
from listinglab.llm.components import connected_components
from listinglab.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_by_key, records


@pytest.fixture(scope="module")
def texts():
    """Generate groups of texts, each a small edit of an earlier one, near the Jaccard threshold."""
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "one two THREE", "a a a a a"]
    for seed, length in enumerate([3, 5, 6, 8, 9, 12, 20, 30, 40, 40, 60, 60, 90, 150]):
        variants = [generate_text(length, seed).split()]
        for _ in range(20):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 25)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 1)] = rng.choices(
                    "xyz", k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


def compute_shingles_and_edges(texts, config):
    shingle_sets = []
    for words in (split_words(text, lower=True) for text in texts):
        starts = range(max(len(words) - config.words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + config.words]) for start in starts}
        )
    return shingle_sets, [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= config.min_pct * len(a | b)
    ]


def brute_force_groups(texts, config):
    shingle_sets, edges = compute_shingles_and_edges(texts, config)
    component_ids = reference_connected_components(range(len(shingle_sets)), edges)
    return {
        doc_id: (len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    }


def collect_duplicate_groups(docs_df, config=JaccardConfig()):
    rows_by_id = collect_by_key(cluster_near_duplicates(docs_df, config), "doc_id")
    return {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in rows_by_id.items()
    }


@pytest.mark.parametrize(
    "similarity",
    [
        JaccardConfig(boundary=0),
        JaccardConfig(boundary=1_000),
        JaccardConfig(2, 50, boundary=4),
    ],
    ids=["all heavy", "all light", "low threshold"],
)
def test_clusters_match_brute_force(spark, texts, similarity):
    assert collect_duplicate_groups(
        documents(spark, texts), similarity
    ) == brute_force_groups(texts, similarity)


def test_lowest_cost_boundary_yields_both_light_and_heavy_sets(spark, texts, reported):
    assert collect_duplicate_groups(documents(spark, texts)) == brute_force_groups(
        texts, JaccardConfig()
    )
    assert 5 < reported("jaccard_boundary")[0]["boundary"] < 100


def test_tiling_does_not_change_clusters(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 2)
    assert collect_duplicate_groups(documents(spark, texts)) == brute_force_groups(
        texts, JaccardConfig()
    )


def test_similarity_join_returns_each_matching_pair_of_distinct_texts_once(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 3)
    shingle_sets, edges = compute_shingles_and_edges(texts, JaccardConfig())
    canonical_ids = [
        texts.index(text) if shingle_sets[doc_id] else doc_id
        for doc_id, text in enumerate(texts)
    ]
    actual = find_similar_pairs(with_conflicting_columns(documents(spark, texts)))
    assert sorted(map(tuple, actual.links.collect())) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    expected = [
        (i, len(shingles), canonical_ids[i], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]
    assert sorted(map(tuple, actual.members.collect())) == expected


def test_similarity_join_counts_duplicate_rows_and_null_ids(spark):
    text = generate_text(44, 1)
    actual = find_similar_pairs(
        documents(spark, [text, text, f"{text} x"], doc_id=[5, 5, None])
    )
    assert actual.links.collect() == [(None, 5, 40, 40 / 41)]
    assert Counter(actual.members.collect()) == {
        (5, 40, 5, 2): 2,
        (None, 41, None, 2): 1,
    }


def test_large_cluster_and_shared_passage_avoid_pairwise_comparison(spark, monkeypatch):
    pair_counts, original_linked = [], jaccard._linked

    def linked_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_linked(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_linked", linked_spy)
    near_duplicates = [
        f"{generate_text(80, 'crowd')} {generate_text(3, i)}" for i in range(600)
    ]
    shared_passage_texts = [
        f"{generate_text(80, 'passage')} {generate_text(20, i)}" for i in range(600)
    ]
    actual = collect_duplicate_groups(
        documents(spark, near_duplicates + shared_passage_texts)
    )
    assert [actual[i][1] for i in range(1200)] == [0] * 600 + list(range(600, 1200))
    assert sum(pair_counts) < 2 * 1200


def test_long_texts_are_not_truncated_and_threshold_is_inclusive(spark):
    words = generate_text(100_004, 1).split()
    texts = [" ".join(part) for part in (words, words[:75_004], words[25_001:])]
    assert collect_duplicate_groups(documents(spark, texts)) == {
        0: (100_000, 0),
        1: (75_000, 0),
        2: (74_999, 2),
    }


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(40, 1)
    other_text = generate_text(40, 2)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, f"{text} x"),
        (None, other_text),
        (8, ""),
        (9, None),
    ]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(documents(spark, texts, doc_id=ids))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = [(row["doc_id"], row["text"]) for row in records(deduplicated_df)]
    assert sorted(actual, key=str) == sorted([rows[0], *rows[4:]], key=str)
    clustered_rows = records(cluster_near_duplicates(docs_df))
    components = [
        (row["component_id"], row["component_size"]) for row in clustered_rows
    ]
    assert sorted(components, key=str) == [*[(5, 4)] * 4, (8, 1), (9, 1), (None, 1)]


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(documents(spark, [])) == {}
    assert all(df.isEmpty() for df in find_similar_pairs(documents(spark, [])))


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(200, 600)),
        (700, 700),
        (200, 999),
    ]
    actual = collect_by_key(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), "node"
    )
    expected = dict.fromkeys(chain, -100) | dict.fromkeys([*range(200, 600), 999], 200)
    assert {node: row["component"] for node, row in actual.items()} == expected
