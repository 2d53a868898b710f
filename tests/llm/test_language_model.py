import math
import random
import tracemalloc
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from listinglab.llm.hmm import Hmm
from listinglab.llm.language_model import TrainingConfig, train_and_score
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key, records

SEQUENCES = [[1, 2, 0], [0], [3, 3, 1, 2, 0], [2, 1, 0]]
BATCH = np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))
FAST_TRAINING = TrainingConfig(states=2, iterations=1)


@pytest.fixture(scope="module")
def hmm():
    rng = np.random.default_rng(1)
    return Hmm(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


@pytest.fixture(scope="module")
def texts():
    """Generate texts in two synthetic languages, with some rare words."""
    rng = random.Random(1)
    vocabularies = [generate_text(30, seed).split() for seed in "ab"]
    word_lists = (
        rng.choices(vocabularies[i % 2], k=40) + [generate_text(1, i)]
        for i in range(200)
    )
    return [*EDGE_CASE_TEXTS, *map(" ".join, word_lists)]


@pytest.fixture(scope="module")
def trained(spark, texts):
    model, scores_df = train_and_score(documents(spark, texts), col("doc_id") % 5 == 0)
    return model, collect_by_key(scores_df, "doc_id")


@pytest.fixture(params=[1, 2, 5], ids=["cut everywhere", "cut in twos", "uncut"])
def any_cut(request, monkeypatch):
    monkeypatch.setattr("listinglab.llm.segments.UNCUT_SYMBOLS", request.param)
    monkeypatch.setattr("listinglab.llm.segments.SEGMENT_SYMBOLS", request.param)
    monkeypatch.setattr("listinglab.llm.hmm.BELIEFS_AT_ONCE", 21)


def enumerate_state_paths(hmm, symbols):
    for path in product(range(len(hmm.start)), repeat=len(symbols)):
        transition_prob = math.prod(hmm.transition[step] for step in pairwise(path))
        yield path, hmm.start[path[0]] * transition_prob * hmm.emission[
            symbols, path
        ].prod()


def test_likelihood_equals_sum_over_all_state_paths(hmm, any_cut):
    expected = [
        sum(dict(enumerate_state_paths(hmm, symbols)).values()) for symbols in SEQUENCES
    ]
    assert hmm.log10_likelihoods(*BATCH) == pytest.approx(np.log10(expected))


def test_expected_counts_match_brute_force(hmm, any_cut):
    start_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((4, 3))
    for symbols in SEQUENCES:
        path_probs = dict(enumerate_state_paths(hmm, symbols))
        for path, prob in path_probs.items():
            posterior = prob / sum(path_probs.values())
            states = np.array(path)
            start_counts[path[0]] += posterior
            np.add.at(transition_counts, (states[:-1], states[1:]), posterior)
            np.add.at(emission_counts, (symbols, states), posterior)
    assert hmm.expected_counts(*BATCH) == pytest.approx(
        np.vstack([start_counts, transition_counts, emission_counts]).ravel()
    )


def test_segmenting_long_sequences_does_not_change_results(hmm, monkeypatch):
    batch = np.random.default_rng(2).integers(4, size=25_127), np.array(
        [20_000, 7, 5_120]
    )
    likelihoods = hmm.log10_likelihoods(*batch)
    counts = hmm.expected_counts(*batch)
    monkeypatch.setattr("listinglab.llm.segments.UNCUT_SYMBOLS", 20_000)
    assert likelihoods == pytest.approx(hmm.log10_likelihoods(*batch), rel=1e-12)
    assert counts == pytest.approx(hmm.expected_counts(*batch), rel=1e-9)


def test_long_sequence_does_not_materialize_all_state_probabilities(hmm, monkeypatch):
    monkeypatch.setattr("listinglab.llm.hmm.BELIEFS_AT_ONCE", 2**17)
    symbols = np.random.default_rng(3).integers(4, size=10**6, dtype=np.uint16)
    tracemalloc.start()
    counts = hmm.expected_counts(symbols, np.array([len(symbols)]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.sum() == pytest.approx(2 * len(symbols))
    assert peak_bytes < len(symbols) * hmm.start.nbytes / 2


def test_token_counts_and_base_scores_match_reference(texts, trained):
    token_lists = [[*split_words(text, lower=True), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(token_lists)
        if doc_id % 5
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, tokens in enumerate(token_lists):
        row = trained[1][doc_id]
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id % 5 == 0,
            counts.total(),
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        expected_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row["base_score"] == pytest.approx(expected_score)


def test_hmm_outperforms_unigram_baseline_on_holdout_texts(trained):
    holdout_rows = [
        row for row in trained[1].values() if row["held_out"] and row["n_tokens"] > 40
    ]
    assert all(row["base_score"] + 5 < row["score"] < 0 for row in holdout_rows)


def test_short_text_probabilities_sum_to_less_than_one(spark, texts, trained):
    vocabulary = {word for text in texts for word in split_words(text, lower=True)}
    scores = records(trained[0].score(documents(spark, ["", *vocabulary])))
    assert 0 < sum(10 ** row["score"] for row in scores) < 1


def test_model_is_independent_of_holdout_texts_and_partitioning(spark, texts, trained):
    modified_texts = [
        text if doc_id % 5 else "something else" for doc_id, text in enumerate(texts)
    ]
    model, _ = train_and_score(
        documents(spark, modified_texts).repartition(7), col("doc_id") % 5 == 0
    )
    assert model.hmm.emission == pytest.approx(trained[0].hmm.emission)


def test_handles_long_texts_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = documents(
        spark, [generate_text(50_000, 1), "a b", "a b", "a b"], doc_id=[1, 2, 2, None]
    )
    _, scores_df = train_and_score(
        with_conflicting_columns(docs_df), col("doc_id") > 5, FAST_TRAINING
    )
    long_doc, *short_docs = records(scores_df.orderBy(asc_nulls_last("doc_id")))
    assert long_doc["n_known"] == 50_001 and math.isfinite(long_doc["score"])
    assert long_doc["train_tokens"] == 50_007
    assert [row["held_out"] for row in short_docs] == [False, False, True]
    assert [row["score"] for row in short_docs] == pytest.approx(
        [short_docs[0]["score"]] * 3
    )


@pytest.mark.parametrize("held_out", [[], ["a b"]])
def test_all_tokens_are_unknown_without_training_rows(spark, held_out):
    rows = records(
        train_and_score(documents(spark, held_out), lit(True), FAST_TRAINING)[1]
    )
    actual = [(row["n_known"], row["base_score"], row["score"] < 0) for row in rows]
    assert actual == [(0, 0, True)] * len(held_out)
