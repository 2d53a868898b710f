import random
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listinglab.llm.suffix_array import COVER, PERIOD, SuffixSorter
from listinglab.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records

# Long periodic runs over a small byte alphabet, so suffixes share prefixes much longer than one period.
REPETITIVE_BYTES_STRATEGY = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 32, 200, 255]), max_size=5), st.integers(1, 90)
    ),
    max_size=5,
).map(lambda runs: b"".join(bytes(pattern) * repeats for pattern, repeats in runs))


def brute_force_dedup(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    for data in encoded_texts:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        yield {
            "n_bytes": len(data),
            "spans": [{"start": run[0], "end": run[-1] + 1} for run in runs],
            "n_removed": int(duplicate_mask.sum()),
            "kept": np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        }


def assert_matches_brute_force(docs, texts, length=200, **options):
    actual_df = remove_duplicate_substrings(docs, length, **options).select(
        "n_bytes", "spans", "n_removed", "kept"
    )
    assert_same_rows(actual_df, list(brute_force_dedup(texts, length)))


def test_difference_cover_generates_every_residue():
    assert {(a - b) % PERIOD for a, b in product(COVER, COVER)} == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(1, 3), st.integers(20, 400))
def test_buckets_partition_suffix_array_within_size_limit(text, step, max_bucket_size):
    suffixes = np.arange(0, len(text), step)
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(suffixes, max_bucket_size)
    )
    assert np.concatenate(buckets).tolist() == sorted(
        suffixes, key=lambda start: text[start:]
    )
    assert max(map(len, buckets)) <= max_bucket_size


@pytest.mark.parametrize(
    "length, max_anchor_pieces", [(200, 20_000), (200, 2), (7, 20_000)]
)
def test_removes_exactly_the_duplicate_bytes(spark, length, max_anchor_pieces):
    rng = random.Random(4)
    shared_text = generate_text(600, "pool", "abcé日")

    def make_text_with_excerpts(seed):
        starts = (rng.randrange(len(shared_text)) for _ in range(rng.randrange(4)))
        excerpts = (
            shared_text[start : start + rng.randint(90, 260)] for start in starts
        )
        parts = (
            generate_text(rng.randrange(9), (seed, excerpt)) + excerpt
            for excerpt in excerpts
        )
        return "".join(parts)

    at_threshold = generate_text(99, 1)[:200]
    below_threshold = generate_text(99, 2)[:199]
    split_passage = generate_text(99, 3)[:300]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(make_text_with_excerpts, range(25)),
        "a" * 200,
        "b" * 201,
        "xyz" * 900,
    ]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
    ]
    texts += [split_passage[:150], split_passage[150:], split_passage]
    assert_matches_brute_force(
        documents(spark, texts), texts, length, max_anchor_pieces=max_anchor_pieces
    )


def test_handles_long_texts_duplicate_rows_null_ids_and_extra_columns(spark):
    long_text = generate_text(60_000, 1)
    texts = [
        long_text + long_text[1000:1500],
        long_text[-900:-100],
        *(generate_text(60, seed) for seed in (2, 2, 3, 4)),
    ]
    docs = documents(spark, texts, doc_id=[None, None, 1, 1, 1, None])
    assert_matches_brute_force(
        with_conflicting_columns(docs), texts, carry=["doc_id", "kept", "data"]
    )


def test_partially_removed_utf8_character_decodes_to_replacement_character(spark):
    passage = generate_text(60, 1)
    rows = records(
        remove_duplicate_substrings(
            documents(spark, [f"a{passage}é.", f"b{passage}è!"])
        )
    )
    assert {(row["kept"], row["text"]) for row in rows} == {
        (b"a\xa9.", "a�."),
        (b"b\xa8!", "b�!"),
    }


@pytest.mark.parametrize("texts", [[], ["short"]])
def test_removes_nothing_from_empty_or_short_input(spark, texts):
    assert_matches_brute_force(documents(spark, texts), texts)
