"""Executor-side linear classifiers and feature extraction for language identification."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listinglab.llm.batches import to_byte_buffer, split_batches

UNDETERMINED = "und"
LONGEST_GRAM, FEATURE_BITS = 4, 13
MAX_BATCH_BYTES = 2**18

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LinearClassifier:
    """Binary linear classifier with positive languages `ours` and negative languages `theirs`."""

    ours: LanguageGroup
    theirs: LanguageGroup
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class HierarchicalClassifier:
    """Two-stage classifier over languages grouped into `families`.

    `for_family` holds the one-vs-rest family classifiers, and `duels` holds the one-vs-one
    classifiers within each family.
    """

    families: Sequence[LanguageGroup]
    for_family: Sequence[LinearClassifier]
    duels: Sequence[LinearClassifier]

    def decide(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's predicted language and score. Empty texts are `UNDETERMINED`."""
        features = extract_ngram_features(texts)
        is_empty = pc.binary_length(texts).to_numpy() == 0
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            family_preds, family_scores = _predict_language_groups(
                features, self.families, self.for_family
            )
            for family_index, languages in enumerate(self.families):
                rows = np.flatnonzero((family_preds == family_index) & ~is_empty)
                lang_preds, lang_scores = _predict_language_groups(
                    features[rows], [(lang,) for lang in languages], self.duels
                )
                predictions[rows] = np.array(languages, object)[lang_preds]
                scores[rows] = family_scores[rows] * lang_scores
        return pa.array(predictions, pa.string()), pa.array(scores)


def _predict_language_groups(
    features: np.ndarray,
    groups: Sequence[LanguageGroup],
    classifiers: Sequence[LinearClassifier],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's best group index by minimum margin, and that margin mapped to [0, 1]."""
    min_margins = {group: np.full(len(features), np.inf) for group in groups}
    for classifier in classifiers:
        if classifier.ours in min_margins:
            margin = features @ classifier.weights + classifier.bias
            min_margins[classifier.ours] = np.minimum(
                min_margins[classifier.ours], margin
            )
            if classifier.theirs in min_margins:
                min_margins[classifier.theirs] = np.minimum(
                    min_margins[classifier.theirs], -margin
                )
    margins = np.array(list(min_margins.values()))
    return margins.argmax(axis=0), (1 + np.tanh(margins.max(axis=0))) / 2


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each dense feature matrix (a row per `text`) takes a few megabytes."""
    return split_batches(batches, "text", MAX_BATCH_BYTES, per_row=2**FEATURE_BITS // 4)


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of each hashed byte n-gram's relative frequency in each text.

    Text is lowercased, and non-letter ASCII characters are treated as spaces.
    """
    n_features = 2**FEATURE_BITS
    padding = " " * LONGEST_GRAM
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), padding, ""
    )
    data, offsets = to_byte_buffer(padded)
    counts = np.zeros(n_features * (len(texts) + 1), np.int64)
    for start in range(0, len(data) - LONGEST_GRAM, MAX_BATCH_BYTES):
        chunk = data[start : start + MAX_BATCH_BYTES + LONGEST_GRAM]
        starts_per_text = np.diff((offsets - start).clip(0, len(chunk) - LONGEST_GRAM))
        counts += np.bincount(
            _hash_ngram_indices(chunk, starts_per_text), minlength=len(counts)
        )
    counts = counts.reshape(-1, n_features)[:-1]
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))


def _hash_ngram_indices(data: np.ndarray, starts_per_text: np.ndarray) -> np.ndarray:
    """Return each n-gram's flat index in a matrix with one row per text plus a discard row."""
    data = np.where(
        (data - np.uint8(ord("a")) < 26) | (data > 0x7F), data, np.uint8(ord(" "))
    )
    row_offsets = (np.arange(len(starts_per_text)) << FEATURE_BITS).repeat(
        starts_per_text
    )
    # Discard n-grams starting with two spaces: they carry no signal and may span two texts.
    is_space = data[: len(row_offsets) + 1] == ord(" ")
    row_offsets[is_space[:-1] & is_space[1:]] = len(starts_per_text) << FEATURE_BITS
    ngrams = np.zeros(len(row_offsets), np.uint32)
    indices = np.empty((LONGEST_GRAM, len(row_offsets)), np.int64)
    for byte_offset, ngram_indices in enumerate(indices):
        ngrams = ngrams << 8 | data[byte_offset : byte_offset + len(row_offsets)]
        np.add(
            row_offsets,
            ngrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS),
            out=ngram_indices,
        )
    return indices.ravel()
