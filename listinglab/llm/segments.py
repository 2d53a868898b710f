"""Split sequences into bounded-length segments and pack them for vectorized processing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from listinglab.llm.batches import (
    lengths_to_offsets,
    positions_within_runs,
    is_run_start,
)

# Sequences longer than UNCUT_SYMBOLS are split into segments of up to SEGMENT_SYMBOLS symbols.
UNCUT_SYMBOLS, SEGMENT_SYMBOLS = 4_096, 512


class PackedSegments(NamedTuple):
    """A batch of `segments`, sorted longest first, with their `symbols` in time-major order.

    `steps` holds the index range of each time step, `lane` maps each symbol to its segment within
    the batch, and `last` holds the index of each segment's final symbol.
    """

    segments: np.ndarray
    symbols: np.ndarray
    steps: list[tuple[int, int]]
    lane: np.ndarray
    last: np.ndarray


class Segments:
    """Segments of non-empty sequences.

    `sequence` maps each segment to its sequence. `opens` and `closes` flag the first and last
    segment of each sequence.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        max_sizes = np.where(lengths > UNCUT_SYMBOLS, SEGMENT_SYMBOLS, lengths)
        segment_counts = -(-lengths // max_sizes)
        self.symbols = symbols
        self.sequence = np.arange(len(lengths)).repeat(segment_counts)
        remaining = lengths[self.sequence] - max_sizes[
            self.sequence
        ] * positions_within_runs(segment_counts)
        self.sizes = np.minimum(remaining, max_sizes[self.sequence])
        self.opens, self.closes = is_run_start(self.sequence), self.sizes == remaining

    def in_lockstep(
        self, symbols_per_batch: int, only_cut: bool = False
    ) -> Iterator[PackedSegments]:
        """Yield packed batches of similar-length segments. `only_cut` skips unsplit sequences."""
        segment_ids = np.flatnonzero(~(self.opens & self.closes & only_cut))
        segment_ids = segment_ids[(-self.sizes[segment_ids]).argsort(kind="stable")]
        batch_ids = (
            lengths_to_offsets(self.sizes[segment_ids])[:-1] // symbols_per_batch
        )
        segment_offsets = lengths_to_offsets(self.sizes)
        for batch_segments in np.split(
            segment_ids, np.flatnonzero(is_run_start(batch_ids))
        )[1:]:
            sizes = self.sizes[batch_segments]
            active_counts = len(sizes) - np.bincount(sizes).cumsum()[:-1]
            lane = positions_within_runs(active_counts)
            step_offsets = lengths_to_offsets(active_counts)
            symbols = self.symbols[
                segment_offsets[batch_segments][lane]
                + np.arange(len(active_counts)).repeat(active_counts)
            ]
            steps = list(pairwise(step_offsets.tolist()))
            last = step_offsets[sizes - 1] + np.arange(len(sizes))
            yield PackedSegments(
                batch_segments, symbols.astype(np.intp), steps, lane, last
            )
