"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for one task's shard.

The full suffix array is never materialized. Suffixes are range-partitioned into buckets, and each
bucket is sorted, consumed and discarded. Comparing two suffixes reads at most `PERIOD` bytes,
however long their common prefix: within that distance both reach a sampled position, whose rank is
precomputed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from listinglab.llm.batches import is_run_start

# Difference cover: every residue modulo PERIOD is the difference of two elements of COVER.
PERIOD = 64
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
SUFFIXES_PER_BUCKET = 2**16


def mark_repeated_starts(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the `starts` whose `length`-byte substring also occurs at another start."""
    windows = _sliding_byte_windows(text, length)
    is_repeated = np.zeros(len(text), bool)
    prev_suffix = starts[:0]
    for bucket in SuffixSorter(text).buckets(starts):
        suffixes = np.concatenate([prev_suffix, bucket])
        ties = np.flatnonzero(~is_run_start(windows[suffixes]))
        is_repeated[suffixes[ties]] = is_repeated[suffixes[ties - 1]] = True
        prev_suffix = suffixes[-1:]
    return is_repeated[starts]


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte array."""

    def __init__(self, text: np.ndarray):
        self.heads = _sliding_byte_windows(text, PERIOD)
        self.random = np.random.default_rng(0)
        remainders = np.arange(PERIOD)
        self.place_in_cover = np.searchsorted(COVER, remainders)
        in_cover = np.isin(np.add.outer(remainders, remainders) % PERIOD, COVER)
        self.shift_to_sample = (in_cover[:, None] & in_cover[None, :]).argmax(axis=2)
        self.ranks = self._sample_ranks()

    def buckets(
        self, suffixes: np.ndarray, max_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield `suffixes` in ascending order, in buckets of at most `max_size`."""
        stack = [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= max_size:
                yield self._sorted(bucket)
                continue
            sample = self._sorted(np.unique(self.random.choice(bucket, 31)))
            chunks = np.array_split(bucket, len(bucket) // max_size + 1)
            pivot = sample[[len(sample) // 2]]
            is_less = np.concatenate([self._precede(chunk, pivot) for chunk in chunks])
            stack += [bucket[~is_less], bucket[is_less]]

    def _sample_ranks(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Ranks past the end are negative."""
        sample = np.add.outer(np.arange(0, len(self.heads), PERIOD), COVER).ravel()
        keys = self.heads[sample[sample < len(self.heads)]]
        step = len(COVER)
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            padded_ranks = np.append(ranks, -1 - np.arange(step))
            if len(unique_keys) == len(ranks):
                return padded_ranks
            keys = ranks * len(padded_ranks) + padded_ranks[step:]
            step = 2 * step

    def _tie_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first `PERIOD` bytes, returning -1, 0 or 1."""

        def get_rank(position: np.ndarray) -> np.ndarray:
            period, remainder = np.divmod(position, PERIOD)
            return self.ranks[period * len(COVER) + self.place_in_cover[remainder]]

        shift = self.shift_to_sample[left % PERIOD, right % PERIOD]
        return np.sign(get_rank(left + shift) - get_rank(right + shift))

    def _precede(self, suffixes: np.ndarray, pivot: np.ndarray) -> np.ndarray:
        prefixes = self.heads[suffixes]
        pivot_prefix = self.heads[pivot]
        is_less = prefixes < pivot_prefix
        ties = np.flatnonzero(prefixes == pivot_prefix)
        is_less[ties] = self._tie_order(suffixes[ties], pivot) < 0
        return is_less

    def _sorted(self, bucket: np.ndarray) -> np.ndarray:
        """Sort by prefix, then quicksort all tied groups at once by sample rank."""
        prefixes = self.heads[bucket]
        order = prefixes.argsort()
        bucket = bucket[order]
        is_group_start = is_run_start(prefixes[order])
        while len(
            ties := np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        ):
            members = bucket[ties]
            group_ids = np.cumsum(is_group_start[ties]) - 1
            pivots = np.flatnonzero(is_group_start[ties]) + self.random.integers(
                np.bincount(group_ids)
            )
            sort_keys = 3 * group_ids + self._tie_order(
                members, members[pivots][group_ids]
            )
            order = sort_keys.argsort(kind="stable")
            bucket[ties], is_group_start[ties] = members[order], is_run_start(
                sort_keys[order]
            )
        return bucket


def _sliding_byte_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Return a strided view of the `length` bytes at each position, zero-padded at the end."""
    return np.ndarray(len(text), f"S{length}", np.pad(text, (0, length)), strides=(1,))
