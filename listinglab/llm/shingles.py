"""Convert distinct texts into sets of word shingles, sorted by ascending document frequency.

A corpus has about as many shingles as words, too many to shuffle as rows. Instead, texts are
hash-partitioned into blocks, and each block sends each reducer one packed request with the
truncated hashes and counts of its distinct shingles. Reducers sum the counts and return totals in
request order. Even a very frequent shingle therefore reaches its reducer only once per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from listinglab.llm.batches import (
    to_binary_array,
    compute_num_blocks,
    lengths_to_offsets,
    to_byte_buffer,
    repartition_round_robin,
    lists,
    tokenize_lowercase,
    positions_within_runs,
    mix_hash64,
    is_run_start,
)
from listinglab.operators.duplicates import deduplicate_within_batches

BLOCK_BYTES = 2 * 2**20
BYTES_PER_REDUCER = 8 * 2**20
KEY_BITS = np.uint64(32)

COUNT_REQUEST_SCHEMA = "block int, counter int, keys binary, counts binary"
COUNT_RESPONSE_SCHEMA = "block int, counter int, counts binary"
SHINGLE_SET_SCHEMA = "digest binary, set_id bigint, size bigint, shared array<bigint>, holders array<int>"


def build_shingle_sets(
    texts_df: DataFrame, n_bytes: int, shingle_size: int, min_shared_pct: int
) -> DataFrame:
    """Build one shingle set per distinct text `digest`. `n_bytes` is the total size of the texts.

    Each row has a `set_id`, the set's `size`, the 64-bit hashes of shingles that may be `shared`
    with another text, and their approximate document frequencies (`holders`). All sets use the same
    global shingle order. Both arrays are empty if under `min_shared_pct` percent of the shingles
    are shared. Sets with a lower fraction of unshared shingles get lower IDs.
    """
    spark = texts_df.sparkSession
    shingle_counter = _ShingleCounter(
        shingle_size,
        compute_num_blocks(spark, n_bytes, BYTES_PER_REDUCER),
        min_shared_pct,
    )
    block_id = pmod(
        xxhash64("digest"), lit(compute_num_blocks(spark, n_bytes, BLOCK_BYTES))
    )
    batch_deduped_df = deduplicate_within_batches(
        texts_df.select("digest", "text"), "digest"
    ).withColumn("block", block_id)
    blocks = (
        repartition_round_robin(batch_deduped_df, "block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    requests_df = blocks.applyInArrow(
        lambda block: shingle_counter.ask(block), COUNT_REQUEST_SCHEMA
    )
    responses_df = (
        repartition_round_robin(requests_df, "counter")
        .groupBy("counter")
        .applyInArrow(_aggregate_count_requests, COUNT_RESPONSE_SCHEMA)
    )
    return blocks.cogroup(
        repartition_round_robin(responses_df, "block").groupBy("block")
    ).applyInArrow(
        lambda block, responses: shingle_counter.order(block, responses),
        SHINGLE_SET_SCHEMA,
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Per-block processing before and after the global shingle count.

    Shingles whose truncated hashes collide are counted together. This can only overestimate their
    frequency, and does so consistently across blocks, so it adds a little work but misses no match.
    """

    words: int
    counters: int
    min_shared_pct: int

    def ask(self, block: pa.Table) -> pa.Table:
        hashes, _ = self._shingles(block)
        keys, counts = np.unique(self._keys(hashes), return_counts=True)
        reducer_ids = (keys >> KEY_BITS).astype(np.int32)
        run_starts = np.flatnonzero(is_run_start(reducer_ids))
        offsets = np.append(run_starts, len(keys))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(run_starts)),
                "counter": reducer_ids[run_starts],
                "keys": _pack_uint32(keys, offsets),
                "counts": _pack_uint32(counts, offsets),
            }
        )

    def order(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        block = block.sort_by("digest")
        hashes, doc_indices = self._shingles(block)
        _, key_indices = np.unique(self._keys(hashes), return_inverse=True)
        doc_freqs = _unpack_uint32(responses.sort_by("counter")["counts"])[0][
            key_indices
        ]
        sizes = np.bincount(doc_indices, minlength=len(block))
        shared_counts = np.bincount(doc_indices[doc_freqs > 1], minlength=len(block))
        shared_counts[100 * shared_counts < self.min_shared_pct * sizes] = 0
        shared_indices = np.flatnonzero(
            (doc_freqs > 1) & (shared_counts > 0)[doc_indices]
        )
        shared_indices = shared_indices[
            np.lexsort(
                (
                    hashes[shared_indices],
                    doc_freqs[shared_indices],
                    doc_indices[shared_indices],
                )
            )
        ]
        unshared_permille = 1_000 * (sizes - shared_counts) // sizes.clip(1)
        return pa.table(
            {
                "digest": block["digest"],
                "set_id": unshared_permille << 52
                | block["block"][0].as_py() << 20
                | np.arange(len(block)),
                "size": sizes,
                "shared": lists(
                    hashes[shared_indices].view(np.int64),
                    lengths_to_offsets(shared_counts),
                ),
                "holders": lists(
                    doc_freqs[shared_indices].view(np.int32),
                    lengths_to_offsets(shared_counts),
                ),
            }
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each shingle's reducer ID (high 32 bits) and truncated hash (low 32 bits)."""
        reducer_ids = (hashes >> KEY_BITS) * np.uint64(self.counters) >> KEY_BITS
        return reducer_ids << KEY_BITS | hashes.astype(np.uint32)

    def _shingles(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles and the row index for each hash."""
        vocab, token_ids, word_counts = tokenize_lowercase(
            block["text"].combine_chunks()
        )
        vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        # Zero-pad each text so that one shorter than the shingle size still yields a shingle.
        pad_length = self.words - 1
        padded = np.insert(
            word_hashes[token_ids], np.repeat(np.cumsum(word_counts), pad_length), 0
        )
        window_hashes = np.zeros(len(padded) - pad_length, np.uint64)
        for offset in range(self.words):
            window_hashes = (
                mix_hash64(window_hashes) + padded[offset : offset + len(window_hashes)]
            )
        shingle_counts = np.maximum(word_counts - pad_length, word_counts > 0)
        hashes = window_hashes[
            np.repeat(lengths_to_offsets(word_counts + pad_length)[:-1], shingle_counts)
            + positions_within_runs(shingle_counts)
        ]
        for doc_hashes in np.split(hashes, np.cumsum(shingle_counts)):
            doc_hashes.sort()
        doc_indices = np.repeat(np.arange(len(block), dtype=np.int32), shingle_counts)
        is_first_occurrence = is_run_start(hashes) | is_run_start(doc_indices)
        return hashes[is_first_occurrence], doc_indices[is_first_occurrence]


def _aggregate_count_requests(questions: pa.Table) -> pa.Table:
    (keys, offsets), (counts, _) = _unpack_uint32(questions["keys"]), _unpack_uint32(
        questions["counts"]
    )
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.minimum(np.bincount(key_indices, counts), np.iinfo(np.int32).max)
    packed_totals = _pack_uint32(totals[key_indices], offsets)
    return questions.select(["block", "counter"]).append_column("counts", packed_totals)


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values.astype(np.uint32), 4 * offsets)


def _unpack_uint32(messages: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = to_byte_buffer(messages.combine_chunks())
    return data.view(np.uint32), byte_offsets // 4
