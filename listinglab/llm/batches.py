"""Helpers for processing Arrow batches in size-limited slices within Spark tasks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words: `codes` index `distinct`; `counts` are words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on ASCII whitespace. `texts` must not contain nulls."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    counts = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string or binary array."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def split_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, max_size: int, per_row: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_size`; an oversized row gets its own slice.

    A row's size is the byte or list length of `col_name` plus the `per_row` overhead.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[col_name].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(
            length_fn(batch[col_name]).fill_null(0).to_numpy() + per_row
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1, offsets.searchsorted(offsets[start] + max_size, "right") - 1
            )
            yield batch.slice(start, end - start)
            start = end


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values


def compute_num_blocks(
    spark: SparkSession, total_size: float, max_block_size: int
) -> int:
    """Return a block count that respects `max_block_size` and keeps all cores busy."""
    return max(
        math.ceil(total_size / max_block_size),
        2 * spark.sparkContext.defaultParallelism,
    )


def repartition_round_robin(df: DataFrame, block_col: str) -> DataFrame:
    """Assign numbered blocks to partitions round-robin. Hashing would give some twice the load."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(block_col, df[block_col].cast("int")).repartitionById(
        num_partitions, block_col
    )
