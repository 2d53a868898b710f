"""Byte-level BPE encoding and decoding of Arrow batches using the `tokenizers` library.

The library merges characters, so each byte is mapped to a printable character. Decoding reverses
the mapping and concatenates a text's bytes before decoding them as UTF-8, because a token may end
in the middle of a character. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, struct
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from listinglab.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    lists,
    split_batches,
)
from listinglab.llm.text import text_or_empty, unpack_row

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
MAX_BATCH_BYTES = 2**20
# Each task caches the first chunks it sees, which is enough to cover the frequent ones.
MAX_CACHED_CHUNKS = 150_000
MAX_CACHED_CHUNK_BYTES = 32
CHUNKS_PER_CALL = 256

# Bytes that are printable in Latin-1 and therefore map to themselves.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def build_byte_to_unicode() -> dict[int, int]:
    """Map each byte to a code point, numbering non-printable bytes consecutively from 256."""
    non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    return {byte: byte for byte in PRINTABLE_BYTES} | {
        b: 256 + n for n, b in enumerate(non_printable)
    }


class ByteBpe:
    """Byte-level BPE tokenizer. Special token strings are encoded as ordinary text."""

    def __init__(self, definition: str):
        self.definition = definition

    @classmethod
    def load(cls, path: str | None = None) -> ByteBpe:
        """Load a rank file where each line holds a base64 token and its rank, which is also its ID.

        Defaults to `DEFAULT_RANKS` in the directory set by the TOKENIZER_DIR environment variable.
        """
        contents = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        ).read_bytes()
        byte_to_unicode = build_byte_to_unicode()
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(byte_to_unicode): int(rank)
            for token, rank in batched(contents.split(), 2)
        }
        # Any adjacent pair that concatenates to a vocabulary token can merge, lowest rank first.
        merges = [
            (token[:split_idx], token[split_idx:])
            for token in sorted(ranks, key=ranks.get)
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def encode(
        self,
        docs: DataFrame,
        passthrough_cols: Sequence[str] = ("doc_id",),
        offsets: bool = False,
    ) -> DataFrame:
        """Encode each row's full `text`, returning `passthrough_cols` and the token `ids`.

        With `offsets`, token i spans the characters from `starts[i]` to `ends[i]` (exclusive). A
        character split across tokens is included in each of their spans.

        Null or empty text yields no IDs. Duplicate rows are preserved. Output columns overwrite
        passthrough columns of the same name, and empty input produces empty output.
        """

        def encode_batch(codec: _CachingTokenizer, texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts)
            return [ids, *codec.character_spans(ids)] if offsets else [ids]

        output_ddl = "ids array<int>" + offsets * ", starts array<int>, ends array<int>"
        return self._mapped(
            docs, passthrough_cols, text_or_empty(), encode_batch, output_ddl
        )

    def decode(
        self, df: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Decode each row's `ids`, returning `passthrough_cols`, the `decoded` bytes and `text`.

        A null `ids` array is treated as empty. Null or unknown IDs decode to U+FFFD. Incomplete
        UTF-8 sequences are also replaced with U+FFFD, but only in `text`.
        """

        def decode_batch(codec: _CachingTokenizer, ids: pa.Array) -> list[pa.Array]:
            decoded = codec.decode(ids)
            texts = [raw.decode(errors="replace") for raw in decoded.to_pylist()]
            return [decoded, pa.array(texts, pa.string())]

        ids = coalesce(col("ids").cast("array<int>"), array())
        return self._mapped(
            df, passthrough_cols, ids, decode_batch, "decoded binary, text string"
        )

    def round_trip(
        self, docs: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Encode and decode in one pass, adding `decoded` bytes to verify the `encode` output."""

        def round_trip_batch(
            codec: _CachingTokenizer, texts: pa.Array
        ) -> list[pa.Array]:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)]

        return self._mapped(
            docs,
            passthrough_cols,
            text_or_empty(),
            round_trip_batch,
            "ids array<int>, decoded binary",
        )

    def _mapped(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        input_col: Column,
        transform: Callable[[_CachingTokenizer, pa.Array], list[pa.Array]],
        output_ddl: str,
    ) -> DataFrame:
        broadcast_definition = df.sparkSession.sparkContext.broadcast(self.definition)
        input_df = df.select(
            struct(*passthrough_cols).alias("row"), input_col.alias("value")
        )
        schema = StructType([input_df.schema["row"], *StructType.fromDDL(output_ddl)])

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = _CachingTokenizer(broadcast_definition.value)
            for batch in split_batches(batches, "value", MAX_BATCH_BYTES):
                yield pa.record_batch(
                    [batch["row"], *transform(codec, batch["value"])], schema.names
                )

        output_cols = {name: col(name) for name in schema.names[1:]}
        return unpack_row(
            input_df.mapInArrow(transform_partition, schema), **output_cols
        )


class _CachingTokenizer:
    """Per-task tokenizer. Most words repeat, so chunks are cached to avoid re-tokenizing them."""

    def __init__(self, definition: str):
        self.definition = definition
        self.remembered: dict[bytes, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Lookup table from token ID to bytes. The last entry is the fallback for unknown IDs."""
        unicode_to_byte = {
            code_point: byte for byte, code_point in build_byte_to_unicode().items()
        }
        vocabulary = self.tokenizer.get_vocab()
        id_to_bytes = ["�".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            id_to_bytes[token_id] = token.translate(unicode_to_byte).encode("latin-1")
        return pa.array(id_to_bytes, pa.binary())

    @cached_property
    def token_lengths(self) -> np.ndarray:
        return pc.binary_length(self.token_bytes).to_numpy()

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_byte_buffer(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        packed = pa.array(self._packed_ids(chunks.dictionary.to_pylist()), pa.binary())
        ids, id_offsets = to_byte_buffer(packed.take(chunks.indices))
        return lists(
            ids.view(np.int32),
            id_offsets[chunk_offsets.searchsorted(text_offsets)] // 4,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        data, token_offsets, text_offsets = self._spelled(ids)
        return to_binary_array(data, token_offsets[text_offsets])

    def character_spans(self, ids: pa.Array) -> tuple[pa.Array, pa.Array]:
        data, token_offsets, text_offsets = self._spelled(ids)
        char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
        text_starts = np.repeat(
            char_offsets[token_offsets[text_offsets[:-1]]], np.diff(text_offsets)
        )
        spans = (
            char_offsets[token_offsets[:-1] + 1] - 1,
            char_offsets[token_offsets[1:]],
        )
        return tuple(
            lists((positions - text_starts).astype(np.int32), text_offsets)
            for positions in spans
        )

    def _spelled(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the decoded byte buffer, token offsets (in bytes) and text offsets (in tokens)."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.token_bytes) - 1
        tokens = self.token_bytes.take(np.minimum(flat_ids.view(np.uint32), unknown_id))
        return *to_byte_buffer(tokens), lengths_to_offsets(
            ids.value_lengths().to_numpy()
        )

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        has_capacity = len(self.remembered) < MAX_CACHED_CHUNKS
        packed = list(map(self.remembered.get, chunks))
        miss_indices = [idx for idx, ids in enumerate(packed) if ids is None]
        for idx, ids in zip(
            miss_indices, self._tokenized([chunks[idx] for idx in miss_indices])
        ):
            packed[idx] = ids
            if has_capacity and len(chunks[idx]) <= MAX_CACHED_CHUNK_BYTES:
                self.remembered[chunks[idx]] = ids
        return packed

    def _tokenized(self, chunks: list[bytes]) -> Iterator[bytes]:
        id_batches = (
            self.tokenizer.encode_batch_fast([words], is_pretokenized=True)[0].ids
            for words in batched(map(bytes.decode, chunks), CHUNKS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        chunk_offsets = lengths_to_offsets(np.fromiter(map(len, chunks), np.int64))
        packed_offsets = 4 * lengths_to_offsets(self.token_lengths[ids]).searchsorted(
            chunk_offsets
        )
        packed = ids.tobytes()
        return (packed[start:end] for start, end in pairwise(packed_offsets.tolist()))


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer always splits, regardless of context.

    Splits occur at text boundaries, before a space or newline that follows a visible ASCII
    character, and before a space that precedes one.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space[1:] | (data[1:] == 0x0A))
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
