"""Exact corpus token counts, and text encoding with a bounded symbol set.

The vocabulary grows with the corpus, so it is kept as a DataFrame. Frequent tokens get a dedicated
symbol. Other tokens are hashed by suffix into a class, and their probability within that class
depends on their count. This keeps the model size fixed without dropping rare words or treating them
as out-of-vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    length,
    lit,
    octet_length,
    pmod,
    right,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from listinglab.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    compute_num_blocks,
    lengths_to_offsets,
    tokenize_lowercase,
    split_batches,
)
from listinglab.llm.scratch import total, materialize

# End-of-text token. It cannot collide with a word, since words are never empty.
END = ""
SMOOTHING = 0.1
ENDING_CHARS, ENDING_CLASSES = 3, 4_096
OWN_SYMBOLS = 8_192
OWN_SYMBOL_COUNT = 20
OWN_SYMBOL_CHARS = 64
BLOCK_BYTES, ROW_BYTES = 8 * 2**20, 16

ENCODED_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, within_classes double, symbols binary"


@dataclass(frozen=True)
class Vocabulary:
    """A `table` of each `token` with its `count` and `symbol`, plus per-symbol totals."""

    table: DataFrame
    symbol_counts: np.ndarray
    symbol_tokens: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame) -> Vocabulary:
        """Build a vocabulary from each `text`'s ASCII-lowercased words, followed by `END`."""
        partial_counts = texts.select("text").mapInArrow(
            _count_batch_tokens, "token string, count bigint"
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )

        token = col("token")
        order_cols = [desc("count"), col("token")]
        is_frequent = (col("count") >= OWN_SYMBOL_COUNT) & (
            length(token) <= OWN_SYMBOL_CHARS
        )
        top_tokens = (
            counts.where(is_frequent & (token != END))
            .orderBy(*order_cols)
            .limit(OWN_SYMBOLS)
        )
        dedicated_symbol = ENDING_CLASSES + row_number().over(
            Window.orderBy(*order_cols)
        )
        top_tokens = materialize(
            top_tokens.select(token, dedicated_symbol.alias("symbol"))
        )
        table = counts.join(broadcast(top_tokens), "token", "left").withColumn(
            "symbol", _resolve_symbol()
        )

        totals = np.zeros((2, 1 + ENDING_CLASSES + OWN_SYMBOLS), np.int64)
        for symbol, *stats in (
            table.groupBy("symbol").agg(F.sum("count"), F.count("*")).collect()
        ):
            totals[:, symbol] = stats
        return cls(table, *totals[:, : 1 + ENDING_CLASSES + top_tokens.count()])

    @property
    def n_tokens(self) -> int:
        return int(self.symbol_counts.sum())

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace each `text` with its 16-bit `symbols`, preserving the other columns.

        Adds `n_tokens`, the in-vocabulary count `n_known`, the smoothed unigram `base_score`, and
        `within_classes`, the log10 probability of the tokens given their symbols.

        Each block of texts joins only its distinct tokens to the vocabulary, so even the most
        frequent word is looked up once per block.
        """
        n_bytes = total(texts, F.sum(octet_length("text") + ROW_BYTES))
        num_blocks = compute_num_blocks(texts.sparkSession, n_bytes, BLOCK_BYTES)
        passthrough_schema = texts.drop("text").schema
        class_mass = self.symbol_counts + SMOOTHING * self.symbol_tokens
        # Reserve probability mass for an out-of-vocabulary word in every suffix class.
        class_mass[1 : 1 + ENDING_CLASSES] += SMOOTHING
        class_mass = class_mass.clip(SMOOTHING)
        total_mass = self.n_tokens + SMOOTHING * (self.symbol_tokens.sum() + 1)

        def encode_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
            block = block.sort_by("text")
            _, codes, lengths = _tokenize_with_end_token(block["text"].combine_chunks())
            lookup_results = lookup_results.sort_by("code")
            offsets = lengths_to_offsets(lengths)
            count = lookup_results["count"].to_numpy()
            symbol = lookup_results["symbol"].to_numpy()
            token_metrics = {
                "n_known": (count > 0).astype(np.int64),
                "base_score": np.log10((count + SMOOTHING) / total_mass),
                "within_classes": np.log10((count + SMOOTHING) / class_mass[symbol]),
            }
            return pa.table(
                {
                    **{name: block[name] for name in passthrough_schema.names},
                    "n_tokens": lengths,
                    **{
                        n: np.add.reduceat(x[codes], offsets[:-1])
                        for n, x in token_metrics.items()
                    },
                    "symbols": to_binary_array(
                        symbol.astype(np.uint16)[codes], 2 * offsets
                    ),
                }
            )

        blocks = texts.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))
        )
        blocks = blocks.groupBy("block")
        lookup_requests = blocks.applyInArrow(
            _build_lookup_requests, "block bigint, code int, token string"
        )
        lookup_results = lookup_requests.join(self.table, "token", "left").select(
            "block",
            "code",
            zeroifnull("count").alias("count"),
            _resolve_symbol().alias("symbol"),
        )
        schema = StructType([*passthrough_schema, *StructType.fromDDL(ENCODED_SCHEMA)])
        return blocks.cogroup(lookup_results.groupBy("block")).applyInArrow(
            encode_block, schema
        )


def _resolve_symbol() -> Column:
    """Return the token's `symbol`, defaulting to 0 for `END` and its suffix class otherwise."""
    suffix_class = 1 + pmod(
        F.hash(right("token", lit(ENDING_CHARS))), lit(ENDING_CLASSES)
    )
    return coalesce("symbol", when(col("token") == END, 0).otherwise(suffix_class))


def _tokenize_with_end_token(texts: pa.Array) -> TokenizedTexts:
    vocab, codes, lengths = tokenize_lowercase(texts)
    terminated_codes = np.insert(codes, np.cumsum(lengths), len(vocab))
    return TokenizedTexts(
        pa.concat_arrays([vocab, pa.array([END], vocab.type)]),
        terminated_codes,
        lengths + 1,
    )


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", BLOCK_BYTES):
        vocab, codes, _ = _tokenize_with_end_token(batch["text"])
        yield pa.record_batch({"token": vocab, "count": np.bincount(codes)})


def _build_lookup_requests(block: pa.Table) -> pa.Table:
    vocab = _tokenize_with_end_token(block["text"].combine_chunks().sort()).distinct
    codes = np.arange(len(vocab), dtype=np.int32)
    block_ids = pa.repeat(block["block"][0], len(codes))
    return pa.table({"block": block_ids, "code": codes, "token": vocab})
