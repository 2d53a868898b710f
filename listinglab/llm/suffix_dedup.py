"""Exact substring deduplication of a corpus using suffix sorting.

A window is a substring of `min_bytes` bytes. Its anchor (minimizer) is the minimum hash of its
shorter substrings, so identical windows share an anchor, as do most adjacent ones. Texts are split
into overlapping pieces, each a run of windows with the same anchor. Then:

1. Drop pieces whose anchor is unique in the corpus. They contain no duplicates, so their bytes are
   never sent to a shard.
2. Deduplicate the remaining pieces and hash-partition them into shards by anchor.
3. In each shard, sort the suffixes at the window offsets so that identical windows are adjacent.
4. Join the duplicate spans back to every text that contains the piece, and remove them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from listinglab.llm.batches import (
    compute_num_blocks,
    to_byte_buffer,
    positions_within_runs,
    split_batches,
    mix_hash64,
    is_run_start,
)
from listinglab.llm.scratch import join_aggregates, total, materialize
from listinglab.llm.suffix_array import mark_repeated_starts
from listinglab.llm.text import text_digest, text_or_empty, unpack_row
from listinglab.operators.lookup import Lookup
from listinglab.operators.slices import earlier_rows

MAX_BATCH_BYTES = 4 * 2**20
WINDOWS_PER_CHUNK = 2**15
MAX_PIECE_WINDOWS = 512
SHARD_BYTES = 2 * 2**20

TEXT = ["text_id", "text_tag"]
PIECE = ["anchor", "content"]
PIECE_SCHEMA = (
    "text_id bigint, text_tag int, start int, length int, anchor bigint, content bigint, "
    "holds_anchor_twice boolean"
)
REPEAT_SCHEMA = "anchor bigint, content bigint, first int, last int"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    carry: Sequence[str] = ("doc_id",),
    max_anchor_pieces: int = 20_000,
) -> DataFrame:
    """Remove from each `text` every substring of at least `min_bytes` that occurs more than once.

    Returns one row per input row: the passthrough columns in `carry`, the UTF-8 size `n_bytes`, the
    maximal removed `spans` (`start`, `end`), `n_removed`, the `kept` bytes, and their decoded
    `text`, with partially removed characters replaced by U+FFFD. All occurrences are removed,
    including the first. Matches may overlap or lie within one text, but never span two texts.

    An anchor with more than `max_anchor_pieces` distinct pieces would skew its shard, so its
    windows are partitioned by content instead. The result is the same.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows match each
    other, and `doc_id` may be null. Result columns replace passthrough columns of the same name.
    Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(
        struct(*carry).alias("row"),
        coalesce(col("doc_id").try_cast("bigint"), xxhash64("text")).alias("text_id"),
        F.hash("text").alias("text_tag"),
        text_or_empty().cast("binary").alias("data"),
    )
    candidates = _find_candidate_pieces(texts.drop("row"), min_bytes)
    # Both joins below reuse one shuffle of the texts. The generator blocks column pruning,
    # which would otherwise produce two different shuffles.
    texts = texts.select(
        *TEXT, explode_outer(array(struct("row", "data"))).alias("whole")
    )
    texts = texts.repartition(*TEXT).select(*TEXT, inline_outer(array("whole")))
    repeats = _find_repeats_in_pieces(candidates, texts, min_bytes, max_anchor_pieces)
    duplicate_spans = candidates.join(repeats, PIECE).select(
        *TEXT,
        (col("start") + col("first")).alias("start"),
        (col("start") + col("last") + min_bytes).alias("end"),
    )
    return _remove_spans(texts.join(_merged(duplicate_spans), TEXT, "left"))


def _find_candidate_pieces(texts: DataFrame, min_bytes: int) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", MAX_BATCH_BYTES):
            yield _split_into_pieces(batch, min_bytes)

    pieces = materialize(
        texts.where(length("data") >= min_bytes).mapInArrow(split_texts, PIECE_SCHEMA)
    )
    is_repeated = (count("*") > 1) | bool_or("holds_anchor_twice")
    repeated_anchors = (
        pieces.groupBy("anchor").agg(is_repeated.alias("recurs")).where("recurs")
    )
    candidates = join_aggregates(
        pieces, repeated_anchors.select("anchor"), "anchor", "left_semi"
    )
    return materialize(candidates.drop("holds_anchor_twice"))


def _split_into_pieces(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(batch["data"])
    changes, anchors, anchor_hits = map(
        np.concatenate, zip(*_iter_anchor_changes(data, min_bytes))
    )
    starts = np.union1d(changes, offsets[:-1])
    text_idx = offsets.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_idx + 1] - min_bytes + 1
    )
    # Runs that cross into the next text yield no pieces; long runs in periodic text yield many.
    piece_counts = np.maximum(0, -((starts - ends) // MAX_PIECE_WINDOWS))
    starts = starts.repeat(piece_counts) + MAX_PIECE_WINDOWS * positions_within_runs(
        piece_counts
    )
    ends = np.minimum(ends.repeat(piece_counts), starts + MAX_PIECE_WINDOWS)
    has_repeated_anchor = anchor_hits.searchsorted(ends) > anchor_hits.searchsorted(
        starts + 1
    )
    text_idx, raw, ends = (
        text_idx.repeat(piece_counts),
        data.tobytes(),
        ends + min_bytes - 1,
    )
    content_hashes = (
        xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(text_idx) for name in TEXT},
            "start": (starts - offsets[text_idx]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "anchor": anchors[changes.searchsorted(starts, "right") - 1].view(np.int64),
            "content": np.fromiter(content_hashes, np.uint64, len(starts)).view(
                np.int64
            ),
            "holds_anchor_twice": has_repeated_anchor,
        }
    )


def _iter_anchor_changes(
    data: np.ndarray, min_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield anchor change offsets, the new anchors, and offsets of windows ending in their anchor."""
    for offset in range(0, len(data) - min_bytes + 1, WINDOWS_PER_CHUNK):
        hashes = data[offset : offset + WINDOWS_PER_CHUNK + min_bytes].astype(np.uint64)
        width = 1
        while 6 * width <= min_bytes:
            hashes = (
                hashes[:-width] * np.uint64(pow(0x100000001B3, width, 2**64))
                + hashes[width:]
            )
            width *= 2
        hashes = mix_hash64(hashes)
        minima, n_covered = hashes, 1
        while step := min(n_covered, min_bytes - width + 1 - n_covered):
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered = n_covered + step
        changes = np.flatnonzero(is_run_start(minima))[offset > 0 :]
        anchor_hits = np.flatnonzero(hashes[n_covered - 1 :] == minima)
        yield offset + changes, minima[changes], offset + anchor_hits


def _find_repeats_in_pieces(
    candidates: DataFrame, texts: DataFrame, min_bytes: int, max_anchor_pieces: int
) -> DataFrame:
    """Return the `first` and `last` offset of each run of repeated windows per distinct piece."""
    location = F.min(struct(*TEXT, "start", "length")).alias("place")
    unique_pieces = candidates.groupBy(*PIECE).agg(count("*").alias("copies"), location)
    unique_pieces = materialize(unique_pieces.select(*PIECE, "copies", "place.*"))
    slices = collect_list(struct(*PIECE, "copies", "start", "length")).alias("wanted")
    source_texts = texts.join(unique_pieces.groupBy(*TEXT).agg(slices), TEXT)
    pieces = source_texts.select(inline(_attach_byte_slices(col("wanted")))).drop(
        "start"
    )

    hot_keys = (
        unique_pieces.groupBy("anchor").count().where(col("count") > max_anchor_pieces)
    )
    hot_keys = Lookup.of(hot_keys.select("anchor"), ["anchor"])
    num_shards = compute_num_blocks(
        texts.sparkSession, total(unique_pieces, F.sum("length")), SHARD_BYTES
    )
    if not hot_keys.figures["rows"]:
        return _find_repeats_by_shard(pieces, num_shards, min_bytes)
    shard_repeats = _find_repeats_by_shard(
        hot_keys.join(pieces, "left_anti"), num_shards, min_bytes
    )
    return shard_repeats.unionByName(
        _find_repeats_by_window(hot_keys.join(pieces, "left_semi"), min_bytes)
    )


def _find_repeats_by_shard(
    pieces: DataFrame, num_shards: int, min_bytes: int
) -> DataFrame:
    def find_repeats(shard: pa.Table) -> pa.Table:
        data, offsets = to_byte_buffer(shard["data"].combine_chunks())
        window_counts = np.diff(offsets) - min_bytes + 1
        piece_idx = np.arange(len(shard)).repeat(window_counts)
        window_idx = positions_within_runs(window_counts)
        is_repeated = mark_repeated_starts(
            data, offsets[piece_idx] + window_idx, min_bytes
        )
        is_repeated |= shard["copies"].to_numpy()[piece_idx] > 1
        is_boundary = is_run_start(is_repeated) | (window_idx == 0)
        is_first = is_repeated & is_boundary
        is_last = is_repeated & np.roll(is_boundary, -1)
        runs = {
            "first": window_idx[is_first].astype(np.int32),
            "last": window_idx[is_last].astype(np.int32),
        }
        return pa.table(
            {**{name: shard[name].take(piece_idx[is_first]) for name in PIECE}, **runs}
        )

    sharded = pieces.withColumn("shard", pmod(xxhash64("anchor"), lit(num_shards)))
    return sharded.groupBy("shard").applyInArrow(find_repeats, REPEAT_SCHEMA)


def _find_repeats_by_window(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Find repeats by grouping windows by digest and counting them, with no suffix sort."""
    starts = explode(sequence(lit(0), col("length") - min_bytes))
    digest = text_digest(substring("data", col("first") + 1, min_bytes))
    windows = pieces.withColumn("first", starts).withColumn("window", digest)
    repeated_digests = (
        windows.groupBy("window").agg(F.sum("copies").alias("count")).where("count > 1")
    )
    repeated_windows = join_aggregates(windows, repeated_digests, "window", "left_semi")
    return repeated_windows.select(*PIECE, "first", col("first").alias("last"))


def _merged(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into a sorted `spans` array for each text."""
    order_cols = ["start", "end"]
    prev_max_end = F.max("end").over(earlier_rows(TEXT, order_cols))
    flagged = intervals.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    span_id = count_if("opens").over(Window.partitionBy(*TEXT).orderBy(*order_cols))
    span = struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    spans = flagged.withColumn("number", span_id).groupBy(*TEXT, "number").agg(span)
    return spans.groupBy(*TEXT).agg(sort_array(collect_list("span")).alias("spans"))


def _remove_spans(texts: DataFrame) -> DataFrame:
    gaps = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", length("data")),
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )
    deduplicated = (
        texts.withColumn("spans", coalesce("spans", array()))
        .withColumn("parts", _attach_byte_slices(gaps)["data"].cast("array<string>"))
        .withColumn("kept", concat_ws("", "parts").cast("binary"))
    )
    return unpack_row(
        deduplicated,
        n_bytes=length("data").cast("bigint"),
        spans=col("spans"),
        n_removed=(length("data") - length("kept")).cast("bigint"),
        kept=col("kept"),
        text=concat_ws("", transform("parts", make_valid_utf8)),
    )


def _attach_byte_slices(slices: Column) -> Column:
    """Add the matching bytes of the `data` column to each (`start`, `length`) struct in `slices`."""

    def attach_bytes(data: Column) -> Column:
        return transform(
            slices,
            lambda span: span.withField(
                "data", substring(data, span["start"] + 1, span["length"])
            ),
        )

    # Each read of a binary column copies it, so read it once and bind it to a lambda variable.
    return flatten(transform(array("data"), attach_bytes))
