"""Per-document token counts for flat, unindexed token files.

Each file contains only fixed-width token IDs, with an end-of-document ID after each document.
Files are split into blocks that are scanned independently. A prefix scan over one row per block
then gives the start offset and index of the document that continues into each block.
Tasks emit only separator positions, never token data.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    zeroifnull,
)

from listinglab.llm.batches import compute_num_blocks, lists
from listinglab.llm.scratch import materialize
from listinglab.operators.slices import earlier_rows

# Maps Spark URI schemes to Arrow schemes for the filesystems that support range reads.
RANGE_READ_SCHEMES = {
    "file": "file",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "hdfs": "hdfs",
}
BYTES_PER_TASK = 256 * 2**20

SEPARATOR_SCHEMA = "path string, length bigint, first bigint, ends array<bigint>"


def count_tokens(
    spark: SparkSession,
    path: str,
    end_token_id: int,
    dtype: str = "<u2",
    tokens_per_block: int = 2**22,
    use_range_reads: bool | None = None,
) -> DataFrame:
    """Count tokens per document in the files of `dtype` IDs matched by a directory or glob.

    Returns one row per document: the file's `path`, its `doc_index` in that file, its `first_token`
    offset, `n_tokens` excluding the separator, and whether it is `terminated` by a separator.

    With `use_range_reads`, tasks read individual blocks, so files of any size are read in parallel.
    This is the default for `RANGE_READ_SCHEMES`. Otherwise Spark reads each file whole, up to 2 GB.

    Consecutive separators produce an empty document. Tokens after a file's last separator form an
    unterminated document. A document may span any number of blocks, but never two files. Trailing
    bytes that do not form a full ID are ignored. Duplicate documents are counted separately, and
    empty files produce no rows.
    """
    token_bytes = np.dtype(dtype).itemsize
    files = (
        spark.read.format("binaryFile").load(path).where(col("length") >= token_bytes)
    )
    n_bytes, sample_path = files.agg(zeroifnull(F.sum("length")), F.min("path")).first()
    if use_range_reads is None:
        use_range_reads = urlsplit(sample_path or "").scheme in RANGE_READ_SCHEMES
    block_starts = sequence(
        lit(0), expr(f"length DIV {token_bytes} - 1"), lit(tokens_per_block)
    )
    if use_range_reads:
        splits = files.select("path", "length", explode(block_starts).alias("first"))
        splits = splits.repartition(compute_num_blocks(spark, n_bytes, BYTES_PER_TASK))
        splits = splits.select("path", "length", array("first").alias("firsts"))
    else:
        splits = files.select("path", "length", block_starts.alias("firsts"), "content")

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with _open_input_file(file) as stream:
                for start in file["firsts"]:
                    count = min(tokens_per_block, file["length"] // token_bytes - start)
                    tokens = np.frombuffer(
                        stream.read_at(count * token_bytes, start * token_bytes), dtype
                    )
                    ends = start + np.flatnonzero(tokens == end_token_id)
                    if (
                        start + count == file["length"] // token_bytes
                        and tokens[-1] != end_token_id
                    ):
                        ends = np.append(ends, start + count)
                    block = {
                        "path": [file["path"]],
                        "length": [file["length"]],
                        "first": [start],
                    }
                    yield pa.record_batch(
                        {**block, "ends": lists(ends, [0, len(ends)])}
                    )

    return _blocks_to_documents(
        materialize(splits.mapInArrow(find_separators, SEPARATOR_SCHEMA)), token_bytes
    )


def _open_input_file(file: dict) -> pa.NativeFile:
    if "content" in file:
        return pa.BufferReader(file["content"])
    scheme, _, location = file["path"].partition(":")
    fs, fs_path = FileSystem.from_uri(
        f"{RANGE_READ_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )
    return fs.open_input_file(fs_path)


def _blocks_to_documents(blocks: DataFrame, token_bytes: int) -> DataFrame:
    """Expand each block's `ends` into document rows, using a prefix scan over its file's blocks."""
    preceding_blocks = earlier_rows(["path"], ["first"])
    stat_cols = size("ends").alias("n"), array_max("ends").alias("end")
    block_stats = blocks.select("path", "first", *stat_cols)
    prefix_stats = block_stats.select(
        "path",
        "first",
        zeroifnull(F.sum("n").over(preceding_blocks)).alias("earlier_documents"),
        coalesce(F.max("end").over(preceding_blocks), lit(-1)).alias("earlier_end"),
    )

    def build_document(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), "earlier_end") + 1
        return struct(
            (col("earlier_documents") + index).alias("doc_index"),
            start.alias("first_token"),
            (end - start).alias("n_tokens"),
            ((end + 1) * token_bytes <= col("length")).alias("terminated"),
        )

    documents = inline(transform("ends", build_document))
    return blocks.join(prefix_stats, ["path", "first"]).select("path", documents)
