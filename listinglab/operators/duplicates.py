"""Row deduplication and duplicate counting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, min_by, struct, xxhash64

from listinglab.functions.hashing import fingerprint
from listinglab.functions.sorting import SortOrder, sort_key


def deduplicate_keep_first(
    df: DataFrame, subset: Sequence[str], order: SortOrder
) -> DataFrame:
    """Deduplicate on `subset`, keeping the first row by `order` and adding the count `copies`.

    Nulls compare equal. Partial aggregation runs before the single shuffle, so even a heavily
    duplicated row is shuffled only once per task. The leading hash only speeds up sorting;
    equality is determined by the `subset` columns themselves.
    """
    other_cols = struct(*(name for name in df.columns if name not in subset))
    packed = df.withColumn("_content", struct(*subset))
    deduplicated = packed.groupBy(xxhash64("_content"), "_content").agg(
        min_by(other_cols, sort_key(order)).alias("_others"), count("*").alias("copies")
    )
    unpacked = (
        f"{'_content' if name in subset else '_others'}.{name}" for name in df.columns
    )
    return deduplicated.selectExpr(*unpacked, "copies")


def count_duplicates(
    df: DataFrame, subset: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Return `output_cols` and the row count `copies` for each distinct value of `subset`.

    `output_cols` must be functionally dependent on `subset`. Grouping by a fingerprint of `subset`
    avoids shuffling its text columns.
    """
    grouped = df.groupBy(fingerprint(subset), *output_cols)
    return grouped.agg(count("*").alias("copies")).select(*output_cols, "copies")


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on `key` within each Arrow batch, without a shuffle or any state.

    Unlike its batch counterpart, streaming `dropDuplicates` does no partial aggregation before
    the shuffle. Without this step, a repeatedly redelivered row would overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
