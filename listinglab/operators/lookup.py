"""Skew-aware joins against lookup tables with one row per key, for inputs of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, zeroifnull

from listinglab.session import BROADCAST_THRESHOLD_BYTES
from listinglab.sources.workspace import checkpoint, checkpoint_with_metrics

# Maximum number of hot keys to broadcast, and maximum size of each broadcast entry.
HOT_KEYS, HOT_ENTRY_BYTES = 2_000, 16 * 2**10
HOT_KEY_SAMPLE_FRACTION = 0.02
FIELD_BYTES = 16
VARIABLE_LENGTH_TYPES = ("string", "binary", "array", "struct", "map")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with at most one row per key; null is a valid key.

    Spark cannot predict the size of an aggregate, and would shuffle the large side of the join
    before finding out, so the size is measured up front. A small lookup is broadcast in full. For
    a large one, only the hot-key entries are broadcast, and the remaining, unskewed rows use a
    sort-merge join.
    """

    entries: DataFrame
    keys: Sequence[str]
    is_small: bool
    figures: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def of(cls, entries: DataFrame, keys: Sequence[str], **figures: Column) -> Lookup:
        """Checkpoint `entries`, computing the `rows` count and `figures` aggregates in one pass."""
        total_bytes = zeroifnull(F.sum(_estimate_row_bytes(entries)))
        checkpointed, metrics = checkpoint_with_metrics(
            entries, bytes=total_bytes, **figures
        )
        is_small = metrics["bytes"] <= BROADCAST_THRESHOLD_BYTES.of(
            entries.sparkSession
        )
        return cls(checkpointed, keys, is_small, metrics)

    def part(self, entries: DataFrame, keys: Sequence[str] | None = None) -> Lookup:
        """Build a lookup from a subset or rollup of the entries, assumed small if this one is."""
        keys = self.keys if keys is None else keys
        return (
            Lookup(entries, keys, is_small=True)
            if self.is_small
            else Lookup.of(entries, keys)
        )

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to the entries; `how` is 'left', 'inner', 'left_semi' or 'left_anti'."""
        if self.is_small:
            return null_safe_join(df, broadcast(self.entries), self.keys, how)
        oversized = self.entries.where(
            _estimate_row_bytes(self.entries) > HOT_ENTRY_BYTES
        ).select(*self.keys)
        hot_keys = null_safe_join(
            _find_hot_keys(df, self.keys), oversized, self.keys, "left_anti"
        )
        hot_keys = broadcast(checkpoint(hot_keys))
        hot_df = null_safe_join(df, hot_keys, self.keys, "left_semi")
        hot_entries = null_safe_join(self.entries, hot_keys, self.keys, "left_semi")
        remaining_df = null_safe_join(df, hot_keys, self.keys, "left_anti")
        return null_safe_join(
            hot_df, broadcast(hot_entries), self.keys, how
        ).unionByName(
            null_safe_join(remaining_df, self.entries.hint("merge"), self.keys, how)
        )


def join_lookup(
    df: DataFrame, entries: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `entries` through a `Lookup`. `entries` must be unique on `keys`."""
    return Lookup.of(entries, keys).join(df, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping only the left side's key columns."""
    if not keys:
        raise ValueError("a join needs at least one key")
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the most frequent keys in a sample. This affects the join strategy, never the result."""
    sample = df.select(*keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    counts = (
        sample.where(_estimate_row_bytes(sample) <= HOT_ENTRY_BYTES)
        .groupBy(*keys)
        .count()
    )
    return counts.orderBy(desc("count")).limit(HOT_KEYS).select(*keys)


def _estimate_row_bytes(df: DataFrame) -> Column:
    lengths = [
        f"zeroifnull(octet_length(string(`{name}`)))"
        for name, dtype in df.dtypes
        if dtype.startswith(VARIABLE_LENGTH_TYPES)
    ]
    return expr(" + ".join([f"{FIELD_BYTES * len(df.columns)}L", *lengths]))
