"""Output tables with atomic writes.

Overwriting a Parquet directory empties it first, so a concurrent read or a crash can expose an
incomplete table. Instead, each write goes to a new numbered directory and is committed once Spark
adds its `_SUCCESS` marker. Nothing is ever renamed or deleted. A table supports one writer at a time.

Incremental writes store only the changed rows. They are merged on read and compacted once enough
accumulate. Compaction includes an older write only if it is no larger than the newer ones combined,
so each row is rewritten a logarithmic number of times over the lifetime of the table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from listinglab.operators.lookup import null_safe_join
from listinglab.operators.versions import latest_per_key
from listinglab.sources import files
from listinglab.sources.workspace import observe_metrics, resolve_output_folder

# Directory name of a write: sequence number, kind and optional tag. The kinds are `full` (snapshot),
# `part` (append), `diff` (upsert) and `by_<key>` (replace rows by key).
WRITE_NAME = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|part|diff|by_\w+)(-(?P<tag>[\w.-]+))?"
)
FOLD_TAG = re.compile(r"fold\.(\d+)\.\d+")
WRITE_NUMBER = "_write_number"
MAX_UNMERGED_WRITES = 16
# A periodic manifest lists the earlier active writes, so readers do not have to check each one.
MANIFEST = "_manifest"
MANIFEST_END = "."
WRITES_PER_MANIFEST = 16


class _Write(NamedTuple):
    number: int
    kind: str
    tag: str
    path: str

    @property
    def since(self) -> int:
        """The first write number covered by this compaction, or the write's own number otherwise."""
        compaction_match = FOLD_TAG.fullmatch(self.tag)
        return int(compaction_match[1]) if compaction_match else self.number

    @property
    def has_manifest(self) -> bool:
        return self.since < self.number or self.number % WRITES_PER_MANIFEST == 0


class Table:
    """A table made up of the latest full snapshot plus any later appends and replacements by key.

    A write may carry a tag that identifies its unit of work, such as a micro-batch. Tagged writes
    are idempotent: an already committed tag is skipped, so an interrupted job can safely restart.

    Columns prefixed with '_' hold write metadata, such as the action applied to each row.
    They are stored with the data but excluded from `read`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format

    def version(self) -> int:
        """Return the number of the latest committed write, or 0 if there is none."""
        return next((write.number for write in self._done()), 0)

    def last_tag(self) -> str:
        """Return the tag of the latest committed write, or '' if there is none."""
        return next((write.tag for write in self._done()), "")

    def exists(self) -> bool:
        return self.version() > 0

    def has(self, tag: str | None) -> bool:
        """Return whether a write with this tag has been committed."""
        return bool(tag) and any(write.tag == tag for write in self._done(f"*-{tag}"))

    def read(self) -> DataFrame:
        """Read the table without metadata columns; an unwritten table with a declared schema is empty."""
        rows = self.read_with_notes()
        metadata_columns = [name for name in rows.columns if name.startswith("_")]
        return rows.drop(*metadata_columns) if metadata_columns else rows

    def read_with_notes(self) -> DataFrame:
        writes = self._current()
        if writes:
            return self._combine(writes)
        if self.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def appended_files(self) -> str:
        """Return a glob pattern for reading the appended rows as a stream.

        It also matches writes that failed just before committing, so the stream may see duplicates.
        """
        return f"{self.path}/????????-part*"

    def replace(
        self,
        rows: DataFrame,
        tag: str | None = None,
        *,
        partition_by: str | None = None,
        **figures: Column,
    ) -> dict:
        """Overwrite the table with `rows`. Returns the row count and the aggregates in `figures`.

        If `partition_by` is set, the output is partitioned by that column.
        """
        return self._write(rows, "full", tag, figures, partition_by)

    def append(
        self, rows: DataFrame, tag: str | None = None, **figures: Column
    ) -> dict:
        """Append `rows` to the table. Returns the row count and the aggregates in `figures`."""
        return self._write(rows, "part", tag, figures)

    def amend(self, rows: DataFrame, key: str) -> None:
        """Insert `rows`, replacing existing rows with the same `key`. Keys must be unique in `rows`."""
        self._write(rows, f"by_{key}", None, {})
        self._fold()

    def last_amendment(self) -> tuple[int, DataFrame] | None:
        """Return the number and rows of the latest non-compaction write, if it came from `amend`."""
        write = next(
            (write for write in self._done() if write.since == write.number), None
        )
        if write and write.kind.startswith("by_"):
            return write.number, self._scan([write.path])
        return None

    def superseded(self) -> list[str]:
        """Return the directories whose Parquet files are no longer read and can be expired.

        The second most recent write is retained because a job may still be using it. The directories
        themselves and their `_SUCCESS` markers must be kept: they record which tags were committed.
        """
        active, version = self._current(), self.version()
        return [
            w.path for w in self._begun() if w.number < version - 1 and w not in active
        ]

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        tag: str | None,
        figures: dict[str, Column],
        partition_by: str | None = None,
    ) -> dict:
        self.schema = rows.schema
        if self.has(tag):
            return dict.fromkeys(["rows", *figures], 0)
        number = next((write.number for write in self._begun()), 0) + 1
        name = "-".join(filter(None, [f"{number:08d}", kind, tag]))
        if not WRITE_NAME.fullmatch(name):
            raise ValueError(
                f"a tag may hold letters, digits, '.', '_' and '-', not {tag!r}"
            )
        observed_df, observation = observe_metrics(rows, **figures)
        writer = observed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        write = self._named(name)
        writer.save(write.path, self.file_format, partitionBy=partition_by)
        if write.has_manifest:
            earlier_names = (
                other.path.rpartition("/")[2] for other in self._current()[1:]
            )
            manifest = "\n".join([*earlier_names, MANIFEST_END])
            files.write_text_file(self.spark, f"{write.path}/{MANIFEST}", manifest)
        return observation.get

    def _fold(self, partition_by: str | None = None) -> None:
        active = self._current()
        if len(active) > MAX_UNMERGED_WRITES:
            sizes = [files.get_size_bytes(self.spark, write.path) for write in active]
            num_to_compact = 2
            while num_to_compact < len(active) and sizes[num_to_compact] <= sum(
                sizes[:num_to_compact]
            ):
                num_to_compact += 1
            since = (
                active[num_to_compact - 1].since if num_to_compact < len(active) else 0
            )
            tag = f"fold.{since}.{active[0].number}"
            self._write(
                self._combine(active[:num_to_compact]),
                active[0].kind,
                tag,
                {},
                partition_by,
            )

    def _combine(self, writes: list[_Write]) -> DataFrame:
        if any(write.kind == "diff" for write in writes):
            raise TypeError(
                f"{self.path} holds upserts, so only its KeyedTable can read it"
            )
        updates = [write for write in writes if write.kind.startswith("by_")]
        base_paths = [write.path for write in writes if write not in updates]
        if not updates:
            return self._scan(base_paths)
        key = [updates[0].kind.removeprefix("by_")]
        updates_df = self._merged(
            updates, lambda rows: latest_per_key(rows, key, [WRITE_NUMBER])
        )
        if not base_paths:
            return updates_df
        unchanged_df = null_safe_join(
            self._scan(base_paths), updates_df.select(key), key, "left_anti"
        )
        return unchanged_df.unionByName(updates_df, allowMissingColumns=True)

    def _merged(
        self, writes: list[_Write], merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if len(writes) == 1:
            return self._scan([writes[0].path])
        versioned_dfs = [
            self._scan([w.path]).withColumn(WRITE_NUMBER, lit(w.number)) for w in writes
        ]
        return merge(reduce(DataFrame.unionByName, versioned_dfs)).drop(WRITE_NUMBER)

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(paths, self.file_format, self.schema)

    def _current(self) -> list[_Write]:
        """Return the active writes that make up the table, newest first."""
        active, upper_bound = [], math.inf
        for write in self._begun():
            if write.number < upper_bound and self._is_done(write):
                active.append(write)
                upper_bound = write.since
                if write.kind == "full" or not upper_bound:
                    break
                if write.has_manifest:
                    manifest_entries = files.read_note(
                        self.spark, f"{write.path}/{MANIFEST}"
                    ).split()
                    if manifest_entries[-1:] == [MANIFEST_END]:
                        return [*active, *map(self._named, manifest_entries[:-1])]
        return active

    def _is_done(self, write: _Write) -> bool:
        return files.exists(self.spark, f"{write.path}/_SUCCESS")

    def _done(self, pattern: str = "*") -> Iterator[_Write]:
        return filter(self._is_done, self._begun(pattern))

    def _begun(self, pattern: str = "*") -> Iterator[_Write]:
        """Iterate over committed and uncommitted writes, newest first."""
        names = files.iter_matching_names(self.spark, f"{self.path}/{pattern}")
        return map(self._named, filter(WRITE_NAME.fullmatch, names))

    def _named(self, name: str) -> _Write:
        number, kind, tag = WRITE_NAME.fullmatch(name).group("number", "kind", "tag")
        return _Write(int(number), kind, tag or "", f"{self.path}/{name}")


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the incoming rows.

    `merge` reduces the rows of several writes, versioned by `WRITE_NUMBER`, to one row per key.
    Setting `partition_by` to a key column enables partition pruning for reads that filter on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        schema: StructType | str | None = None,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.merge = merge
        self.partition_by = partition_by

    def upsert(self, rows: DataFrame, tag: str | None = None) -> dict:
        """Upsert `rows`, which must have unique keys."""
        metrics = self._write(rows, "diff", tag, {}, self.partition_by)
        self._fold(self.partition_by)
        return metrics

    def _combine(self, writes: list[_Write]) -> DataFrame:
        return self._merged(writes, self.merge)


def output_table(spark: SparkSession, output_dir: str | None, name: str) -> Table:
    """Return the table `name` in a job's output directory."""
    return Table(spark, f"{resolve_output_folder(spark, output_dir)}/{name}")
