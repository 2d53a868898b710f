"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listinglab.session import (
    BROADCAST_THRESHOLD_BYTES,
    MAX_UNSLICED_ROWS,
    build_session,
)
from listinglab.sources.schemas import TABLE_SCHEMAS, to_ddl
from listinglab.sources.tables import Table

# Disable small-table optimizations so that tiny inputs exercise the distributed query plans.
DISTRIBUTED_PLAN_CONFIG = {
    BROADCAST_THRESHOLD_BYTES.key: "0",
    MAX_UNSLICED_ROWS.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

NAN, INF = math.nan, math.inf


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def start_session(base_dir: Path) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.broadcast.blockSize": "128k",
        # Disable the optimizing JIT compiler: it costs more than it saves on many tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_arrow_table(schema: str, rows: Sequence[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_rows(path: Path, table: str, rows: Sequence[Mapping | Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(to_ddl(TABLE_SCHEMAS[table]), rows), path)


def write_source(source_dir: Path, **tables: Sequence[Mapping | Sequence]) -> str:
    """Write input tables as Parquet and return the directory for use as a job source."""
    for name, rows in tables.items():
        write_rows(source_dir / f"{name}.parquet", name, rows)
    return str(source_dir)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict by unique key: a scalar for one column, otherwise a tuple."""
    rows = records(df)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(map(row.get, keys)): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is not unique"
    return by_key


def read_output_table(
    spark: SparkSession, output_dir: Path | str, name: str
) -> DataFrame:
    return Table(spark, f"{output_dir}/{name}").read()


def count_rows_per_write(output_dir: Path | str, name: str) -> list[int]:
    """Return the on-disk row count of each write to a table."""
    write_dirs = sorted(Path(output_dir, name).glob("0*"))
    return [
        sum(pq.read_metadata(file).num_rows for file in d.rglob("*.parquet"))
        for d in write_dirs
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def stopped_at(
    table: str, after_writes: int = 0, once_written: bool = False
) -> Iterator[None]:
    """Inject a failure into a write to `table` and assert that the block raises.

    The first `after_writes` writes succeed. The failure occurs just before the next write,
    or just after it if `once_written` is set.
    """
    original_write, write_attempts = Table._write, []

    def failing_write(self: Table, *args: object) -> dict:
        if self.path.endswith(f"/{table}"):
            write_attempts.append(self)
            if len(write_attempts) > after_writes:
                if once_written:
                    original_write(self, *args)
                raise InterruptedError("stopped by the test")
        return original_write(self, *args)

    with (
        mock.patch.object(Table, "_write", failing_write),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def run_sql(source: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(source, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows and column order match, ignoring row order and float rounding error."""
    actual, expected = (
        sorted(
            records(rows) if isinstance(rows, DataFrame) else rows, key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def _row_sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
