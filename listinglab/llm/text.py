"""Tokenization, text hashing and row packing helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    unhex,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{NON_WHITESPACE_PATTERN}+"), 0)


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of `text`, truncated to 128 bits."""
    return unhex(substring(sha2(text, 256), 1, 32))


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the `pack_row` struct and append `result_cols`, replacing columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in result_cols.items()),
    )
