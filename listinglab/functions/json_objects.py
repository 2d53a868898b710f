"""Strict JSON object parsing, with no type coercion and no extra content allowed."""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

JSON_OBJECT_PATTERN = r"(?s)\A\s*\{.*\}\s*\z"


def with_json_object(
    df: DataFrame, json_col: str, output_col: str, fields: Sequence[str]
) -> DataFrame:
    """Parse `json_col` into `output_col`, yielding null unless it is exactly one JSON object.

    Spark's parser rejects some valid objects: those with duplicate keys, very long keys or
    numbers, or very deep nesting. Rejected strings fall back to a batched Arrow UDF, which
    extracts only the requested `fields`.
    """
    is_candidate = col(json_col).rlike(JSON_OBJECT_PATTERN)
    parsed_df = df.withColumn(
        output_col, when(is_candidate, _parse_strict_json(col(json_col)))
    )
    rejected_json = when(isnull(output_col) & is_candidate, col(json_col))
    fallback_df = parsed_df.withColumn(
        "_reduced", _project_scalar_fields(rejected_json, fields)
    )
    return fallback_df.withColumn(
        output_col, coalesce(output_col, try_parse_json("_reduced"))
    ).drop("_reduced")


def _parse_strict_json(text: Column) -> Column:
    """Parse `text` as the first element of a variant array; null if invalid or it has trailing data.

    Spark's parser stops at the end of the first value. To detect trailing data, the array's second
    element is a sentinel: the hash of the input, which the input itself cannot spoof.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))

    def has_valid_sentinel(parsed: Column) -> Column:
        return try_variant_get(parsed, "$[1]", "bigint") == sentinel

    validated = F.filter(array(try_parse_json(wrapped_json)), has_valid_sentinel)
    return get(validated, 0)


def _project_scalar_fields(text: Column, fields: Sequence[str]) -> Column:
    """Extract the `fields` that are strings or numbers, serialized as a one-object JSON array."""

    def serialize_scalar(value: str | float) -> str:
        return (
            json.dumps(value)
            if isinstance(value, str)
            else repr(value).replace("inf", "1e999")
        )

    def project_record(payload: str) -> str | None:
        try:
            # `int` raises on non-standard JSON constants such as NaN.
            record = json.loads(payload, parse_int=float, parse_constant=int)
        except (ValueError, RecursionError):
            return None
        scalar_fields = (
            name for name in fields if isinstance(record.get(name), str | float)
        )
        return (
            "[{"
            + ",".join(
                f"{json.dumps(n)}:{serialize_scalar(record[n])}" for n in scalar_fields
            )
            + "}]"
        )

    def project_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [payload and project_record(payload) for payload in payloads.to_pylist()],
            pa.string(),
        )

    return arrow_udf(project_batch, "string")(text)


def json_string(parsed_col: str, field: str) -> Column:
    """Return a top-level field of a parsed object if it is a JSON string, otherwise null."""
    # Any JSON value can be cast to string, but only JSON strings can be cast to binary.
    return try_variant_get(parsed_col, f"$[0].{field}", "binary").cast("string")


def json_number(parsed_col: str, field: str) -> Column:
    """Return a top-level field of a parsed object if it is a JSON number, otherwise null."""
    number, text = (
        try_variant_get(parsed_col, f"$[0].{field}", dtype)
        for dtype in ("double", "string")
    )
    # Exclude booleans and numeric strings, which also cast to double.
    is_number = json_string(parsed_col, field).isNull() & ~text.isin("true", "false")
    return when(is_number, number)
