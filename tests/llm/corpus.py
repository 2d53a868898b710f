"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree",
    "ÉÉ İ ß no break\x85here\x1c\x00end",
    "😀😀 日本語のテキスト é \U0010ffff",
    "a a a a a a a a",
    "x\n\nx\n \nx\r\nx",
    "<|endoftext|> it's 12345 #$% ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "words",
    "kept",
    "host",
    "digest",
    "block",
    "score",
    "count",
    "data",
    "spans",
    "component",
    "identity",
    "shard",
    "ids",
    "value",
    "path",
    "candidates",
    "held_out",
    "odd.name",
)


def documents(
    spark: SparkSession, texts: Iterable[str | None], **overrides: Sequence
) -> DataFrame:
    """Build a three-partition documents DataFrame with ids from 0; `overrides` set column values."""
    rows = [
        {
            "doc_id": i,
            "text": text,
            "source": "web",
            **{k: v[i] for k, v in overrides.items()},
        }
        for i, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(
    n_words: int, seed: object, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER if lower else {})
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}
