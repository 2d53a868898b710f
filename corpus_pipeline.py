"""Convert raw documents to token IDs: filter, deduplicate, mask secrets, mix, and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage consumes the previous stage's full output. Results are materialized as Parquet in the
shared directory, so losing an executor recomputes at most part of one stage. Each stage handles
null text, duplicate rows, extra columns and empty tables as documented by its operator.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    raise_error,
    size,
    when,
)

from listinglab.llm.bpe import ByteBpe
from listinglab.llm.jaccard import drop_near_duplicates
from listinglab.llm.mixing import mix_documents
from listinglab.llm.quality import drop_low_quality
from listinglab.llm.queries import PRODUCTION_MIX, read_documents
from listinglab.llm.scratch import materialize
from listinglab.llm.secret_scan import SecretScanner
from listinglab.llm.starter_findings import generate_synthetic_findings
from listinglab.reporting import log_metrics
from listinglab.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host where most documents fail."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any documents."""
    return _recompute_n_chars(
        SecretScanner.fit(generate_synthetic_findings(spark)).redact(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. Upsampled documents appear as repeated rows."""
    return _recompute_n_chars(mix_documents(docs, PRODUCTION_MIX))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into `ids`, failing if they do not decode to the original text."""
    encoded = ByteBpe.load().round_trip(docs, ["doc_id", "lang", "source", "text"])
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    error_message = concat_ws(
        " ", lit("the ids do not decode to the text of"), "doc_id"
    )
    ids = when(is_lossless, col("ids")).otherwise(raise_error(error_message))
    n_tokens = size("ids").cast("bigint")
    return encoded.select(
        "doc_id", "lang", "source", n_tokens.alias("n_tokens"), ids.alias("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        log_metrics(name, rows=docs.count())
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


if __name__ == "__main__":
    data, output = sys.argv[1:]
    run(build_session(), data).write.parquet(output)
