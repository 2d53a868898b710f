"""Queries that run each corpus operator with production settings on a full table in `sf_dir`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from listinglab.llm.bpe import ByteBpe
from listinglab.llm.embedding_dedup import cluster_embeddings
from listinglab.llm.jaccard import cluster_near_duplicates
from listinglab.llm.language_id import identify_languages, train_language_classifier
from listinglab.llm.language_model import train_and_score
from listinglab.llm.mixing import MixConfig, plan_mix
from listinglab.llm.quality import evaluate_quality
from listinglab.llm.secret_scan import SecretScanner
from listinglab.llm.starter_findings import generate_synthetic_findings
from listinglab.llm.suffix_dedup import remove_duplicate_substrings

PRODUCTION_MIX = MixConfig(weights=(1, 2, 3), max_epochs=3)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold`. Uses CRC32 so any tool can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how many words to sample from each document, with source weights cycling 1, 2, 3."""
    return plan_mix(read_documents(spark, sf_dir), PRODUCTION_MIX)


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity over five-word shingles."""
    return cluster_near_duplicates(read_documents(spark, sf_dir))


def masked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the detected credentials and redacted text of each document."""
    return SecretScanner.fit(generate_synthetic_findings(spark)).scan(
        read_documents(spark, sf_dir)
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 75% of the documents."""
    docs = read_documents(spark, sf_dir).withColumn("held_out", in_fold(2, 4))
    model = train_language_classifier(docs.where("NOT held_out"))
    return identify_languages(docs, model, carry=["doc_id", "held_out"])


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the checks."""
    return evaluate_quality(read_documents(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result per document."""
    return remove_duplicate_substrings(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's links and cluster at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the documents."""
    return train_and_score(read_documents(spark, sf_dir), held_out=in_fold(0, 10))[1]


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return (
        ByteBpe.load()
        .round_trip(read_documents(spark, sf_dir))
        .select(
            "doc_id",
            size("ids").cast("bigint").alias("n_tokens"),
            sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )
