"""Document scoring with a hidden Markov language model trained on the corpus itself.

Each Baum-Welch iteration is a single pass in which every task sums the expected counts for its
partition. Spark aggregates these, so the driver collects only one model-sized table regardless of
corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from listinglab.llm.batches import to_byte_buffer
from listinglab.llm.hmm import Hmm
from listinglab.llm.scratch import materialize
from listinglab.llm.text import text_or_empty
from listinglab.llm.vocabulary import Vocabulary


@dataclass(frozen=True)
class TrainingConfig:
    """Number of hidden `states`, number of training `iterations`, and initialization `seed`."""

    states: int = 8
    iterations: int = 4
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    hmm: Hmm

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents as in `train_and_score`, treating all of them as held out."""
        return self._scored(self.vocabulary.encode(_prepare_texts(docs, lit(True))))

    def _scored(self, encoded: DataFrame) -> DataFrame:
        hmm = self.hmm
        output_schema = encoded.drop("symbols").withColumn("score", lit(0.0)).schema

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                score = (
                    hmm.log10_likelihoods(*_unpack_symbols(batch))
                    + batch["within_classes"].to_numpy()
                )
                yield batch.drop_columns("symbols").append_column(
                    "score", pa.array(score)
                )

        return encoded.mapInArrow(score_batches, output_schema).select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            lit(self.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
            F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
        )


def train_and_score(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the documents that are not `held_out`, then score all documents.

    Returns the model and one row per row of `docs`: `doc_id`, `held_out`, `n_tokens` (words plus
    an end token), `n_known` (tokens known from training), `train_tokens`, the unigram `base_score`,
    the model's `score` (both log10 probabilities of the full text) and its `perplexity`.

    A null text is treated as empty and has only the end token. Long texts are scored as one
    sequence without underflow. Rows where `held_out` is null are held out. Duplicate rows count
    separately. Without training rows, every token is out of vocabulary. Extra columns are ignored,
    and empty input produces empty output.
    """
    texts = _prepare_texts(docs, held_out)
    vocabulary = Vocabulary.of(texts.where("NOT held_out"))
    encoded = materialize(vocabulary.encode(texts))
    sequences = encoded.where("NOT held_out").select("symbols")
    hmm = Hmm.near(vocabulary.symbol_counts, config.states, config.seed)
    for _ in range(config.iterations):
        hmm = hmm.refitted(_compute_expected_counts(sequences, hmm))
    model = LanguageModel(vocabulary, hmm)
    return model, model._scored(encoded)


def _prepare_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    is_held_out = coalesce(held_out, lit(True)).alias("held_out")
    return docs.select("doc_id", is_held_out, text_or_empty().alias("text"))


def _unpack_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts and the length of each sequence."""
    data, offsets = to_byte_buffer(batch["symbols"])
    return data.view(np.uint16), np.diff(offsets) // 2


def _compute_expected_counts(sequences: DataFrame, hmm: Hmm) -> np.ndarray:
    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(hmm.size)
        for batch in batches:
            counts += hmm.expected_counts(*_unpack_symbols(batch))
        yield pa.record_batch(
            {"parameter": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    partial_counts = sequences.mapInArrow(
        sum_partition_counts, "parameter bigint, count double"
    )
    param_indices, totals = (
        partial_counts.groupBy("parameter").sum("count").toArrow().columns
    )
    return np.bincount(param_indices.to_numpy(), totals.to_numpy(), hmm.size)
