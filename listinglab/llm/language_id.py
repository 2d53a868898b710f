"""Hierarchical language identification: predict the family, then the language within it.

Families are classified with one-vs-rest linear SVMs. Within a family, where languages are similar,
each pair gets a one-vs-one SVM. MLlib trains the classifiers on hashed byte n-grams from a bounded
sample. Prediction is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from listinglab.llm.batches import lengths_to_offsets, lists
from listinglab.llm.language_machines import (
    HierarchicalClassifier,
    LinearClassifier,
    LanguageGroup,
    extract_ngram_features,
    split_text_batches,
)
from listinglab.llm.scratch import materialize
from listinglab.llm.text import text_or_empty, unpack_row, split_words
from listinglab.operators.lookup import join_lookup
from listinglab.operators.ordering import top_n_per_group
from listinglab.session import map_concurrently
from listinglab.sources.workspace import checkpoint

LETTER_PATTERN = r"\p{L}"
EXCERPT_WORDS = (2, 6)
DOCUMENTS_PER_TASK = 2_000

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}


def train_language_classifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    per_language: int = 1_000,
    max_languages: int = 500,
    reg_param: float = 0.03,
) -> HierarchicalClassifier:
    """Train on the `text` and `lang` of at most `per_language` sampled rows per language.

    Rows with a null `lang` or no letters are ignored. To bound the model size, raises `ValueError`
    if there are more than `max_languages` distinct labels.
    """
    labelled = docs.where(isnotnull("lang") & col("text").rlike(LETTER_PATTERN))
    sample = materialize(
        _sample_per_language(labelled.select("doc_id", "lang", "text"), per_language)
    )
    label_counts = dict(
        sample.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    groups = _group_by_family(sorted(label_counts), families)
    one_vs_rest = [
        (group, tuple(sorted(label_counts.keys() - group)))
        for group in groups
        if len(groups) > 1
    ]
    one_vs_one = [
        ((lang_a,), (lang_b,))
        for group in groups
        for lang_a, lang_b in combinations(group, 2)
    ]
    examples = _build_training_examples(
        sample, 1 + sum(label_counts.values()) // DOCUMENTS_PER_TASK
    )

    def fit_classifier(
        classes: tuple[LanguageGroup, LanguageGroup],
    ) -> LinearClassifier:
        positive, negative = classes
        train_df = examples.where(col("lang").isin(*positive, *negative))
        train_df = train_df.withColumn(
            "label", col("lang").isin(*positive).cast("double")
        )
        model = LinearSVC(regParam=reg_param, maxIter=25).fit(train_df)
        return LinearClassifier(
            positive, negative, model.coefficients.toArray(), model.intercept
        )

    classifiers = map_concurrently(
        docs.sparkSession, fit_classifier, one_vs_rest + one_vs_one
    )
    return HierarchicalClassifier(
        groups, classifiers[: len(one_vs_rest)], classifiers[len(one_vs_rest) :]
    )


def identify_languages(
    docs: DataFrame, model: HierarchicalClassifier, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` columns, `lang_pred` and a `score` from 0 to 1 for each row of `docs`.

    Predictions use only the full `text`. The score increases with the minimum margin at each of
    the two stages.

    Texts that are null or have no letters get 'und' with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. Duplicate rows get the same prediction. Output
    columns replace `carry` columns of the same name, and empty input produces empty output.
    """
    valid_text = when(text_or_empty().rlike(LETTER_PATTERN), col("text")).otherwise("")
    texts = docs.select(struct(*carry).alias("row"), valid_text.alias("text"))
    schema = (
        StructType([texts.schema["row"]]).add("lang", "string").add("score", "double")
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.record_batch(
                [batch["row"], *model.decide(batch["text"])], schema.names
            )

    predictions = texts.mapInArrow(predict_batches, schema)
    return unpack_row(predictions, lang_pred=col("lang"), score=col("score"))


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[LanguageGroup]:
    family_by_lang = {
        lang: members for members in families.values() for lang in members
    }
    groups = (
        tuple(x for x in languages if x in family_by_lang.get(lang, [lang]))
        for lang in languages
    )
    return list(dict.fromkeys(groups))


def _sample_per_language(labelled: DataFrame, per_language: int) -> DataFrame:
    """Sample each language's rows with the lowest hashes, prefiltering to reduce the shuffle."""
    sample_key = pmod(xxhash64("doc_id", "text"), lit(2**52)) / 2**52
    with_counts = join_lookup(
        labelled, labelled.groupBy("lang").count(), ["lang"]
    ).withColumn("draw", sample_key)
    candidates = with_counts.where(col("draw") * col("count") < 1.2 * per_language + 30)
    return top_n_per_group(candidates, ["lang"], ["draw"], per_language).select(
        "lang", "text"
    )


def _build_training_examples(sample: DataFrame, n_partitions: int) -> DataFrame:
    """Compute `features` for each text, and for excerpts so that training covers short texts."""
    words = split_words(col("text"))
    excerpts = (
        array_join(
            F.slice(words, 1 + pmod(F.hash("text", lit(n)), size(words)), n), " "
        )
        for n in EXCERPT_WORDS
    )
    ordered = sample.repartition(n_partitions).sortWithinPartitions("lang", "text")
    texts = ordered.withColumn("text", explode(array("text", *excerpts)))
    vector_type = to_arrow_type(VectorUDT())

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            features = extract_ngram_features(batch["text"])
            (rows, cols), (n_rows, n_features) = features.nonzero(), features.shape
            offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows))
            entries = lists(cols, offsets), lists(features[rows, cols], offsets)
            sparse_fields = [
                np.zeros(n_rows, np.int8),
                np.full(n_rows, n_features),
                *entries,
            ]
            arrays = [
                pa.array(values).cast(field.type)
                for values, field in zip(sparse_fields, vector_type)
            ]
            vectors = pa.StructArray.from_arrays(arrays, fields=list(vector_type))
            yield pa.record_batch({"lang": batch["lang"], "features": vectors})

    schema = StructType([sample.schema["lang"]]).add("features", VectorUDT())
    return checkpoint(
        texts.where(col("text").rlike(LETTER_PATTERN)).mapInArrow(
            featurize_batches, schema
        )
    )
