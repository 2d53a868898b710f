import random

import pytest

from listinglab.llm.language_id import identify_languages, train_language_classifier
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_by_key, get_query_plan, records

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "sk en er de og hv æt",
    "nb": "sk en er de og kj øy",
    "sv": "sk en er de oc är ån",
    "es": "la os que ra do ñe ci",
    "pt": "la os que ra do ão nh",
    "xx": "日 本 語 の テ キ ス",
}


def generate_language_text(language, n_words, seed):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_labelled_documents(spark, languages, seed=0):
    texts = [
        generate_language_text(language, 30, seed + i)
        for i, language in enumerate(languages)
    ]
    return documents(spark, texts, lang=languages)


def collect_predictions(docs_df, model):
    rows_by_id = collect_by_key(identify_languages(docs_df, model), "doc_id")
    return [
        (rows_by_id[doc_id]["lang_pred"], rows_by_id[doc_id]["score"])
        for doc_id in sorted(rows_by_id)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_classifier(
        make_labelled_documents(spark, [*SYLLABLES, "da", "da"] * 60), per_language=50
    )


def test_trains_family_classifiers_and_one_vs_one_classifiers_within_families(model):
    assert model.families == [("da", "nb", "sv"), ("es", "pt"), ("xx",)]
    assert [classifier.ours for classifier in model.for_family] == model.families
    pairs = [classifier.ours + classifier.theirs for classifier in model.duels]
    assert pairs == [("da", "nb"), ("da", "sv"), ("nb", "sv"), ("es", "pt")]


def test_holdout_accuracy(spark, model):
    languages = [*SYLLABLES] * 50
    predictions = collect_predictions(
        make_labelled_documents(spark, languages, seed=1_000).drop("lang", "source"),
        model,
    )
    assert (
        sum(label == predicted for label, (predicted, _) in zip(languages, predictions))
        >= 297
    )
    assert all(0 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    long_text = f"{generate_language_text('es', 3_000, 1)} {generate_language_text('sv', 200_000, 2)}"
    predictions = collect_predictions(
        documents(spark, [long_text, generate_language_text("pt", 30, 3).upper()]),
        model,
    )
    assert [language for language, _ in predictions] == ["sv", "pt"]


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 3 = 15!", "😀 €"]
    assert collect_predictions(documents(spark, texts), model) == [("und", 0.0)] * len(
        texts
    )


def test_prediction_depends_only_on_text(spark, model):
    text = generate_language_text("nb", 3, 1)
    docs_df = documents(
        spark, [text, "日本", text, text], doc_id=[1, 2, 1, None], lang="abcd"
    )
    docs_df = with_conflicting_columns(docs_df).coalesce(1).checkpoint()
    predictions_df = identify_languages(docs_df, model, carry=["text", "score"])
    first_score, *other_scores = (
        row["score"] for row in records(predictions_df) if row["text"] == text
    )
    assert other_scores == pytest.approx([first_score, first_score])
    assert "Exchange" not in get_query_plan(predictions_df)


def test_training_on_single_language_or_empty_input(spark):
    docs_df = documents(
        spark, ["hola", "hello", None, "12"], lang=["es", None, "de", "fr"]
    )
    assert (
        collect_predictions(
            docs_df.where("doc_id < 2"), train_language_classifier(docs_df)
        )
        == [("es", 1.0)] * 2
    )
    empty_model = train_language_classifier(documents(spark, []))
    assert collect_predictions(docs_df, empty_model) == [("und", 0.0)] * 4
    assert collect_predictions(documents(spark, []), empty_model) == []


def test_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_classifier(
            make_labelled_documents(spark, [*SYLLABLES]), max_languages=2
        )
