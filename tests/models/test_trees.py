"""Test tree fitting and traversal against row-by-row reference implementations."""

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from listinglab.models import forest, shapley
from listinglab.models.fitting import fit
from listinglab.models.forest import CompiledForest
from listinglab.models.spec import ModelInputs, Settings
from tests.models import by_hand
from tests.support import INF, make_df

NUMERIC, CATEGORICAL = ["size"], ["area", "kind"]
FEATURE_NAMES = [*NUMERIC, *CATEGORICAL]
INPUT_SCHEMA = pa.schema(
    {"size": pa.float64(), "area": pa.string(), "kind": pa.string()}
)
DEEP_TREE_SETTINGS = Settings(4, 2, n_trees=6)
UNSEEN_ROWS = [
    {"size": INF, "area": "unseen", "kind": "x"},
    {"size": -1.0, "area": "a", "kind": "X"},
    {"size": 3.5, "area": None, "kind": None},
]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    effects = {"a": 0.0, "b": 2.0, "c": -1.0, "d": 1.5, None: 0.7}
    rows = []
    for _ in range(400):
        size = rng.choice([None, *np.arange(1.0, 9)])
        area = rng.choice(list(effects))
        kind = str(rng.choice(["x", "y", "z"]))
        label = (
            effects[area] * (1 + (kind == "y"))
            + np.log(size or 20)
            + rng.normal(0, 0.3)
        )
        rows.append({"size": size, "area": area, "kind": kind, "label": label})
    return rows


def fit_arrow_model(spark, rows, settings) -> pa.StructScalar:
    schema = (
        "id int, size double, area string, kind string, label double, price_usd double"
    )
    train_df = make_df(
        spark, schema, [{"id": row_id, **row} for row_id, row in enumerate(rows)]
    )
    inputs = ModelInputs(tuple(NUMERIC), tuple(CATEGORICAL))
    models = fit(
        train_df.withColumn("all", lit(1)), ["all"], [settings], inputs, col("label")
    )
    [model] = by_hand.collect_models(models)
    categories_type = pa.struct(dict.fromkeys(CATEGORICAL, pa.list_(pa.string())))
    categories = pa.array([model["categories"]], categories_type)
    return (
        models.trees.toArrow()
        .append_column("categories", categories)
        .to_struct_array()[0]
    )


@pytest.fixture(scope="module")
def fitted(spark, rows):
    return cache(lambda settings: fit_arrow_model(spark, rows, settings))


def build_walker_and_bins(model, rows):
    compiled_forest = CompiledForest(model, NUMERIC, CATEGORICAL)
    return compiled_forest, compiled_forest.bins(
        pa.RecordBatch.from_pylist(rows, INPUT_SCHEMA).columns
    )


def enumerate_split_masks(rows, one_hot):
    masks = [
        np.array([(row["size"] or 0) < threshold for row in rows])
        for threshold in range(1, 9)
    ]
    for name in CATEGORICAL:
        values = {row[name] for row in rows}
        for subset_size in range(1, 2 if one_hot else len(values) + 1):
            for subset in combinations(values, subset_size):
                masks.append(np.array([row[name] in subset for row in rows]))
    return masks


@pytest.mark.parametrize(
    "settings",
    [
        Settings(1, 1, n_trees=8),
        Settings(3, 1, n_trees=8),
        Settings(2, 1, n_trees=8, learning_rate=0.5),
        Settings(3, 25, n_trees=8, one_hot=True),
    ],
)
def test_trees_match_exhaustive_search(fitted, rows, settings):
    labels = np.array([row["label"] for row in rows])
    expected = by_hand.reference_boosting_predictions(
        enumerate_split_masks(rows, settings.one_hot), labels, settings
    )
    assert by_hand.predict(fitted(settings).as_py(), rows) == pytest.approx(expected)


def test_depth_and_leaf_size_are_respected(fitted):
    nodes = fitted(Settings(3, 30, n_trees=20)).as_py()["nodes"]
    assert {node["tree"] for node in nodes} == set(range(20))
    assert 7 <= max(node["node"] for node in nodes) <= 14
    assert min(node["rows"] for node in nodes) >= 30


def test_each_tree_respects_subsample_rate_with_many_duplicates(spark, rows):
    skewed_rows = rows * 5 + rows[:1] * 1_000
    nodes = fit_arrow_model(
        spark, skewed_rows, Settings(1, subsample_pct=70, n_trees=20)
    ).as_py()["nodes"]
    sample_fractions = [
        node["rows"] / len(skewed_rows) for node in nodes if node["node"] == 0
    ]
    assert sample_fractions == pytest.approx([0.7] * 20, abs=0.03)
    assert len(set(sample_fractions)) > 10


@pytest.mark.parametrize("one_hot", [False, True])
def test_model_fitted_on_single_row_predicts_its_label(spark, one_hot):
    model = fit_arrow_model(
        spark, [{"label": 4.0, "kind": "x"}], Settings(n_trees=2, one_hot=one_hot)
    )
    compiled_forest, bins = build_walker_and_bins(model, UNSEEN_ROWS)
    assert compiled_forest.predict(bins).tolist() == [4.0] * len(UNSEEN_ROWS)


@pytest.mark.parametrize("remembered_cells", [0, 2**18])
def test_batch_scoring_matches_row_by_row_scoring(
    fitted, rows, monkeypatch, remembered_cells
):
    monkeypatch.setattr(forest, "MAX_REMEMBERED_CELLS", remembered_cells)
    model = fitted(DEEP_TREE_SETTINGS)
    compiled_forest, bins = build_walker_and_bins(model, rows + UNSEEN_ROWS)
    expected = by_hand.predict(model.as_py(), rows + UNSEEN_ROWS)
    for _ in range(2):
        assert compiled_forest.predict(bins) == pytest.approx(expected)
    assert compiled_forest.stages(bins)[:, -1] == pytest.approx(expected)
    assert set(compiled_forest.stages(bins)[:, 0]) == {model["base_score"].as_py()}


def test_predictions_are_independent_of_stored_node_order(fitted, rows):
    model = fitted(DEEP_TREE_SETTINGS)
    reversed_model = pa.scalar(
        {**model.as_py(), "nodes": model["nodes"].as_py()[::-1]}, model.type
    )
    compiled_forest, bins = build_walker_and_bins(reversed_model, rows)
    assert compiled_forest.predict(bins) == pytest.approx(
        by_hand.predict(model.as_py(), rows)
    )


def test_rejects_model_with_mismatched_features(fitted):
    with pytest.raises(ValueError, match="not among"):
        CompiledForest(fitted(DEEP_TREE_SETTINGS), NUMERIC, ["kind"])


def test_contributions_match_exact_shapley_values(fitted, rows):
    model = fitted(DEEP_TREE_SETTINGS)
    rows_to_explain = rows[:30] + UNSEEN_ROWS
    actual = shapley.contributions(*build_walker_and_bins(model, rows_to_explain))
    assert actual == pytest.approx(
        by_hand.shapley_values(model.as_py(), rows_to_explain, FEATURE_NAMES)
    )


@pytest.mark.parametrize(
    "wrong", [{"max_depth": 0}, {"min_leaf_rows": 0}, {"subsample_pct": 101}]
)
def test_rejects_invalid_boosting_params(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
