"""Test that groups too large for one task are partitioned, and pre-aggregated if the trees are unaffected."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from listinglab.models import fitting
from listinglab.models.fitting import fit
from listinglab.models.spec import Settings
from tests.models import by_hand
from tests.models.test_fitting import compute_log_rmse, make_sale_listings
from tests.models.test_trees import enumerate_split_masks, fit_arrow_model


@pytest.fixture
def listings(spark):
    price_expr = "surface * (1 + int(district)) * (100 + pmod(hash(id), 5))"
    return make_sale_listings(
        spark, 3_000, "string(id % 4)", "50 + id / 20D", price_expr
    )


@pytest.mark.parametrize(
    "segment", ["0", "least(int(id) div 110, 2)"], ids=["one", "uneven"]
)
def test_encoded_rows_are_written_in_balanced_partitions(
    listings, monkeypatch, tmp_path, segment
):
    monkeypatch.setattr(fitting, "ROWS_PER_PART", 250)
    monkeypatch.setattr(fitting, "new_folder", lambda _: str(tmp_path / "coded"))
    fit(
        listings.withColumn("segment", expr(segment)),
        ["segment"],
        [Settings(1, n_trees=1)],
    )
    rows_per_task = Counter()
    for file in tmp_path.glob("coded/group=*/part-*.parquet"):
        task_id = file.name.split("-")[1]
        rows_per_task[task_id] += pq.read_metadata(file).num_rows
    assert rows_per_task.total() == 3_000
    assert max(rows_per_task.values()) < 300


def test_training_partitions_are_balanced_when_subsampling(
    listings, monkeypatch, fitted_parts
):
    monkeypatch.setattr(fitting, "ROWS_PER_PART", 500)
    fit(listings, candidates=[Settings(1, subsample_pct=70, n_trees=1)])
    [partition_sizes] = fitted_parts
    assert sum(partition_sizes) == 3_000
    assert max(partition_sizes) < 600


def test_wider_feature_vectors_use_more_partitions(spark, fitted_parts):
    listings = make_sale_listings(
        spark, 30_000, "string(id % 600)", "80D", "exp(id % 2)"
    )
    fit(
        listings,
        candidates=[
            Settings(1, n_trees=1, one_hot=one_hot) for one_hot in (False, True)
        ],
    )
    assert sorted((len(sizes), sum(sizes)) for sizes in fitted_parts) == [
        (1, 30_000),
        (2, 30_000),
    ]


def test_preaggregation_preserves_row_counts_and_uses_even_bins(
    listings, monkeypatch, fitted_parts
):
    monkeypatch.setattr(fitting, "ROWS_PER_PART", 500)
    [model] = by_hand.collect_models(fit(listings, candidates=[Settings(3, n_trees=2)]))
    [partition_sizes] = fitted_parts
    assert sum(partition_sizes) == 4 * 256
    assert max(partition_sizes) < 500
    node_row_counts = {
        (node["tree"], node["node"]): node["rows"] for node in model["nodes"]
    }
    assert (
        by_hand.count_node_visits(model, listings.toArrow().to_pylist())
        == node_row_counts
    )


@pytest.mark.parametrize(
    "settings",
    [
        Settings(3, 1, n_trees=4),
        Settings(3, 40, n_trees=4, one_hot=True),
        Settings(1, 300, n_trees=1),
    ],
)
def test_preaggregated_fit_matches_exhaustive_search(spark, monkeypatch, settings):
    monkeypatch.setattr(fitting, "ROWS_PER_PART", 50)
    rng, rows = np.random.default_rng(7), []
    effects = {"a": 0.0, "b": 2.0, "c": -1.0, None: 0.7}
    for _ in range(400):
        size = rng.choice([None, *np.arange(1.0, 9)])
        area = rng.choice(list(effects))
        kind = str(rng.choice(["x", "y"]))
        label = (
            effects[area] * (1 + (kind == "y"))
            + np.log(size or 20)
            + rng.normal(0, 0.3)
        )
        rows.append({"size": size, "area": area, "kind": kind, "label": label})
    labels = np.array([row["label"] for row in rows])
    expected = by_hand.reference_boosting_predictions(
        enumerate_split_masks(rows, settings.one_hot), labels, settings
    )
    assert by_hand.predict(
        fit_arrow_model(spark, rows, settings).as_py(), rows
    ) == pytest.approx(expected)


@pytest.mark.parametrize("subsample_pct", [70, 100])
def test_large_group_model_is_independent_of_partitioning(
    listings, monkeypatch, subsample_pct
):
    monkeypatch.setattr(fitting, "ROWS_PER_PART", 500)
    settings = [Settings(3, 2, subsample_pct, n_trees=2)]
    partitioned_dfs = listings.coalesce(1), listings.repartition(7, col("id") % 11)
    first, second = (
        compute_log_rmse(fit(df, candidates=settings), listings)
        for df in partitioned_dfs
    )
    assert first == pytest.approx(second, rel=1e-9)
