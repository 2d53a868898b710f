import numpy as np
import pytest
from pyspark.sql import functions as F

from listinglab.models import fitting, scoring
from listinglab.models.fitting import fit
from listinglab.models.spec import NAIVE, Settings
from listinglab.sources.schemas import LISTING_FEATURES_SCHEMA, to_ddl
from tests.models import by_hand
from tests.support import make_df, collect_by_key, get_query_plan

NOISE = 0.1
SMALL_MODEL_SETTINGS = Settings(n_trees=12, min_leaf_rows=5, max_depth=3)


@pytest.fixture(scope="module")
def rows():
    rng, rows = np.random.default_rng(6), []
    for listing_id in range(1500):
        operation = "Venta" if listing_id % 30 else "Alquiler"
        district = int(rng.integers(4))
        surface = float(rng.uniform(30, 300))
        price = 100 * surface * 1.5**district * np.exp(rng.normal(0, NOISE))
        listing = {
            "id": str(listing_id),
            "district": f"d{district}",
            "surface": surface,
        }
        rows.append(
            {
                **listing,
                "property_type": "Casa",
                "operation_type": operation,
                "price_usd": price,
            }
        )
    return rows


@pytest.fixture
def listings(spark, rows):
    return make_df(spark, to_ddl(LISTING_FEATURES_SCHEMA), rows)


def compute_log_rmse(models, listings):
    scored_df = models.predict(listings.where("operation_type = 'Venta'"))
    return scored_df.agg(
        F.expr("sqrt(avg(pow(prediction - ln(price_usd), 2)))")
    ).first()[0]


def test_each_group_is_scored_by_its_own_model(listings, rows):
    models = fit(listings)
    scored_df = models.predict(listings)
    assert "hashpartitioning" not in get_query_plan(scored_df)
    predictions = collect_by_key(scored_df, "id")
    for model in by_hand.collect_models(models):
        group_rows = [
            row for row in rows if row["operation_type"] == model["operation_type"]
        ]
        assert model["n_train"] == len(group_rows)
        assert model[NAIVE] == pytest.approx(
            np.mean([row["price_usd"] for row in group_rows])
        )
        actual = [predictions[row["id"]]["prediction"] for row in group_rows]
        assert actual == pytest.approx(by_hand.predict(model, group_rows))
    assert compute_log_rmse(models, listings) < 1.1 * NOISE


def test_model_is_independent_of_partitioning(listings):
    settings = [Settings(4, 2, subsample_pct=70, n_trees=5)]
    first, second = (fit(listings.repartition(n), candidates=settings) for n in (1, 7))
    assert compute_log_rmse(first, listings) == pytest.approx(
        compute_log_rmse(second, listings), rel=1e-9
    )


def make_sale_listings(spark, num_rows, district_expr, surface_expr, price_expr):
    columns = {
        "district": district_expr,
        "surface": surface_expr,
        "price_usd": price_expr,
    }
    aliased_exprs = (f"{expr} AS {name}" for name, expr in columns.items())
    literal_exprs = "'Casa' AS property_type", "'Venta' AS operation_type"
    return spark.range(num_rows).selectExpr("id", *aliased_exprs, *literal_exprs)


def test_distinguishes_high_cardinality_districts(spark):
    listings = make_sale_listings(
        spark, 30_000, "string(id % 3000)", "80D", "exp(pmod(hash(district), 8))"
    )
    models = fit(listings, candidates=[Settings(3, n_trees=3)])
    assert len(by_hand.collect_models(models)[0]["categories"]["district"]) == 3_000
    assert compute_log_rmse(models, listings) < 0.01


def test_distinguishes_closely_spaced_surface_values(spark):
    listings = make_sale_listings(
        spark, 4_000, "'a'", "128 + id / 250", "1000 * surface"
    )
    assert (
        compute_log_rmse(fit(listings, candidates=[SMALL_MODEL_SETTINGS]), listings)
        < 0.003
    )


def test_fits_with_unique_category_per_row(spark):
    listings = make_sale_listings(spark, 3, "string(id)", "80D", "exp(id)")
    assert (
        compute_log_rmse(
            fit(listings, candidates=[Settings(2, 1, n_trees=1)]), listings
        )
        < 1e-9
    )


@pytest.mark.parametrize("one_hot", [False, True])
def test_fits_model_across_multiple_partitions(listings, rows, monkeypatch, one_hot):
    monkeypatch.setattr(fitting, "ROWS_PER_PART", 400)
    sale_rows = [row for row in rows if row["operation_type"] == "Venta"]
    settings = Settings(3, 5, n_trees=20, one_hot=one_hot)
    models = fit(listings.where("operation_type = 'Venta'"), candidates=[settings])
    [model] = by_hand.collect_models(models)
    node_row_counts = {
        (node["tree"], node["node"]): node["rows"] for node in model["nodes"]
    }
    assert by_hand.count_node_visits(model, sale_rows) == node_row_counts
    assert min(node_row_counts.values()) >= 5
    assert model["n_features"] == (6 if one_hot else 3)
    assert compute_log_rmse(models, listings) < 1.3 * NOISE


def test_additional_candidates_do_not_rescan_source(spark, listings):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = listings.mapInArrow(count_rows, listings.schema)
    stump_settings = Settings(1, n_trees=2)
    fit(instrumented_df, candidates=[stump_settings])
    baseline_rows_read = rows_read.value
    fit(instrumented_df, candidates=[stump_settings] * 5)
    assert rows_read.value == 2 * baseline_rows_read


def test_separates_rows_without_matching_model(listings):
    models = fit(
        listings.where("operation_type = 'Venta'"), candidates=[SMALL_MODEL_SETTINGS]
    )
    assert (
        models.predict(listings).count(),
        models.without_model(listings).count(),
    ) == (1450, 50)


def test_rejects_models_too_large_to_broadcast(listings, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_BYTES", 1000)
    with pytest.raises(ValueError, match="too many"):
        fit(listings, candidates=[SMALL_MODEL_SETTINGS])
