"""Check training jobs' splits and metrics against pandas, and their accuracy on holdout data."""

import numpy as np
import pandas as pd
import pytest

from listinglab.market import DISTRICT_PRICE
from listinglab.models.fitting import fit
from listinglab.models.spec import PRICE_INPUTS, Settings
from listinglab.plans.training.attribution import feature_attribution
from listinglab.plans.training.design_choices import (
    DEEP_TREE_SETTINGS,
    INPUTS_WITH_DISTRICT_PRICE,
    encoding_comparison,
    feature_ablation,
    unified_vs_segmented,
)
from listinglab.plans.training.tuning import (
    REGULARIZATION_GRID,
    grid_search_cv,
    grid_search_district_price,
    grid_search_validation,
    regularization_comparison,
)
from listinglab.plans.training.validation import (
    boosting_loss_curve,
    monthly_backtest,
    out_of_time_settings,
    out_of_time_validation,
    seed_stability,
)
from listinglab.sources.schemas import LISTING_FEATURES_SCHEMA, to_ddl
from tests.models import by_hand
from tests.support import make_df, collect_by_key, write_source


@pytest.fixture(scope="module")
def priced(medium):
    listings = pd.read_parquet(f"{medium}/listing_features.parquet")
    listings["bucket"] = listings.id.map(lambda key: by_hand.bucket(key, 100))
    return listings.query("0 < surface < inf and 0 < price_usd < inf")


@pytest.fixture(scope="module")
def sales(priced):
    return priced[priced.operation_type == "Venta"]


@pytest.fixture
def prices_from(spark):
    """Return a function that fits on `train` only and predicts a price for each `holdout` row."""

    def fit_and_predict(train, holdout, settings=Settings.trial(), inputs=PRICE_INPUTS):
        schema = to_ddl({**LISTING_FEATURES_SCHEMA, DISTRICT_PRICE: "double"})
        train_df = make_df(spark, schema, train.to_dict("records"))
        [model] = by_hand.collect_models(
            fit(train_df, candidates=[settings], inputs=inputs)
        )
        return np.exp(by_hand.predict(model, holdout.to_dict("records")))

    return fit_and_predict


def with_district_prices(train, holdout):
    """Yield both splits with the district price target-encoded from the training rows only."""
    unit_price = train.price_usd / train.surface
    for split, excluded_value, excluded_count in (
        (train, unit_price, 1),
        (holdout, 0, 0),
    ):
        by_district = unit_price.groupby(train.district)
        total = split.district.map(by_district.sum())
        count = split.district.map(by_district.size())
        encoded_price = (total.fillna(0) - excluded_value + 10 * unit_price.mean()) / (
            count.fillna(0) - excluded_count + 10
        )
        yield split.assign(**{DISTRICT_PRICE: encoded_price})


def assert_score_statistics(scores, group_keys):
    for _, runs in scores.groupby(group_keys):
        assert runs.mean_r2.tolist() == pytest.approx([runs.r2.mean()] * len(runs))
        assert runs.std_r2.tolist() == pytest.approx([runs.r2.std(ddof=0)] * len(runs))


def test_out_of_time_validation(spark, medium, sales, prices_from, reported):
    predictions = out_of_time_validation(spark, medium).toPandas().set_index("id")
    month = sales.created_on.dt.strftime("%Y-%m")
    train = sales[month < "2020-02"]
    holdout = sales[month == "2020-02"]
    actual = predictions.loc[holdout.id]
    assert len(actual) == (predictions.operation_type == "Venta").sum()
    expected = prices_from(train, holdout, Settings())
    assert actual.predicted_price_usd.to_numpy() == pytest.approx(expected)
    assert actual.naive_price_usd.to_numpy() == pytest.approx(train.price_usd.mean())
    model_mape, naive_mape = (
        by_hand.mape_pct(actual.price_usd, actual[name]) for name in actual.columns[-2:]
    )
    assert model_mape < naive_mape / 2
    scores = {
        (r["operation_type"], r["split"]): r for r in reported("out_of_time_validation")
    }
    assert len(scores) == 4
    assert scores["Venta", "test"]["mape_pct"] == pytest.approx(model_mape)


def test_holdout_month_does_not_leak_into_training(spark, tmp_path, sales, prices_from):
    month = sales.created_on.dt.strftime("%Y-%m")
    inflated_sales = sales.assign(
        price_usd=sales.price_usd * np.where(month < "2020-02", 1, 1.1)
    )
    source = write_source(tmp_path, listing_features=inflated_sales.to_dict("records"))
    actual = collect_by_key(out_of_time_settings(spark, source), "setting")
    train, holdout = with_district_prices(
        sales[month < "2020-02"], inflated_sales[month == "2020-02"]
    )
    predicted = prices_from(
        train, holdout, Settings.trial(5, 3), INPUTS_WITH_DISTRICT_PRICE
    )
    row = actual["restrained"]
    assert (row["n_train"], row["n_test"]) == (len(train), len(holdout))
    assert row["mean_district_price"] == pytest.approx(holdout[DISTRICT_PRICE].mean())
    assert row["test_mape_pct"] == pytest.approx(
        by_hand.mape_pct(holdout.price_usd, predicted)
    )
    assert row["test_mape_pct"] < row["naive_mape_pct"]
    assert actual["default"]["train_r2"] > row["train_r2"] > 0


def test_district_price_is_encoded_out_of_fold(spark, medium, sales, prices_from):
    settings = Settings(3, 10, n_trees=5)
    scores = grid_search_district_price(spark, medium, candidates=[settings]).toPandas()
    assert_score_statistics(scores, "operation_type")
    row = scores.set_index(["operation_type", "fold"]).loc["Venta", 2]
    in_fold = sales.bucket % 5 == 2
    train, holdout = with_district_prices(sales[~in_fold], sales[in_fold])
    predicted = prices_from(
        train, pd.concat([train, holdout]), settings, INPUTS_WITH_DISTRICT_PRICE
    )
    assert row.mean_district_price == pytest.approx(holdout[DISTRICT_PRICE].mean())
    assert row.train_r2 == pytest.approx(
        by_hand.r2(train.price_usd, predicted[: row.n_train])
    )
    assert row.r2 == pytest.approx(
        by_hand.r2(holdout.price_usd, predicted[-row.n_valid :])
    )


def test_monthly_backtest(spark, medium, sales, prices_from):
    actual = collect_by_key(
        monthly_backtest(spark, medium).where("operation_type = 'Venta'"), "month"
    )
    months = sales.created_on.dt.to_period("M").dt.start_time.dt.date
    assert set(actual) == {month for month in months if (months < month).sum() >= 20}
    for month, row in actual.items():
        train = sales[months < month]
        holdout = sales[months == month]
        assert (row["n_train"], row["n_test"]) == (len(train), len(holdout))
        naive_mape = by_hand.mape_pct(holdout.price_usd, train.price_usd.mean())
        assert row["mape_pct"] < naive_mape == pytest.approx(row["naive_mape_pct"])
    assert row["r2"] == pytest.approx(
        by_hand.r2(holdout.price_usd, prices_from(train, holdout))
    )


def test_seed_stability(spark, medium, sales, prices_from):
    scores = seed_stability(spark, medium).toPandas()
    assert len(scores) == 10
    assert (scores.mape_pct < scores.naive_mape_pct).all()
    assert_score_statistics(scores, "operation_type")
    is_test = sales.id.map(lambda key: by_hand.bucket(key, 100, seed=3) < 20)
    row = scores.set_index(["operation_type", "seed"]).loc["Venta", 3]
    predicted = prices_from(sales[~is_test], sales[is_test])
    assert (row.n_train, row.n_test) == ((~is_test).sum(), is_test.sum())
    assert row.mape_pct == pytest.approx(
        by_hand.mape_pct(sales[is_test].price_usd, predicted)
    )


def test_boosting_loss_curve(spark, medium, sales, prices_from):
    curves = boosting_loss_curve(spark, medium).toPandas()
    curve = curves[curves.operation_type == "Venta"].set_index("n_trees").sort_index()
    train = sales[sales.bucket >= 20]
    holdout = sales[sales.bucket < 20]
    errors = np.log(
        prices_from(train, holdout, Settings(n_trees=100)) / holdout.price_usd
    )
    assert list(curve.index) == list(range(101))
    assert curve.train_rmse.diff().max() < 1e-12
    assert curve.start_rmse.to_numpy() == pytest.approx(np.std(np.log(train.price_usd)))
    assert (
        curve.test_rmse[0]
        > curve.test_rmse[100]
        == pytest.approx(np.sqrt(np.mean(errors**2)))
    )


def test_grid_search_cv(spark, medium, sales, prices_from):
    scores = grid_search_cv(spark, medium).toPandas()
    candidate_keys = ["operation_type", "max_depth", "min_leaf_rows"]
    assert len(scores) == 2 * 6 * 5
    assert_score_statistics(scores, candidate_keys)
    best_r2 = scores.groupby("operation_type").mean_r2.transform("max")
    assert (scores.chosen == (scores.mean_r2 == best_r2)).all()
    assert (best_r2 > 0).all()
    in_fold = sales.bucket % 5 == 2
    predicted = prices_from(sales[~in_fold], sales[in_fold], Settings.trial(5, 3))
    row = scores.set_index([*candidate_keys, "fold"]).loc["Venta", 5, 3, 2]
    assert (row.n_train, row.n_valid) == ((~in_fold).sum(), in_fold.sum())
    assert row.r2 == pytest.approx(by_hand.r2(sales[in_fold].price_usd, predicted))


def test_grid_search_validation(spark, medium, sales, prices_from):
    scores = grid_search_validation(spark, medium).toPandas()
    assert len(scores) == 2 * 32
    assert (scores.chosen == scores.test_mape_pct.notna()).all()
    sales_scores = scores[scores.operation_type == "Venta"]
    [best] = sales_scores[sales_scores.chosen].itertuples()
    assert best.naive_mape_pct > best.val_mape_pct == sales_scores.val_mape_pct.min()

    train = sales[sales.bucket >= 40]
    holdout = sales[sales.bucket < 40]
    settings = Settings.trial(best.max_depth, best.min_leaf_rows, best.subsample_pct)
    errors = 100 * abs(prices_from(train, holdout, settings) / holdout.price_usd - 1)
    is_test = holdout.bucket < 20
    assert (best.n_train, best.n_valid) == (len(train), (~is_test).sum())
    assert best.val_mape_pct == pytest.approx(errors[~is_test].mean())
    assert best.test_mape_pct == pytest.approx(errors[is_test].mean())


def test_regularization_comparison(spark, medium, sales, prices_from):
    scores_df = regularization_comparison(spark, medium).where(
        "operation_type = 'Venta'"
    )
    actual = collect_by_key(scores_df, "max_depth", "min_leaf_rows")
    assert max(actual, key=lambda candidate: actual[candidate]["r2_gap"]) == (6, 1)
    train = sales[sales.bucket >= 20]
    holdout = sales[sales.bucket < 20]
    predicted = prices_from(train, holdout, REGULARIZATION_GRID[3])
    assert actual[4, 10]["test_r2"] == pytest.approx(
        by_hand.r2(holdout.price_usd, predicted)
    )


def test_feature_ablation(spark, medium, sales, prices_from):
    scores = feature_ablation(spark, medium).toPandas()
    assert len(scores) == 2 * 3 * 5
    assert_score_statistics(scores, ["operation_type", "variant"])
    fold_scores = scores.query("operation_type == 'Venta' and fold == 0").set_index(
        "variant"
    )
    in_fold = sales.bucket % 5 == 0
    baseline_r2 = by_hand.r2(
        sales[in_fold].price_usd, prices_from(sales[~in_fold], sales[in_fold])
    )
    assert fold_scores.r2["without"] == pytest.approx(baseline_r2)
    assert fold_scores.mean_r2["without"] > 0
    assert fold_scores.r2.nunique() == 3
    assert set(fold_scores.n_valid) == {in_fold.sum()}


def test_unified_vs_segmented(spark, medium, sales, prices_from):
    actual = collect_by_key(
        unified_vs_segmented(spark, medium), "operation_type", "scope", "target"
    )
    train = sales[sales.bucket >= 20]
    holdout = sales[sales.bucket < 20]
    assert len(actual) == 8
    errors = abs(prices_from(train, holdout, DEEP_TREE_SETTINGS) - holdout.price_usd)
    assert actual["Venta", "segmented", "log"]["mae"] == pytest.approx(errors.mean())
    naive_mae = abs(train.price_usd.mean() - holdout.price_usd).mean()
    for (operation, _, _), row in actual.items():
        assert operation != "Venta" or row["mae"] < naive_mae == pytest.approx(
            row["naive_mae"]
        )
    rent_errors = [
        actual["Alquiler", scope, "raw"]["mae"] for scope in ("segmented", "unified")
    ]
    assert rent_errors == sorted(rent_errors)


def test_encoding_comparison(spark, medium, priced):
    actual = collect_by_key(encoding_comparison(spark, medium), "encoding")
    train = priced[priced.bucket >= 20]
    holdout = priced[priced.bucket < 20]
    n_categories = (
        priced[["district", "property_type", "operation_type"]].nunique().sum()
    )
    assert (actual["native"]["n_features"], actual["one_hot"]["n_features"]) == (
        4,
        n_categories + 1,
    )
    assert actual["native"]["mae"] != actual["one_hot"]["mae"]
    naive_mae = abs(train.price_usd.mean() - holdout.price_usd).mean()
    for row in actual.values():
        assert (row["n_train"], row["n_test"]) == (len(train), len(holdout))
        assert 2 * row["mae"] < naive_mae == pytest.approx(row["naive_mae"])


def test_attribution_selects_predictive_features(spark, tmp_path):
    rng, rows = np.random.default_rng(8), []
    for listing_id in range(1200):
        surface = rng.uniform(40, 200)
        district = int(rng.integers(3))
        noise = {
            "rooms": float(rng.integers(1, 6)),
            "property_type": f"t{rng.integers(3)}",
        }
        offer = {"price": 500 * surface * 1.5**district, "currency": "USD"}
        location = {"l2": "Quelmara", "l4": f"d{district}", "surface_total": surface}
        rows.append(
            {
                "id": str(listing_id),
                "operation_type": "Venta",
                **location,
                **offer,
                **noise,
            }
        )
    actual = collect_by_key(
        feature_attribution(spark, write_source(tmp_path, raw_listings=rows)), "feature"
    )
    assert {name for name, row in actual.items() if row["kept"]} == {
        "surface",
        "district",
    }
    assert sum(row["share"] for row in actual.values()) == pytest.approx(1)
    assert actual["lat"]["mean_abs_contribution"] == 0
    assert actual["lat"]["mape_kept_pct"] < 1.1 * actual["lat"]["mape_all_pct"] < 5


@pytest.mark.parametrize(
    "job",
    [monthly_backtest, boosting_loss_curve, feature_ablation, encoding_comparison],
)
def test_edge_case_rows_produce_finite_scores(spark, odd, job):
    scores = (
        job(spark, odd, settings=Settings(n_trees=5)).toPandas().select_dtypes("float")
    )
    assert len(scores) > 0
    assert not np.isinf(scores).any(axis=None)
    assert scores.notna().any().all()


def test_constant_prices_yield_null_r2_and_select_first_candidate(
    spark, tmp_path, sales
):
    rows = sales.head(40).assign(price_usd=0.1 + 0.2).to_dict("records")
    source = write_source(tmp_path, listing_features=rows)
    candidates = [Settings(3, n_trees=2), Settings(1, n_trees=2)]
    scores = grid_search_cv(spark, source, candidates=candidates).toPandas()
    assert scores[["r2", "mean_r2"]].isna().all(axis=None)
    assert (scores.chosen == (scores.max_depth == 3)).all()
