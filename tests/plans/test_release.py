"""Tests for model training, registration, export and retraining, including reruns and restarts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from listinglab.functions.hashing import stable_bucket
from listinglab.market import DISTRICT_PRICE
from listinglab.models import exports
from listinglab.models.evaluation import RUN_METRICS
from listinglab.models.exports import ExportStore, ParityError
from listinglab.models.registry import ModelRegistry
from listinglab.models.spec import Settings
from listinglab.plans.features.sql import RAW_TO_FEATURES
from listinglab.plans.serving.predictions import (
    compare_model_versions,
    serve_predictions,
)
from listinglab.plans.store.history import point_in_time_join
from listinglab.plans.store.online import online_lookup
from listinglab.plans.store.sql import INGEST_NEW_LISTINGS
from listinglab.plans.training.rebuild import full_rebuild
from listinglab.plans.training.release import export_price_models, train_price_models
from listinglab.plans.training.retraining import (
    retrain_after_merge,
    retrain_on_drift,
    retrained_model_overview,
)
from listinglab.plans.training.run_log import latest_model_metrics, register_model_runs
from listinglab.plans.training.trials import prediction_parity
from listinglab.sources.readers import read_table, with_table_overrides
from tests.models import by_hand
from tests.support import (
    assert_same_rows,
    collect_by_key,
    records,
    run_sql,
    stopped_at,
    read_output_table,
    write_rows,
    write_source,
)

SMALL_MODEL_SETTINGS = Settings(n_trees=3)


def read_registered_versions(spark, model_dir):
    runs = records(ModelRegistry(spark, model_dir).runs())
    return sorted((run["operation_type"], run["version"]) for run in runs)


def split(pdf, operation):
    """Return the train and test rows for one operation type."""
    pdf = pdf[
        (pdf.operation_type == operation) & (pdf.surface > 0) & (pdf.price_usd > 0)
    ]
    is_test = pdf.id.map(lambda key: by_hand.bucket(key, 100) < 20)
    return pdf[~is_test], pdf[is_test]


def read_saved_models(spark, model_dir):
    models = by_hand.collect_models(ModelRegistry(spark, model_dir).load())
    return {(model["operation_type"], model["version"]): model for model in models}


def predict_reference_prices(model, pdf):
    return np.exp(by_hand.predict(model, pdf.to_dict("records")))


def test_logged_metrics_match_saved_model(spark, medium, out):
    scores = collect_by_key(train_price_models(spark, medium, out), "operation_type")
    listings = pd.read_parquet(f"{medium}/listing_features.parquet")
    assert set(scores) == {"Venta", "Alquiler"}
    for run in records(read_output_table(spark, out, "models")):
        train, test = split(listings, run["operation_type"])
        model = read_saved_models(spark, out)[run["operation_type"], 1]
        train_pred = predict_reference_prices(model, train)
        test_pred = predict_reference_prices(model, test)
        expected = {
            "train_r2": by_hand.r2(train.price_usd, train_pred),
            "train_mape_pct": by_hand.mape_pct(train.price_usd, train_pred),
            "test_r2": by_hand.r2(test.price_usd, test_pred),
            "test_rmse": np.sqrt(np.mean((test_pred - test.price_usd) ** 2)),
            "test_mae": np.mean(abs(test_pred - test.price_usd)),
            "test_mape_pct": by_hand.mape_pct(test.price_usd, test_pred),
            "naive_mean_mape_pct": by_hand.mape_pct(
                test.price_usd, train.price_usd.mean()
            ),
        }
        expected["r2_gap"] = expected["train_r2"] - expected["test_r2"]
        row = scores[run["operation_type"]]
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        assert {name: row[name] for name in RUN_METRICS} == pytest.approx(expected)
        assert dict(run["metrics"]) == pytest.approx(expected)
        assert (
            dict(run["params"]).items()
            >= {"max_depth": "2", "min_leaf_rows": "20"}.items()
        )
        assert (
            row["test_r2"] > 0 and row["test_mape_pct"] < row["naive_mean_mape_pct"] / 2
        )


def test_export_uses_sorted_category_codes_and_matches_saved_model(spark, odd, out):
    parity_by_id = collect_by_key(
        export_price_models(spark, odd, out).where("operation_type = 'Venta'"), "id"
    )
    listings = pd.read_parquet(f"{odd}/listing_features.parquet")
    train, test = split(
        listings[np.isfinite(listings.surface + listings.price_usd)], "Venta"
    )
    codes = {name: code for code, name in enumerate(sorted(set(train.district)))}
    model = read_saved_models(spark, out)["Venta", 1]
    assert set(parity_by_id) == set(test.id)
    assert set(test.district) - set(codes)
    for row, expected in zip(
        test.itertuples(), by_hand.predict(model, test.to_dict("records"))
    ):
        actual = parity_by_id[row.id]
        assert (actual["district_code"], actual["matches"]) == (
            codes.get(row.district),
            True,
        )
        assert actual["log_prediction"] == pytest.approx(expected)
        assert actual["exported_log_prediction"] == pytest.approx(expected, abs=1e-5)


def test_parity_failure_keeps_previous_export_in_service(
    spark, small, out, monkeypatch
):
    train_price_models(spark, small, out, settings=SMALL_MODEL_SETTINGS)
    export_price_models(spark, small, out)
    train_price_models(spark, small, out, settings=Settings(n_trees=10))
    assert read_registered_versions(spark, out) == [
        ("Alquiler", 1),
        ("Alquiler", 2),
        ("Venta", 1),
        ("Venta", 2),
    ]

    original_slimmed = exports._slimmed
    shifted_score = expr("base_score + int(operation_type = 'Venta')")
    monkeypatch.setattr(
        exports,
        "_slimmed",
        lambda *args: original_slimmed(*args).withColumn("base_score", shifted_score),
    )
    with pytest.raises(ParityError, match="Venta"):
        export_price_models(spark, small, out)

    predictions = pd.DataFrame(records(serve_predictions(spark, small, model_dir=out)))
    saved_models = read_saved_models(spark, out)
    for operation, version in (("Venta", 1), ("Alquiler", 2)):
        operation_rows = predictions[predictions.operation_type == operation]
        expected = predict_reference_prices(
            saved_models[operation, version], operation_rows
        )
        assert set(operation_rows.model_version) == {str(version)}
        assert operation_rows.predicted_price_usd.to_numpy() == pytest.approx(
            expected, rel=1e-5
        )


def test_retraining_is_resumable_and_idempotent(spark, medium, out):
    with stopped_at("models", after_writes=1):
        retrain_after_merge(spark, medium, out)
    scores_df = retrain_after_merge(spark, medium, out)
    scores = collect_by_key(scores_df, "operation_type", "version")
    batch_df = read_table(spark, medium, "new_listings")
    repartitioned_source = with_table_overrides(
        medium, new_listings=batch_df.repartition(3)
    )
    assert_same_rows(
        retrain_after_merge(spark, repartitioned_source, out), list(scores.values())
    )
    assert read_registered_versions(spark, out) == sorted(scores)
    latest_metrics = records(
        latest_model_metrics(spark, {"model_runs": f"{out}/models"})
    )
    assert {(row["version"], row["metric"]) for row in latest_metrics} == {
        (2, name) for name in RUN_METRICS
    }

    old_train, _ = split(pd.read_parquet(f"{medium}/listing_features.parquet"), "Venta")
    new_train, test = split(pd.DataFrame(run_sql(medium, INGEST_NEW_LISTINGS)), "Venta")
    test = test[test.origin == "new"]
    saved_models = read_saved_models(spark, out)
    for version, train in ((1, old_train), (2, new_train)):
        row = scores["Venta", version]
        test_pred = predict_reference_prices(saved_models["Venta", version], test)
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        assert row["mape_pct"] == pytest.approx(
            by_hand.mape_pct(test.price_usd, test_pred)
        )
        baseline_mape = by_hand.mape_pct(test.price_usd, train.price_usd.mean())
        assert row["mape_pct"] < baseline_mape == pytest.approx(row["naive_mape_pct"])
    comparison = records(compare_model_versions(spark, medium, model_dir=out))
    assert {(row["version"], row["is_latest"]) for row in comparison} == {
        (1, False),
        (2, True),
    }


def test_retrains_only_drifted_operation_type_once(spark, small, tmp_path, out):
    requests = records(read_table(spark, small, "listing_features").drop("id"))
    for request in requests:
        if request["operation_type"] == "Alquiler":
            request.update(surface=3 * request["surface"], district="Elsewhere")
    write_rows(tmp_path / "logs.parquet", "prediction_logs", requests)
    source = with_table_overrides(small, prediction_logs=str(tmp_path / "logs.parquet"))

    below_threshold = records(retrain_on_drift(spark, source, out, threshold=100))
    assert [row["retrained"] for row in below_threshold] == [False, False]
    assert read_registered_versions(spark, out) == []
    for _ in range(2):
        actual = collect_by_key(retrain_on_drift(spark, source, out), "operation_type")
        assert read_registered_versions(spark, out) == [("Alquiler", 1)]
    assert (actual["Venta"]["retrained"], actual["Alquiler"]["retrained"]) == (
        False,
        True,
    )
    assert actual["Alquiler"]["drifted_features"] == "district,surface"


def test_rebuild_resumes_after_interruptions(spark, small, out, reported):
    for table in ("features", "online_features", "alquiler_categories"):
        with stopped_at(table):
            full_rebuild(spark, small, out)
    summary = collect_by_key(full_rebuild(spark, small, out), "operation_type")
    assert collect_by_key(full_rebuild(spark, small, out), "operation_type") == summary
    assert len(reported("clean_listings")) == len(reported("build_features")) == 1
    assert read_registered_versions(spark, out) == [("Alquiler", 1), ("Venta", 1)]
    assert ExportStore(spark, out).models.read().count() == 2
    assert sorted(ExportStore(spark, out).load().labels("operation_type")) == [
        "Alquiler",
        "Venta",
    ]
    assert read_output_table(spark, out, "feature_catalog").count() > 0

    features = pd.DataFrame(run_sql(small, RAW_TO_FEATURES))
    assert read_output_table(spark, out, "set_aside").count() == len(features) - len(
        features.dropna()
    )
    for operation, row in summary.items():
        operation_rows = features[features.operation_type == operation]
        online_count = (
            operation_rows.dropna().created_on.between("2019-01-01", "2020-04-01").sum()
        )
        counts = row["n_listings"], row["n_features"], row["n_online"]
        assert counts == (
            len(operation_rows),
            len(operation_rows.dropna()),
            online_count,
        )
        assert (row["model_version"], row["export_matches"]) == (1, True)
        assert row["test_mape_pct"] > 0

    features_df = read_output_table(spark, out, "features").dropna()
    lookup_source = {
        "entity_rows": features_df.withColumnRenamed("created_on", "event_timestamp")
    }
    for lookup in (online_lookup, point_in_time_join):
        result_df = lookup(
            spark, lookup_source, features=[DISTRICT_PRICE], store_dir=out
        )
        assert_same_rows(
            result_df.select("id", DISTRICT_PRICE),
            features_df.select("id", DISTRICT_PRICE),
        )


def test_overview_reports_retrained_version_and_retains_original(spark, small, out):
    overview = records(
        retrained_model_overview(spark, small, out, settings=SMALL_MODEL_SETTINGS)
    )
    assert_same_rows(retrained_model_overview(spark, {}, out, train=False), overview)
    listings = pd.read_parquet(f"{small}/listing_features.parquet")
    saved_models = read_saved_models(spark, out)
    assert len(overview) == 2
    for row in overview:
        train, test = split(listings, row["operation_type"])
        model_v1, model_v2 = (
            saved_models[row["operation_type"], version] for version in (1, 2)
        )
        assert (model_v1["n_train"], row["version"]) == (
            (train.created_on < "2020-02-01").sum(),
            2,
        )
        assert row["test_mae"] == pytest.approx(
            np.mean(abs(predict_reference_prices(model_v2, test) - test.price_usd))
        )


def test_training_from_history_uses_point_in_time_features(spark, small, out):
    listings_df = read_table(spark, small, "listing_features")
    labels_df = listings_df.withColumnRenamed("created_on", "event_timestamp")
    future_cols = {
        "created_on": expr("created_on + INTERVAL 1 SECOND"),
        "district": lit("Future"),
    }
    source = {
        "entity_rows": labels_df,
        "feature_updates": listings_df.union(listings_df.withColumns(future_cols)),
    }
    assert_same_rows(
        train_price_models(
            spark, source, out, from_history=True, settings=SMALL_MODEL_SETTINGS
        ),
        train_price_models(spark, small, settings=SMALL_MODEL_SETTINGS),
    )


def test_holdout_prices_do_not_leak_into_training(spark, small, out):
    listings_df = read_table(spark, small, "listing_features")
    factor = when(stable_bucket("id", 100) < 20, 9).otherwise(1)
    for df in (
        listings_df,
        listings_df.withColumn("price_usd", factor * col("price_usd")),
    ):
        train_price_models(
            spark, {"listing_features": df}, out, settings=SMALL_MODEL_SETTINGS
        )
    saved_models = read_saved_models(spark, out)
    assert saved_models["Venta", 1]["nodes"] == saved_models["Venta", 2]["nodes"]


def test_rebuild_skips_training_on_too_few_rows_and_can_revert_region(
    spark, tmp_path, out
):
    listing_fields = {"l2": "Quelmara", "l4": "Centre", "price": 5.0, "currency": "USD"}
    metadata = {
        "operation_type": "Venta",
        "property_type": "Casa",
        "created_on": "2020-01-01",
    }
    rows = [
        {"id": str(n), "surface_total": 20.0 + n, **listing_fields, **metadata}
        for n in range(19)
    ]
    source = write_source(tmp_path / "in", raw_listings=rows, catalog_loads=[])
    for region, row_count in (("Quelmara", 19), ("Nowhere", 0), ("Quelmara", 19)):
        assert full_rebuild(spark, source, out, region=region).collect() == [
            ("Venta", row_count, row_count, row_count, None, None, None),
            ("Alquiler", 0, 0, 0, None, None, None),
        ]
    with pytest.raises(FileNotFoundError, match="in service"):
        ExportStore(spark, out).load()


def test_run_registration_is_idempotent(spark, small, out):
    first_df = register_model_runs(spark, small, out)
    rerun_df = register_model_runs(spark, small, out)
    assert not first_df.where("newly_registered").isEmpty()
    assert_same_rows(rerun_df, first_df.withColumn("newly_registered", lit(False)))
    assert (
        dict(read_output_table(spark, out, "run_registry").dtypes)["metrics"]
        == "map<string,double>"
    )


def test_strict_parity_check_raises_after_writing_report(spark, tmp_path, out):
    predictions = [("a", "Venta", "deep", 0, "test", 100.0, 4.6, 4.7)]
    with pytest.raises(ParityError):
        prediction_parity(
            spark,
            write_source(tmp_path, trial_predictions=predictions),
            out,
            strict=True,
        )
    assert (
        records(read_output_table(spark, out, "parity_report"))[0]["n_mismatches"] == 1
    )
