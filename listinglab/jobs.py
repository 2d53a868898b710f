"""Registry of the jobs exposed by the CLI, grouped by pipeline stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from listinglab.plans.features import categories, district_price, splits
from listinglab.plans.listings import cleaning, csv_export, reposts
from listinglab.plans.monitoring import drift, service
from listinglab.plans.profiling import prices, raw_export
from listinglab.plans.serving import current_market, predictions, requests
from listinglab.plans.store import catalog, history, ingest, offline, online, publishing
from listinglab.plans.training import (
    attribution,
    design_choices,
    rebuild,
    release,
    retraining,
    run_log,
    trials,
    tuning,
    validation,
)
from listinglab.streaming import access_log
from listinglab.streaming import listings as arriving_listings
from listinglab.streaming import predictions as arriving_predictions

Job = Callable[..., DataFrame]

STAGES: dict[str, tuple[Job, ...]] = {
    "Profile the data": (
        raw_export.null_report,
        raw_export.location_cardinality,
        raw_export.approx_column_cardinality,
        raw_export.category_value_counts,
        raw_export.top_districts,
        raw_export.surface_coverage,
        raw_export.surface_price_correlation,
        raw_export.feature_correlation,
        prices.price_statistics,
        prices.median_price_per_m2,
        prices.monthly_listing_counts,
        prices.target_bin_chi2,
        prices.target_leakage_audit,
        prices.smallest_district_listings,
    ),
    "Clean advertisements": (
        csv_export.ingest_listings_csv,
        cleaning.clean_listings,
        cleaning.cleaning_funnel,
        cleaning.price_bounds,
        cleaning.approx_price_bounds,
        cleaning.impute_coordinates,
        cleaning.tiny_surface_listings,
        reposts.dedup_reposts,
        reposts.repost_groups,
        reposts.duplicate_report,
        reposts.merge_raw_batch,
    ),
    "Build features and splits": (
        district_price.raw_to_features,
        district_price.build_features,
        district_price.kfold_target_encoding,
        district_price.out_of_time_encoding,
        district_price.district_price_lookup,
        district_price.smoothing_comparison,
        categories.category_dictionary,
        categories.one_hot_features,
        categories.unseen_categories,
        splits.split_train_test,
        splits.split_three_way,
        splits.split_stratified_by_price,
        splits.kfold_assignment,
        splits.district_split_check,
    ),
    "Keep the feature store": (
        offline.feature_constraint_report,
        offline.replace_feature_table,
        offline.upsert_feature_rows,
        ingest.ingest_new_listings,
        catalog.upsert_feature_catalog,
        online.materialize_online_store,
        online.online_lookup,
        history.point_in_time_join,
        history.point_in_time_join_ttl,
        history.store_consistency,
        publishing.publish_feature_store,
        publishing.audit_written_stores,
    ),
    "Validate and tune models": (
        validation.naive_baseline,
        validation.out_of_time_validation,
        validation.out_of_time_settings,
        validation.monthly_backtest,
        validation.seed_stability,
        validation.boosting_loss_curve,
        tuning.grid_search_cv,
        tuning.grid_search_district_price,
        tuning.grid_search_validation,
        tuning.regularization_comparison,
        design_choices.feature_ablation,
        design_choices.unified_vs_segmented,
        design_choices.encoding_comparison,
        attribution.feature_attribution,
        trials.regression_metrics,
        trials.overfit_gap,
        trials.cv_summary,
        trials.best_config,
        trials.baseline_verdict,
        trials.prediction_parity,
    ),
    "Release models": (
        release.train_price_models,
        release.export_price_models,
        retraining.retrain_after_merge,
        retraining.retrain_on_drift,
        retraining.retrained_model_overview,
        rebuild.full_rebuild,
        run_log.register_model_runs,
        run_log.latest_model_metrics,
    ),
    "Serve prices": (
        requests.validate_requests,
        predictions.serve_predictions,
        predictions.recent_predictions,
        predictions.encode_model_inputs,
        predictions.compare_model_versions,
        current_market.price_gap_report,
        current_market.current_market_drift,
    ),
    "Monitor drift and the service": (
        drift.drift_report,
        drift.drift_numeric,
        drift.drift_categorical,
        drift.drift_by_week,
        drift.approx_drift_numeric,
        service.monitoring_summary,
        service.request_error_rates,
        service.latency_histogram,
        service.request_counter_series,
        service.approx_latency_quantiles,
        service.served_version_summary,
    ),
    "Follow streams": (
        arriving_listings.stream_clean_new_listings,
        arriving_listings.stream_materialize_incremental,
        arriving_predictions.stream_serve_predictions,
        arriving_predictions.stream_drift_monitor,
        access_log.stream_dedup_requests,
        access_log.stream_request_metrics,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in STAGES.values() for job in jobs}
