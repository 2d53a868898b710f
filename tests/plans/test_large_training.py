"""Check that training jobs split large groups across multiple Spark tasks."""

import pytest

from listinglab.models import fitting
from listinglab.models.spec import Settings
from listinglab.plans.training import (
    design_choices,
    release,
    retraining,
    tuning,
    validation,
)

PART = 20
STUMP_SETTINGS = Settings(1, 1, n_trees=1)
JOB_OPTIONS = {
    design_choices.unified_vs_segmented: {"settings": STUMP_SETTINGS},
    retraining.retrain_on_drift: {"settings": STUMP_SETTINGS},
    retraining.retrain_after_merge: {"settings": STUMP_SETTINGS},
    validation.monthly_backtest: {"settings": STUMP_SETTINGS},
    validation.out_of_time_settings: {},
    validation.out_of_time_validation: {"settings": STUMP_SETTINGS},
    validation.boosting_loss_curve: {"settings": STUMP_SETTINGS},
    release.export_price_models: {},
    design_choices.feature_ablation: {"settings": STUMP_SETTINGS, "folds": 2},
    release.train_price_models: {"settings": STUMP_SETTINGS},
    retraining.retrained_model_overview: {"settings": STUMP_SETTINGS},
    validation.seed_stability: {"settings": STUMP_SETTINGS, "seeds": (1, 2)},
    tuning.grid_search_cv: {"candidates": [STUMP_SETTINGS], "folds": 2},
    tuning.grid_search_district_price: {"candidates": [STUMP_SETTINGS], "folds": 2},
    tuning.regularization_comparison: {
        "candidates": [STUMP_SETTINGS, Settings(1, 1, 70, n_trees=1)]
    },
}


@pytest.mark.parametrize("job", JOB_OPTIONS, ids=lambda job: job.__name__)
def test_large_group_is_fitted_across_multiple_tasks(
    spark, small, monkeypatch, fitted_parts, job
):
    monkeypatch.setattr(fitting, "ROWS_PER_PART", PART)
    assert job(spark, small, **JOB_OPTIONS[job]).collect()
    assert max(map(len, fitted_parts)) > 2
    assert max(map(max, fitted_parts)) < 2 * PART
