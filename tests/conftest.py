from __future__ import annotations

import logging

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import spark_partition_id

from listinglab.reporting import LOGGER
from listinglab.session import configured
from tests.odd_tables import write_edge_case_tables
from tests.support import DISTRIBUTED_PLAN_CONFIG, data_folder, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(spark, small, tmp_path_factory):
    return write_edge_case_tables(small, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def out(tmp_path):
    """Return a temporary output folder path for jobs."""
    return str(tmp_path / "out")


@pytest.fixture
def large_data_plans(spark):
    with configured(spark, DISTRIBUTED_PLAN_CONFIG):
        yield


@pytest.fixture(params=["small_data_plans", "large_data_plans"])
def either_plan(request, spark):
    with configured(
        spark, DISTRIBUTED_PLAN_CONFIG if request.param == "large_data_plans" else {}
    ):
        yield


@pytest.fixture
def reported(caplog):
    """Return a function that lists the metrics logged so far for a given step."""
    caplog.set_level(logging.INFO, LOGGER.name)
    return lambda step: [
        r.figures for r in caplog.records if getattr(r, "step", None) == step
    ]


@pytest.fixture
def fitted_parts(monkeypatch):
    """Record the input row count per partition for each `GBTRegressor.fit` call."""
    partition_sizes = []
    original_fit = GBTRegressor.fit

    def fit_spy(estimator, df):
        counts_df = (
            df.select(spark_partition_id().alias("part")).groupBy("part").count()
        )
        partition_sizes.append([row["count"] for row in counts_df.collect()])
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", fit_spy)
    return partition_sizes
