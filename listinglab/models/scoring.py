"""Score rows with a set of tree models without a shuffle."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    expr,
    lit,
    octet_length,
    zeroifnull,
)

from listinglab.models import forest, shapley
from listinglab.models.forest import CompiledForest
from listinglab.models.spec import MODEL_COLUMNS, PREDICTED, PRICE_INPUTS, ModelInputs
from listinglab.operators.dictionary import with_category_codes
from listinglab.operators.lookup import Lookup, null_safe_join
from listinglab.sources.workspace import checkpoint_with_metrics

# Serialize these modules with the task, so executors need only numpy and pyarrow.
cloudpickle.register_pickle_by_value(forest)
cloudpickle.register_pickle_by_value(shapley)

# Model size depends on the hyperparameters and categories; the production model is 30 kB.
MAX_BROADCAST_BYTES = 512 * 2**20
MODEL_BYTES = "64L * size(nodes) + 4L * size(flatten(array_compact(nodes.codes)))"


class ModelSet:
    """A set of tree models, materialized once and broadcast on first use.

    `trees` has one row per model: the `MODEL_COLUMNS`, the join `keys`, and any labels (metadata
    columns such as a version). A row is scored by every model matching its keys and gets that
    model's labels. Models without embedded `categories` use the codes from `dictionary`.
    """

    def __init__(
        self,
        trees: DataFrame,
        keys: Sequence[str] = ("operation_type",),
        inputs: ModelInputs = PRICE_INPUTS,
        dictionary: Lookup | None = None,
    ):
        self.keys = keys
        self.inputs = inputs
        self.dictionary = dictionary
        category_bytes = (
            lit(0) if dictionary else octet_length(col("categories").cast("string"))
        )
        total_bytes = zeroifnull(F.sum(expr(MODEL_BYTES) + category_bytes))
        self.trees, metrics = checkpoint_with_metrics(trees, bytes=total_bytes)
        if metrics["bytes"] > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"{metrics['bytes']} bytes are too many; use fewer models at once"
            )

    def predict(self, rows: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Add the `prediction`, its exponential as the predicted price, and `latency_ms`.

        Latency is the batch scoring time divided by the batch size. Rows without a matching model
        are dropped. `extra_keys` are model labels to use as additional join keys.
        """
        return self._predict(self._route(rows, extra_keys))

    def with_stages(self, rows: DataFrame) -> DataFrame:
        """Add `stages`, the list of predictions after 0, 1, 2, ... trees."""
        stages = self._evaluated(CompiledForest.stages, "array<double>")["value"]
        return self._route(rows).withColumn("stages", stages).drop("_model")

    def with_contributions(self, rows: DataFrame) -> DataFrame:
        """Add `contributions`, the Shapley value of each feature in the order of `inputs.names`."""
        shapley_values = self._evaluated(shapley.contributions, "array<double>")[
            "value"
        ]
        return (
            self._route(rows).withColumn("contributions", shapley_values).drop("_model")
        )

    def without_model(self, rows: DataFrame) -> DataFrame:
        """Return the rows with no matching model, which `predict` drops."""
        return null_safe_join(rows, self._routes, self.keys, "left_anti")

    def labels(self, name: str) -> list:
        """Return each model's value for the given key or label column."""
        return self._models[name].to_pylist()

    @cached_property
    def _models(self) -> pa.Table:
        return self.trees.toArrow()

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.trees.sparkSession.sparkContext.broadcast(self._models)

    @cached_property
    def _routes(self) -> DataFrame:
        """A broadcast lookup table of each model's keys, labels and index, without its trees."""
        metadata_cols = [
            name for name in self._models.column_names if name not in MODEL_COLUMNS
        ]
        model_indices = pa.array(range(len(self._models)), pa.int32())
        routes = self._models.select(metadata_cols).append_column(
            "_model", model_indices
        )
        return broadcast(self.trees.sparkSession.createDataFrame(routes))

    def _route(self, rows: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        routed_df = null_safe_join(
            rows, self._routes, [*self.keys, *extra_keys], "inner"
        )
        if self.dictionary:
            return with_category_codes(
                routed_df, self.dictionary, self.inputs.categorical
            )
        return routed_df

    def _predict(self, routed_df: DataFrame) -> DataFrame:
        output_cols = {
            "prediction": col("_result.value"),
            PREDICTED: exp("_result.value"),
            "latency_ms": col("_result.latency_ms"),
        }
        scored_df = routed_df.withColumn(
            "_result", self._evaluated(CompiledForest.predict, "double")
        )
        return scored_df.withColumns(output_cols).drop("_model", "_result")

    def _evaluated(
        self, method: Callable[[CompiledForest, np.ndarray], np.ndarray], kind: str
    ) -> Column:
        """Apply `method` with each row's model, returning a struct of `value` and `latency_ms`."""
        broadcast_models = self._broadcast
        numeric = self.inputs.numeric
        categorical = self.inputs.categorical
        forest_cache: dict[int, CompiledForest] = {}

        def evaluate_model(model_index: int, columns: list[pa.Array]) -> pa.Array:
            if model_index not in forest_cache:
                model = broadcast_models.value.to_struct_array()[model_index]
                forest_cache[model_index] = CompiledForest(model, numeric, categorical)
            result = method(
                forest_cache[model_index], forest_cache[model_index].bins(columns)
            )
            flat_values = pa.array(result.ravel())
            if result.ndim == 1:
                return flat_values
            return pa.ListArray.from_arrays(
                range(0, len(flat_values) + 1, result.shape[1]), flat_values
            )

        def evaluate(model_indices: pa.Array, *columns: pa.Array) -> pa.Array:
            start_time = time.perf_counter()
            indices = model_indices.to_numpy()
            sort_order = indices.argsort(stable=True)
            model_batches = np.split(
                sort_order, np.flatnonzero(np.diff(indices[sort_order])) + 1
            )
            results = [
                evaluate_model(
                    int(indices[rows[0]]), [column.take(rows) for column in columns]
                )
                for rows in model_batches
            ]
            values = pa.concat_arrays(results).take(sort_order.argsort())
            latency_ms = np.full(
                len(indices), 1000 * (time.perf_counter() - start_time) / len(indices)
            )
            return pa.StructArray.from_arrays(
                [values, latency_ms], ["value", "latency_ms"]
            )

        suffix = "_code" if self.dictionary else ""
        input_cols = ["_model", *numeric, *(name + suffix for name in categorical)]
        return arrow_udf(evaluate, f"struct<value: {kind}, latency_ms: double>")(
            *input_cols
        )
