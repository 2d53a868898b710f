"""Export models as trees over integer category codes, with category lists in JSON sidecar files."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, transform, when

from listinglab.functions.reshape import alias_columns
from listinglab.functions.statistics import PARITY_TOLERANCE, is_close
from listinglab.market import CATEGORICAL_FEATURES, MODELLED_OPERATIONS
from listinglab.models.scoring import ModelSet
from listinglab.operators.dictionary import build_dictionary_lookup
from listinglab.operators.splits import is_test
from listinglab.reporting import log_metrics
from listinglab.sources.category_lists import CategoryLists
from listinglab.sources.schemas import SERVED_MODELS_SCHEMA, to_ddl
from listinglab.sources.tables import Table

KEYS = ["operation_type"]
EXPORTED_MODEL = {
    name: SERVED_MODELS_SCHEMA[name]
    for name in (*KEYS, "version", "base_score", "nodes")
}


class ParityError(RuntimeError):
    """Raised when an exported model's predictions differ from the original model's."""


class ExportStore:
    """Model exports stored in the `exports` directory.

    An export becomes active once the category lists for its operation type reference it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        export_dir = f"{folder}/exports"
        self.models = Table(
            spark,
            f"{export_dir}/models",
            to_ddl({**EXPORTED_MODEL, "export_id": "string"}),
        )
        self.checks = Table(spark, f"{export_dir}/checks")
        self.lists = [
            CategoryLists(spark, export_dir, operation)
            for operation in MODELLED_OPERATIONS
        ]

    def has(self, export_id: str) -> bool:
        """Return whether this export has been activated for every operation type."""
        return all(category_lists.table.has(export_id) for category_lists in self.lists)

    def publish(
        self,
        models: ModelSet,
        rows: DataFrame,
        tolerance: float = PARITY_TOLERANCE,
        export_id: str | None = None,
    ) -> DataFrame:
        """Export the models and activate each one that passes a parity check on the test `rows`.

        Returns the original and exported predictions for each test row. Raises `ParityError` on
        any mismatch, leaving the previous export active for that operation type.
        """
        export_id = export_id or uuid.uuid4().hex
        dictionary = models.dictionary
        self.models.append(
            _slimmed(models).withColumn("export_id", lit(export_id)), export_id
        )

        reloaded_df = (
            self.models.read().where(col("export_id") == export_id).drop("export_id")
        )
        exported = ModelSet(reloaded_df, dictionary=dictionary)
        checks = self.checks.replace(
            _compare_predictions(rows.where(is_test()), models, exported, tolerance),
            **{
                operation: _parity_metrics(operation)
                for operation in exported.labels("operation_type")
            },
        )
        failed_operations = []
        for category_lists in self.lists:
            if check := checks.get(category_lists.operation):
                log_metrics(
                    "export_check",
                    operation_type=category_lists.operation,
                    **check.asDict(),
                )
                if check.mismatches:
                    failed_operations.append(category_lists.operation)
                else:
                    category_lists.write(dictionary.entries, export_id)
        if failed_operations:
            raise ParityError(
                f"the exports for {failed_operations} differ, see {self.checks.path}"
            )
        return self.checks.read()

    def load(self) -> ModelSet:
        """Load the active exports, labelled with their `version`."""
        if not any(category_lists.table.exists() for category_lists in self.lists):
            raise FileNotFoundError(f"no export in {self.models.path} is in service")
        entries_df = reduce(
            DataFrame.unionByName,
            (category_lists.read() for category_lists in self.lists),
        )
        active_exports_df = entries_df.select(*KEYS, "export_id").distinct()
        trees_df = self.models.read().join(
            active_exports_df, [*KEYS, "export_id"], "left_semi"
        )
        return ModelSet(
            trees_df.drop("export_id"),
            dictionary=build_dictionary_lookup(entries_df, KEYS),
        )


def _slimmed(models: ModelSet) -> DataFrame:
    """Return the trees with leaf values rounded to float32 and training row counts dropped."""

    def compact_node(node: Column) -> Column:
        return node.withField(
            "leaf", node["leaf"].cast("float").cast("double")
        ).dropFields("rows")

    return models.trees.withColumn("nodes", transform("nodes", compact_node)).select(
        *EXPORTED_MODEL
    )


def _compare_predictions(
    rows: DataFrame, original: ModelSet, exported: ModelSet, tolerance: float
) -> DataFrame:
    input_cols = ["id", *KEYS, *original.inputs.names]
    expected_df = original.predict(rows).select(
        *input_cols, col("prediction").alias("log_prediction")
    )
    return exported.predict(expected_df).select(
        "id",
        *KEYS,
        *(f"{name}_code" for name in CATEGORICAL_FEATURES),
        "log_prediction",
        col("prediction").alias("exported_log_prediction"),
        is_close(col("log_prediction"), col("prediction"), tolerance).alias("matches"),
    )


def _parity_metrics(operation: str) -> Column:
    is_operation = col("operation_type") == operation
    abs_diff = F.abs(col("log_prediction") - col("exported_log_prediction"))
    aggregations = {
        "rows": count_if(is_operation),
        "mismatches": count_if(is_operation & ~col("matches")),
        "max_abs_diff": F.max(when(is_operation, abs_diff)),
    }
    return struct(*alias_columns(aggregations))
