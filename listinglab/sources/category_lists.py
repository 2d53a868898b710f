"""JSON export of a model's category dictionary, for scoring without Spark.

Each line holds every column's values in code order, starting at its `first_code`. A typical
dictionary fits on one line. Larger ones are split across lines that are built independently and
streamed in order into a single file, so no task has to hold the whole dictionary in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from listinglab.functions.reshape import explode_records
from listinglab.market import CATEGORICAL_FEATURES
from listinglab.sources.tables import Table

VALUES_PER_LINE = 50_000


def in_code_order(name: str) -> Column:
    """Aggregate the dictionary entries for column `name` into an array of values sorted by code."""
    entry = when(col("column_name") == name, struct("code", "value"))
    return sort_array(collect_list(entry))["value"].alias(name)


class CategoryLists:
    """Category lists for one operation type, stored in the `<operation>_categories` table under `folder`."""

    def __init__(self, spark: SparkSession, folder: str, operation: str):
        columns_ddl = ", ".join(
            f"{name} array<string>" for name in CATEGORICAL_FEATURES
        )
        self.operation = operation
        self.table = Table(
            spark,
            f"{folder}/{operation.lower()}_categories",
            f"first_code int, {columns_ddl}, export_id string",
            file_format="json",
        )

    def write(self, dictionary: DataFrame, export_id: str | None = None) -> None:
        """Write the dictionary entries for this operation type, tagged with `export_id`."""
        first_code = col("code") - col("code") % VALUES_PER_LINE
        lines = (
            dictionary.where(col("operation_type") == self.operation)
            .groupBy(first_code.alias("first_code"))
            .agg(*map(in_code_order, CATEGORICAL_FEATURES))
            .withColumn("export_id", lit(export_id).cast("string"))
        )
        self.table.replace(
            lines.repartition(1).sortWithinPartitions("first_code"), export_id
        )

    def read(self) -> DataFrame:
        """Read the dictionary as rows of `operation_type`, `column_name`, `value`, `code` and `export_id`."""
        unpivoted = explode_records(
            {"column_name": name, "list": col(name)} for name in CATEGORICAL_FEATURES
        )
        lines = self.table.read().select("first_code", "export_id", unpivoted)
        return lines.select("*", posexplode("list").alias("offset", "value")).select(
            lit(self.operation).alias("operation_type"),
            "column_name",
            "value",
            (col("first_code") + col("offset")).alias("code"),
            "export_id",
        )
