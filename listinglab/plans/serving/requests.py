"""Validate price requests against the request schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, isnull, when

from listinglab.functions.json_objects import json_number, json_string, with_json_object
from listinglab.functions.listings import is_modelled_operation
from listinglab.market import SERVED_FEATURES
from listinglab.reporting import log_metrics
from listinglab.sources.readers import Source, read_table
from listinglab.sources.tables import output_table


def is_valid() -> Column:
    return col("errors") == ""


def check_requests(requests: DataFrame) -> DataFrame:
    """Parse the four typed fields and list the invalid ones in an `errors` column.

    `errors` is 'body' if the body is not a JSON object. Values are not trimmed or coerced.
    Only rejected requests keep their raw `body`.
    """
    fields = {name: json_string("json", name) for name in SERVED_FEATURES}
    fields["surface"] = json_number("json", "surface")
    parsed = with_json_object(requests, "body", "json", SERVED_FEATURES).withColumns(
        fields
    )
    rules = {
        "district": col("district") != "",
        "surface": col("surface") > 0,
        "property_type": col("property_type") != "",
        "operation_type": is_modelled_operation(),
    }
    invalid_fields = (
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    )
    errors = when(isnull("json"), "body").otherwise(concat_ws(",", *invalid_fields))
    validated = parsed.withColumn("errors", errors).drop("json")
    return validated.withColumn("body", when(~is_valid(), col("body")))


def validate_requests(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Report the schema violations of each price request.

    Writes `checked_requests`, partitioned by `verdict`: 'valid' requests have their typed
    fields, and 'rejected' requests have their raw body and errors.
    """
    validated = check_requests(read_table(spark, source, "score_requests").distinct())
    table = output_table(spark, output_dir, "checked_requests")
    write_metrics = table.replace(
        validated.withColumn(
            "verdict", when(is_valid(), "valid").otherwise("rejected")
        ),
        partition_by="verdict",
        rejected=count_if(~is_valid()),
    )
    log_metrics("validate_requests", **write_metrics)
    return table.read().select("request_id", is_valid().alias("valid"), "errors")
