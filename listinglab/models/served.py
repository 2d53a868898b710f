"""Load exported models and their embedded category lists from the `served_models` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from listinglab.models.scoring import ModelSet
from listinglab.models.spec import MODEL_COLUMNS
from listinglab.operators.dictionary import (
    build_dictionary_lookup,
    build_dictionary_from_lists,
)
from listinglab.operators.lookup import Lookup
from listinglab.operators.versions import latest_per_key

# Maps each categorical feature to the column that holds its category list.
CATEGORY_LISTS = {"district": "districts", "property_type": "property_types"}


def load_served_models(served_df: DataFrame) -> ModelSet:
    """Load all served models, labelled with `model_id` and `version`."""
    category_lists = struct(
        *(col(column).alias(name) for name, column in CATEGORY_LISTS.items())
    )
    models_df = served_df.withColumn("categories", category_lists)
    return ModelSet(
        models_df.select("operation_type", "model_id", "version", *MODEL_COLUMNS)
    )


def load_latest_served_models(served_df: DataFrame) -> ModelSet:
    """Load the latest served model version for each operation type."""
    return load_served_models(
        latest_per_key(served_df, ["operation_type"], ["version"])
    )


def build_served_dictionary(served_df: DataFrame) -> Lookup:
    """Build a category code lookup from the category lists of each `model_id`."""
    return build_dictionary_lookup(
        build_dictionary_from_lists(served_df, ["model_id"], CATEGORY_LISTS),
        ["model_id"],
    )
