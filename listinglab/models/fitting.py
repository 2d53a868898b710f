"""Fit boosted models concurrently, one per group and hyperparameter candidate.

Each group's training rows are encoded and written once. Large groups are aggregated into weighted
cells, unless row subsampling is enabled. Rows or cells are split into partitions of bounded size,
one per task. Every candidate is then fitted on that data, using the same learner at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import chain, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    isnull,
    ln,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listinglab.functions.reshape import alias_columns
from listinglab.models.boosting import FeatureLayout, BinningSpec, fit_boosted_trees
from listinglab.models.pooling import mean_label, aggregate_by_bins
from listinglab.models.scoring import ModelSet
from listinglab.models.spec import (
    NAIVE,
    PRICE_INPUTS,
    TREES_SCHEMA,
    ModelInputs,
    Settings,
)
from listinglab.operators.dictionary import (
    build_dictionary_lookup,
    build_sorted_dictionary,
    with_category_codes,
)
from listinglab.operators.lookup import Lookup
from listinglab.session import map_concurrently
from listinglab.sources.schemas import to_ddl
from listinglab.sources.workspace import checkpoint, new_folder

# Per-partition size limits. MLlib stores every vector element, including one-hot zeros.
ROWS_PER_PART = 250_000
VALUES_PER_PART = 14_000_000
MODEL = {
    "candidate": "int",
    "n_train": "bigint",
    NAIVE: "double",
    "n_features": "int",
    **TREES_SCHEMA,
}


def fit(
    listings_df: DataFrame,
    keys: Sequence[str] = ("operation_type",),
    candidates: Sequence[Settings] = (Settings(),),
    inputs: ModelInputs = PRICE_INPUTS,
    label: Column | None = None,
    categories_from: DataFrame | None = None,
) -> ModelSet:
    """Fit a model per group and candidate on priced listings. `label` defaults to ln(price_usd).

    Each model is labelled with its `candidate` index, `n_train`, mean training price and
    `n_features`. It encodes all categories in its training rows, or in `categories_from` if given.
    """
    spark = listings_df.sparkSession
    train_df = listings_df.withColumn(
        "label", ln("price_usd") if label is None else label
    )
    category_source_df = train_df if categories_from is None else categories_from
    dictionary = build_dictionary_lookup(
        build_sorted_dictionary(category_source_df, keys, inputs.categorical), keys
    )
    cardinalities = dictionary.entries.groupBy(*keys, "column_name").count()
    cardinalities = {
        tuple(key_values): count for *key_values, count in cardinalities.collect()
    }
    group_lookup = _build_training_groups(train_df, keys, inputs)
    encoded_df = with_category_codes(train_df, dictionary, inputs.categorical)
    groups_by_id = {
        group["group"]: group for group in group_lookup.entries.toArrow().to_pylist()
    }
    total_rows = sum(group["n_train"] for group in groups_by_id.values())
    examples_df = _write_examples(group_lookup.join(encoded_df), total_rows, inputs)

    def prepare_dataset(
        data_key: tuple[int, bool, bool],
    ) -> tuple[DataFrame, FeatureLayout, BinningSpec | None]:
        group_id, one_hot, should_aggregate = data_key
        group = groups_by_id[group_id]
        group_df = examples_df.where(col("group") == group_id).drop("group")
        key_values = [group[key] for key in keys]
        count = group["n_train"]
        group_cardinalities = {
            name: cardinalities.get((*key_values, name), 0)
            for name in inputs.categorical
        }
        layout = FeatureLayout(inputs, group_cardinalities, group["has_nulls"], one_hot)
        if not should_aggregate:
            return (
                checkpoint(
                    _repartition_deterministically(
                        group_df, count, layout, ["id", "label"]
                    ).drop("id")
                ),
                layout,
                None,
            )
        cells_df, binning = aggregate_by_bins(group_df, count, layout)
        key_cols = cells_df.drop("label", "weight").columns
        return (
            checkpoint(
                _repartition_deterministically(
                    cells_df, binning.cells, layout, key_cols
                )
            ),
            layout,
            binning,
        )

    data_keys = sorted(
        {
            _training_data_key(group, settings)
            for group in groups_by_id.values()
            for settings in candidates
        }
    )
    datasets = dict(zip(data_keys, map_concurrently(spark, prepare_dataset, data_keys)))

    def fit_candidates(task: tuple[dict, list[int]]) -> list[dict]:
        group, candidate_indices = task
        models, smallest_leaf_size = [], 0
        for candidate_index in candidate_indices:
            settings = candidates[candidate_index]
            # Reuse the previous model if it meets the stricter leaf size: its splits stay optimal.
            if smallest_leaf_size < settings.min_leaf_rows:
                model = fit_boosted_trees(
                    *datasets[_training_data_key(group, settings)], settings
                )
                smallest_leaf_size = min(node["rows"] for node in model["nodes"])
            models.append({**group, "candidate": candidate_index, **model})
        return models

    groups_by_size = sorted(groups_by_id.values(), key=lambda group: -group["n_train"])
    task_results = map_concurrently(
        spark, fit_candidates, product(groups_by_size, _group_candidates(candidates))
    )
    fitted_models = sorted(
        chain(*task_results), key=lambda model: (model["group"], model["candidate"])
    )
    schema = StructType(
        [*(train_df.schema[key] for key in keys), *StructType.fromDDL(to_ddl(MODEL))]
    )
    model_table = pa.Table.from_pylist(fitted_models, to_arrow_schema(schema))
    return ModelSet(
        spark.createDataFrame(model_table, schema), keys, inputs, dictionary
    )


def _build_training_groups(
    rows: DataFrame, keys: Sequence[str], inputs: ModelInputs
) -> Lookup:
    """Build a lookup of each group's statistics, `group` ID and row offset (`rows_before`)."""
    ordered_window = Window.orderBy(*keys)
    aggregations = {
        "n_train": F.count("*"),
        "rows_before": F.sum(F.count("*")).over(ordered_window) - F.count("*"),
        NAIVE: avg("price_usd"),
        "base_score": mean_label(),
        "has_nulls": struct(
            *(bool_or(isnull(name)).alias(name) for name in inputs.categorical)
        ),
        "group": row_number().over(ordered_window),
    }
    return Lookup.of(rows.groupBy(*keys).agg(*alias_columns(aggregations)), keys)


def _group_candidates(candidates: Sequence[Settings]) -> list[list[int]]:
    """Group the indices of candidates that differ only in `min_leaf_rows`.

    Groups are ordered by descending `max_depth`, and their members by ascending `min_leaf_rows`.
    """
    indices_by_params: dict[Settings, list[int]] = {}
    for index, settings in sorted(
        enumerate(candidates), key=lambda pair: pair[1].min_leaf_rows
    ):
        indices_by_params.setdefault(replace(settings, min_leaf_rows=1), []).append(
            index
        )
    return [
        indices_by_params[params]
        for params in sorted(indices_by_params, key=lambda p: -p.max_depth)
    ]


def _training_data_key(group: dict, settings: Settings) -> tuple[int, bool, bool]:
    """Return a candidate's dataset key: (group ID, one-hot encoded, aggregated by bins)."""
    is_large = group["n_train"] > max(ROWS_PER_PART, 2 * settings.min_leaf_rows)
    return group["group"], settings.one_hot, is_large and settings.subsample_pct == 100


def _repartition_deterministically(
    rows: DataFrame, count: int, layout: FeatureLayout, key_cols: Sequence[str]
) -> DataFrame:
    """Split the `count` rows into balanced, sorted partitions so seeded sampling is reproducible."""
    num_partitions = math.ceil(
        max(count / ROWS_PER_PART, count * layout.width / VALUES_PER_PART)
    )
    return rows.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def _write_examples(
    encoded_df: DataFrame, count: int, inputs: ModelInputs
) -> DataFrame:
    """Write the `count` rows to Parquet, partitioned by group, and read them back.

    Groups occupy consecutive offset ranges, which are split evenly across write tasks.
    """
    offset = col("rows_before") + pmod(xxhash64("id"), col("n_train"))
    partition_id = (offset / ROWS_PER_PART).cast("int")
    # Hash partitioning would send several partition IDs to some tasks and leave others empty.
    examples_df = encoded_df.repartitionById(
        count // ROWS_PER_PART + 1, partition_id
    ).select(
        "group",
        "id",
        (col("label") - col("base_score")).alias("label"),
        *inputs.numeric,
        *(f"{name}_code" for name in inputs.categorical),
    )
    output_dir = new_folder(encoded_df.sparkSession)
    examples_df.write.partitionBy("group").parquet(output_dir)
    return encoded_df.sparkSession.read.schema(examples_df.schema).parquet(output_dir)
