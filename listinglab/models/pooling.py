"""Pre-aggregate training rows that share the same feature bins and categories.

Trees split numeric features only at quantile bin edges, so rows with identical bins and categories
always share a leaf. Under squared error, replacing them with one row (a cell) holding their mean
label, weighted by row count, yields the same splits and leaves. Each tree level then scans only
the cells, whose count is bounded by the number of bin and category combinations.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    floor,
    format_string,
    lead,
    lit,
    pmod,
    rank,
    when,
    xxhash64,
)

from listinglab.functions.reshape import explode_records
from listinglab.models.boosting import (
    MISSING_VALUE_SENTINEL,
    NUM_QUANTILES,
    FeatureLayout,
    BinningSpec,
    filled,
)
from listinglab.sources.workspace import checkpoint_with_metrics


def mean_label() -> Column:
    """Return the mean label, rounded so floating-point summation order does not affect the model."""
    return format_string("%.11e", avg("label")).cast("double")


def aggregate_by_bins(
    examples_df: DataFrame, row_count: int, layout: FeatureLayout
) -> tuple[DataFrame, BinningSpec]:
    """Aggregate examples by bins and category codes into cells with a mean `label` and a `weight`."""
    numeric_cols = layout.inputs.numeric
    code_cols = [f"{name}_code" for name in layout.inputs.categorical]
    df = examples_df.select("id", "label", *map(filled, numeric_cols), *code_cols)
    bin_edges = _compute_bin_edges(df, row_count, layout) if numeric_cols else {}
    for name, inner_edges in bin_edges.items():
        bucketizer = Bucketizer(
            splits=[-math.inf, *inner_edges, math.inf], inputCol=name, outputCol="_bin"
        )
        df = bucketizer.transform(df).drop(name).withColumnRenamed("_bin", name)
        # Clear Bucketizer's categorical metadata, or MLlib would treat the bins as unordered.
        df = df.withMetadata(name, {})
    aggregations = mean_label().alias("label"), count("*").alias("weight")
    cells_df, metrics = checkpoint_with_metrics(
        df.groupBy(*numeric_cols, *code_cols).agg(*aggregations)
    )
    return cells_df, BinningSpec(row_count, metrics["rows"], bin_edges)


def _compute_bin_edges(
    df: DataFrame, row_count: int, layout: FeatureLayout
) -> dict[str, list[float]]:
    """Compute quantile bin edges per numeric feature; low-cardinality ones get a bin per value.

    As in MLlib, quantiles are estimated from a sample of a few hundred rows per bin. Here the
    sample is hash-based, so the edges do not depend on how the input is partitioned.
    """
    sample_df = df.where(
        pmod(xxhash64("id", "label"), lit(row_count)) < NUM_QUANTILES * layout.bins
    )
    feature_values = explode_records(
        {"input": name, "value": col(name)} for name in layout.inputs.numeric
    )
    value_counts_df = sample_df.select(feature_values).groupBy("input", "value").count()
    feature_window = Window.partitionBy("input")
    ordered_window = feature_window.orderBy("value")
    midrank = F.sum("count").over(ordered_window) - col("count") / 2
    quantile = floor(midrank * layout.bins / F.sum("count").over(feature_window))
    is_low_cardinality = count("*").over(feature_window) <= layout.bins
    binned_df = value_counts_df.withColumn(
        "bin", when(is_low_cardinality, rank().over(ordered_window)).otherwise(quantile)
    )
    midpoint = col("value") / 2 + lead("value").over(ordered_window) / 2
    is_last_in_bin = lead("bin").over(ordered_window) > col("bin")
    edges_df = binned_df.select("input", when(is_last_in_bin, midpoint).alias("end"))
    edges_by_feature = dict(edges_df.groupBy("input").agg(collect_set("end")).collect())
    # Bucketizer requires at least one inner edge, even for a constant feature.
    return {
        name: [
            math.nextafter(edge, math.inf)
            for edge in sorted(edges_by_feature.get(name) or [MISSING_VALUE_SENTINEL])
        ]
        for name in layout.inputs.numeric
    }
