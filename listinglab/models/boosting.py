"""Train a single MLlib gradient-boosted tree model and extract its nodes."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from listinglab.functions.numbers import finite
from listinglab.models.spec import ModelInputs, Settings
from listinglab.sources.workspace import new_folder

# MLlib does not support missing values, so use a sentinel that sorts below all other values.
MISSING_VALUE_SENTINEL = -1e300
# Minimum number of training data quantiles used as split candidates for a numeric feature.
NUM_QUANTILES = 256


def filled(name: str) -> Column:
    """Replace null and non-finite values in a numeric column with the missing-value sentinel."""
    return coalesce(finite(name), lit(MISSING_VALUE_SENTINEL)).alias(name)


@dataclass(frozen=True)
class BinningSpec:
    """Describes how `rows` training rows were aggregated into `cells` weighted cells.

    A cell holds bin indices instead of numeric values, and its `weight` is its row count. The k-th
    entry in a feature's `cuts` is the exclusive upper bound of bin k.
    """

    rows: int
    cells: int
    cuts: Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: numeric features, then index- or one-hot-encoded categorical features.

    `values` holds each categorical feature's cardinality. Features with nulls in the training data
    (`has_nulls`) get one extra code for null.
    """

    inputs: ModelInputs
    values: Mapping[str, int]
    has_nulls: Mapping[str, bool]
    one_hot: bool

    @cached_property
    def slots(self) -> dict[str, int]:
        return {
            name: self.values[name] + self.has_nulls[name]
            for name in self.inputs.categorical
        }

    @property
    def width(self) -> int:
        categorical_width = (
            sum(self.slots.values()) if self.one_hot else len(self.slots)
        )
        return len(self.inputs.numeric) + categorical_width

    @property
    def bins(self) -> int:
        return max([NUM_QUANTILES, *self.slots.values()])

    def vectors(self, encoded_df: DataFrame) -> DataFrame:
        """Assemble the model inputs into a `features` vector column."""

        def build_categorical_col(name: str) -> Column:
            # MLlib honours this metadata only on doubles, and would otherwise treat codes as ordinal.
            nominal_metadata = {
                "ml_attr": {"type": "nominal", "num_vals": self.slots[name]}
            }
            code = coalesce(f"{name}_code", lit(self.values[name])).cast("double")
            is_nominal = self.one_hot or self.slots[name] > 1
            return code.alias(name, metadata=nominal_metadata if is_nominal else {})

        other_cols = encoded_df.drop(*self.inputs.numeric).columns
        numeric_cols = map(filled, self.inputs.numeric)
        df, categorical_cols = encoded_df.select(
            *other_cols, *numeric_cols, *map(build_categorical_col, self.slots)
        ), list(self.slots)
        if self.one_hot:
            one_hot_cols = [f"{name}_indicators" for name in categorical_cols]
            encoder = OneHotEncoder(
                inputCols=categorical_cols, outputCols=one_hot_cols, dropLast=False
            )
            df, categorical_cols = encoder.fit(df).transform(df), one_hot_cols
        feature_cols = [*self.inputs.numeric, *categorical_cols]
        df = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(df)
        return df.withMetadata("features", {}) if self.one_hot else df

    def test(
        self, split: dict, left: dict, right: dict, binning: BinningSpec | None
    ) -> dict:
        """Convert an MLlib `split` and its children to a split node on the original features."""
        index = split["featureIndex"]
        left_values = split["leftCategoriesOrThreshold"]
        if index < len(self.inputs.numeric):
            name = self.inputs.names[index]
            left_max = left_values[0]
            threshold = (
                binning.cuts[name][int(left_max)]
                if binning
                else math.nextafter(left_max, math.inf)
            )
            return _make_split_node(name, left, right, left, threshold=threshold)
        if self.one_hot:
            name, code = self._indicator(index - len(self.inputs.numeric))
            codes, yes, no = {code}, right, left
        else:
            name = self.inputs.names[index]
            codes = set(map(int, left_values))
            yes = left
            no = right
        if self.has_nulls[name] or self.one_hot:
            missing = yes if self.values[name] in codes else no
        else:
            # No nulls were seen in training, so route unknown values to the child with more rows.
            missing = max(no, yes, key=lambda node: node["impurityStats"][0])
        return _make_split_node(
            name, yes, no, missing, codes=sorted(codes - {self.values[name]})
        )

    def _indicator(self, index: int) -> tuple[str, int]:
        for name, size in self.slots.items():
            if index < size:
                break
            index -= size
        return name, index


def fit_boosted_trees(
    encoded_df: DataFrame,
    layout: FeatureLayout,
    binning: BinningSpec | None,
    params: Settings,
) -> dict:
    """Fit a GBT regressor to `label` and return its `nodes` and vector size, `n_features`."""
    regressor = GBTRegressor(
        maxIter=params.n_trees,
        maxDepth=params.max_depth,
        maxBins=layout.bins,
        minInstancesPerNode=params.min_leaf_rows,
        # MLlib steps along the gradient of the squared error, which is twice the residual.
        stepSize=params.learning_rate / 2,
        subsamplingRate=params.subsample_pct / 100,
        seed=params.seed,
    )
    if binning:
        regressor.setParams(
            weightCol="weight",
            # Leaf size is measured in rows, not cells. Allow half a row for rounding error.
            minInstancesPerNode=1,
            minWeightFractionPerNode=(params.min_leaf_rows - 0.5) / binning.rows,
            # MLlib samples maxBins^2 cells for split candidates, and the sample must cover every bin.
            maxBins=max(layout.bins, math.isqrt(binning.cells) + 1),
        )
    model = regressor.fit(layout.vectors(encoded_df))
    nodes = _extract_tree_nodes(encoded_df.sparkSession, model, layout, binning)
    return {"n_features": model.numFeatures, "nodes": nodes}


def _extract_tree_nodes(
    spark: SparkSession,
    model: GBTRegressionModel,
    layout: FeatureLayout,
    binning: BinningSpec | None,
) -> list[dict]:
    """Save the model and read back its node table, the only form in which MLlib exposes nodes.

    The table is safe to collect because it is no larger than the model itself.
    """
    model_dir = new_folder(spark)
    weights = model.treeWeights
    model.save(model_dir)
    nodes_df = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
    nodes = {
        (node["treeID"], node["id"]): node for node in nodes_df.toArrow().to_pylist()
    }

    def convert_node(tree_id: int, node_id: int) -> dict:
        node = nodes[tree_id, node_id]
        base_fields = {
            "tree": tree_id,
            "node": node_id,
            "rows": node["impurityStats"][0],
        }
        if node["leftChild"] < 0:
            return base_fields | {"leaf": node["prediction"] * weights[tree_id]}
        children = (nodes[tree_id, node[side]] for side in ("leftChild", "rightChild"))
        return base_fields | layout.test(node["split"], *children, binning)

    return [convert_node(*node_key) for node_key in sorted(nodes)]


def _make_split_node(
    feature: str, yes: dict, no: dict, missing: dict, **condition: object
) -> dict:
    branches = {
        "yes_node": yes["id"],
        "no_node": no["id"],
        "missing_node": missing["id"],
    }
    return {"feature": feature, **condition, **branches}
