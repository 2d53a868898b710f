"""Vectorized traversal of one model's trees over an Arrow batch, inside a Spark task."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_REMEMBERED_CELLS = 2**18


class CompiledForest:
    """A tree ensemble stored as flat node arrays, in which leaves point to themselves.

    A feature's `marks` are the thresholds or category codes used in its splits. They define bins
    whose values take the same branch at every node; the last bin holds missing values.
    """

    def __init__(
        self, model: pa.StructScalar, numeric: Sequence[str], categorical: Sequence[str]
    ):
        self.names = [*numeric, *categorical]
        self.is_category = [name in categorical for name in self.names]
        self.base_score = model["base_score"].as_py()
        self.nodes = model["nodes"].values
        self.categories = dict(model.get("categories", {}))
        self.leaf, self.roots = self.field("leaf"), np.flatnonzero(
            self.field("node") == 0
        )

        feature_indices = pc.index_in(self.nodes.field("feature"), pa.array(self.names))
        if feature_indices.null_count != self.nodes.field("feature").null_count:
            raise ValueError(
                f"the model tests a feature that is not among {self.names}"
            )
        self.feature = feature_indices.fill_null(-1).to_numpy().astype(np.intp)
        branches = ("yes_node", "no_node", "missing_node")
        self.yes, self.no, self.missing = map(self._children, branches)

        self.marks, ranges = zip(*map(self._yes_ranges, range(len(self.names))))
        self.shape = [len(split_values) + 2 for split_values in self.marks]
        self.missing_bin = np.take(self.shape, self.feature) - 1
        self.yes_edges = np.sort(np.concatenate(ranges))
        num_cells = math.prod(self.shape)
        self.remembered = (
            np.full(num_cells, np.nan) if num_cells <= MAX_REMEMBERED_CELLS else None
        )

    def field(self, name: str) -> np.ndarray:
        return self.nodes.field(name).to_numpy(zero_copy_only=False)

    def bins(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Return bin indices with shape (features, rows).

        Categorical columns must already be encoded if the model has no category lists.
        """
        bins = []
        for name, column, split_values, is_categorical in zip(
            self.names, columns, self.marks, self.is_category
        ):
            if name in self.categories:
                column = pc.index_in(column, self.categories[name].values)
            values = column.cast(pa.float64()).to_numpy(zero_copy_only=False)
            indices = split_values.searchsorted(values, side="right")
            if is_categorical:
                indices = np.where(
                    np.r_[np.nan, split_values][indices] == values,
                    indices - 1,
                    len(split_values),
                )
            bins.append(np.where(np.isnan(values), len(split_values) + 1, indices))
        return np.stack(bins)

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Predict each row, caching results per cell (bin combination) if all cells fit the cache."""
        if self.remembered is None:
            return self.base_score + self._leaves(bins).sum(axis=1)
        cell_ids = np.ravel_multi_index(bins, self.shape)
        uncached_ids = np.unique(cell_ids[np.isnan(self.remembered[cell_ids])])
        leaf_values = self._leaves(np.stack(np.unravel_index(uncached_ids, self.shape)))
        self.remembered[uncached_ids] = self.base_score + leaf_values.sum(axis=1)
        return self.remembered[cell_ids]

    def stages(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's staged predictions after 0, 1, 2, ... trees."""
        return self.base_score + np.pad(self._leaves(bins), ((0, 0), (1, 0))).cumsum(
            axis=1
        )

    def step(self, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the child to visit from each of `nodes`, given the bin of its split feature."""
        takes_yes_branch = (
            self.yes_edges.searchsorted((nodes << 32) + bins, side="right") % 2
        )
        children = np.where(takes_yes_branch, self.yes[nodes], self.no[nodes])
        return np.where(bins == self.missing_bin[nodes], self.missing[nodes], children)

    def _leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value that each row reaches in each tree."""
        num_rows = bins.shape[1]
        current_nodes = np.tile(self.roots, (num_rows, 1))
        row_indices = np.arange(num_rows)[:, None]
        while ((feature := self.feature.take(current_nodes)) >= 0).any():
            current_nodes = self.step(
                current_nodes, bins.take(feature * num_rows + row_indices)
            )
        return self.leaf.take(current_nodes)

    def _children(self, branch: str) -> np.ndarray:
        """Return the index in `nodes` of each node's child on `branch`; a leaf is its own child."""
        tree_offsets = self.field("tree").astype(np.int64) << 32
        node_keys = tree_offsets + self.field("node")
        sort_order = node_keys.argsort()
        child_ids = pc.coalesce(
            *map(self.nodes.field, (branch, "no_node", "node"))
        ).to_numpy()
        child_indices = sort_order.take(
            node_keys[sort_order].searchsorted(tree_offsets + child_ids), mode="clip"
        )
        return np.where(self.feature < 0, np.arange(len(child_indices)), child_indices)

    def _yes_ranges(self, feature: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature's split values and the bounds of its yes-branch (node, bin) ranges.

        A node has one range per threshold or category code, regardless of the number of bins.
        """
        node_indices = np.flatnonzero(self.feature == feature)
        if self.is_category[feature]:
            code_lists = self.nodes.field("codes").take(node_indices)
            codes, code_indices = np.unique(
                code_lists.flatten().to_numpy(False), return_inverse=True
            )
            starts = np.unique(
                (node_indices[code_lists.value_parent_indices().to_numpy()] << 32)
                + code_indices
            )
            return codes, np.append(starts, starts + 1)
        thresholds, ranks = np.unique(
            self.field("threshold")[node_indices], return_inverse=True
        )
        return thresholds, np.append(
            node_indices << 32, (node_indices << 32) + ranks + 1
        )
