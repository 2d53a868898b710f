"""Simple, unoptimized row-by-row reference implementations of fitting and scoring."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from itertools import combinations, product

import numpy as np


def bucket(key: str, num_buckets: int, seed: int = 42) -> int:
    return int(hashlib.md5(f"{key}:{seed}".encode()).hexdigest()[:8], 16) % num_buckets


def collect_models(models) -> list[dict]:
    """Collect one dict per model, adding its `categories` as lists ordered by category code."""
    entries = sorted(models.dictionary.entries.collect(), key=lambda entry: entry.code)

    def get_categories(model: dict) -> dict:
        keys = [key for key in models.dictionary.keys if key in model]
        model_entries = [
            entry for entry in entries if all(entry[key] == model[key] for key in keys)
        ]
        return {
            n: [e.value for e in model_entries if e.column_name == n]
            for n in models.inputs.categorical
        }

    return [
        model | {"categories": get_categories(model)}
        for model in models.trees.toArrow().to_pylist()
    ]


def next_node(node: dict, categories: dict, row: dict) -> int:
    value = row[node["feature"]]
    if node["feature"] not in categories:
        if value is None:
            return node["missing_node"]
        return node["yes_node"] if value < node["threshold"] else node["no_node"]
    known_values = categories[node["feature"]]
    if value not in known_values:
        return node["missing_node"]
    return (
        node["yes_node"]
        if known_values.index(value) in node["codes"]
        else node["no_node"]
    )


def count_node_visits(model: dict, rows: list[dict]) -> Counter:
    """Count the rows that pass through each node of each tree."""
    nodes = {(node["tree"], node["node"]): node for node in model["nodes"]}
    visits = Counter()
    for tree, row in product({tree for tree, _ in nodes}, rows):
        path = [(tree, 0)]
        while nodes[path[-1]]["feature"]:
            path.append((tree, next_node(nodes[path[-1]], model["categories"], row)))
        visits.update(path)
    return visits


def predict(
    model: dict, rows: list[dict], known_features: set | None = None
) -> np.ndarray:
    """Traverse every tree, marginalizing features outside `known_features` by training row counts."""
    nodes = {(node["tree"], node["node"]): node for node in model["nodes"]}

    def evaluate_node(tree: int, node_id: int, row: dict) -> float:
        node = nodes[tree, node_id]
        if node["feature"] is None:
            return node["leaf"]
        if known_features is None or node["feature"] in known_features:
            return evaluate_node(tree, next_node(node, model["categories"], row), row)
        children = (node["yes_node"], node["no_node"])
        return (
            sum(nodes[tree, n]["rows"] * evaluate_node(tree, n, row) for n in children)
            / node["rows"]
        )

    trees = {tree for tree, _ in nodes}
    return np.array(
        [
            model["base_score"] + sum(evaluate_node(t, 0, row) for t in trees)
            for row in rows
        ]
    )


def shapley_values(
    model: dict, rows: list[dict], feature_names: list[str]
) -> np.ndarray:
    columns = []
    for name in feature_names:
        other_features = [other for other in feature_names if other != name]
        subsets = (
            set(s)
            for size in range(len(feature_names))
            for s in combinations(other_features, size)
        )
        columns.append(
            sum(
                (predict(model, rows, subset | {name}) - predict(model, rows, subset))
                / (len(feature_names) * math.comb(len(other_features), len(subset)))
                for subset in subsets
            )
        )
    return np.stack(columns, axis=1)


def reference_boosting_predictions(
    split_masks: list[np.ndarray], labels: np.ndarray, settings
) -> np.ndarray:
    """Return the fitted values of boosted trees that search all `split_masks` at every node."""

    def score_node(residuals: np.ndarray) -> float:
        return residuals.sum() ** 2 / len(residuals)

    def fit_tree(
        node_mask: np.ndarray, residuals: np.ndarray, depth: int
    ) -> np.ndarray:
        def compute_gain(child_masks: tuple) -> float:
            return sum(
                score_node(residuals[child]) for child in child_masks
            ) - score_node(residuals[node_mask])

        splits = [
            (node_mask & mask, node_mask & ~mask)
            for mask in split_masks
            if depth < settings.max_depth
        ]
        valid_splits = [
            s
            for s in splits
            if min(child.sum() for child in s) >= settings.min_leaf_rows
        ]
        best_split = max(valid_splits, key=compute_gain, default=None)
        if best_split is None or compute_gain(best_split) <= 1e-9:
            return node_mask * residuals[node_mask].mean()
        return sum(fit_tree(child, residuals, depth + 1) for child in best_split)

    predictions = np.full(len(labels), labels.mean())
    for weight in [1, *[settings.learning_rate] * (settings.n_trees - 1)]:
        predictions += weight * fit_tree(
            np.ones(len(labels), bool), labels - predictions, 0
        )
    return predictions


def r2(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((predicted - actual) ** 2) / np.var(actual)


def mape_pct(actual: np.ndarray, predicted: np.ndarray | float) -> float:
    return 100 * np.mean(np.abs(predicted - actual) / actual)
