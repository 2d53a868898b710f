"""Compute Shapley feature attributions for a batch of predictions, inside a Spark task."""

from __future__ import annotations

import math

import numpy as np

from listinglab.models.forest import CompiledForest


def contributions(forest: CompiledForest, bins: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values per row and feature, using training counts for absent features.

    The probability of reaching a leaf is a product over the features on its path. A present
    feature contributes 1 if the row follows the path and 0 otherwise (`on_path`); an absent one
    contributes the fraction of training rows that did (`cover_ratio`). The Shapley values of such
    a game are integrals of a polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates
    exactly with a few points.
    """
    shapley_values = np.zeros(bins.shape)
    train_counts = forest.field("rows")
    quadrature_rules = [
        np.polynomial.legendre.leggauss(1 + degree // 2) for degree in range(len(bins))
    ]

    def add_leaf_contributions(leaf: int, path: dict) -> None:
        points, weights = quadrature_rules[len(path) - 1]
        p_present = (points[:, None] + 1) / 2
        factors = [
            p_present * on_path + (1 - p_present) * cover_ratio
            for on_path, cover_ratio in path.values()
        ]
        payoff = forest.leaf[leaf] * weights[:, None] / 2 * math.prod(factors)
        for (feature, (on_path, cover_ratio)), factor in zip(path.items(), factors):
            shapley_values[feature] += (on_path - cover_ratio) * (payoff / factor).sum(
                axis=0
            )

    def traverse(node: int, path: dict) -> None:
        feature = forest.feature[node]
        if feature < 0:
            add_leaf_contributions(node, path)
            return
        on_path, cover_ratio = path.get(feature, (True, 1.0))
        next_nodes = forest.step(node, bins[feature])
        for child in (forest.yes[node], forest.no[node]):
            path_entry = (
                on_path & (next_nodes == child),
                cover_ratio * train_counts[child] / train_counts[node],
            )
            traverse(child, {**path, feature: path_entry})

    for root in forest.roots:
        traverse(root, {})
    return shapley_values.T
