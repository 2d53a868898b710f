"""Model input features, hyperparameters and storage schema."""

from __future__ import annotations

from dataclasses import dataclass

from listinglab.market import CATEGORICAL_FEATURES, SEED
from listinglab.sources.schemas import TREE_NODE_FIELDS

# Fitted model schema. Nodes have the served model's fields plus `rows`, their training row count.
TREES_SCHEMA = {
    "base_score": "double",
    "nodes": f"array<struct<{TREE_NODE_FIELDS}, rows: double>>",
}

# A model is one table row with these columns. Any others, such as a version, are metadata labels.
# Only served models embed their `categories`; fitted models store them in a dictionary table.
MODEL_COLUMNS = ("base_score", "categories", "nodes")

# Column names for the predicted price and the naive baseline (the mean training price).
PREDICTED = "predicted_price_usd"
NAIVE = "naive_price_usd"


@dataclass(frozen=True)
class ModelInputs:
    """A model's numeric and categorical feature columns."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categorical]


PRICE_INPUTS = ModelInputs(("surface",), CATEGORICAL_FEATURES)


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for least-squares gradient boosting.

    The first tree has weight 1; later trees are scaled by `learning_rate`.
    With `one_hot`, a split tests one category's indicator instead of a set of categories.
    """

    max_depth: int = 2
    min_leaf_rows: int = 20
    subsample_pct: int = 100
    n_trees: int = 50
    learning_rate: float = 0.3
    one_hot: bool = False
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (
            1 <= self.max_depth <= 10 and self.min_leaf_rows >= 1 and self.n_trees >= 1
        ):
            raise ValueError(
                "a model needs trees of depth 1 to 10 with at least one row per leaf"
            )
        if not (0 < self.subsample_pct <= 100 and 0 < self.learning_rate <= 1):
            raise ValueError(
                "subsample_pct must lie in (0, 100] and learning_rate in (0, 1]"
            )

    @classmethod
    def trial(
        cls, max_depth: int = 2, min_leaf_rows: int = 20, subsample_pct: int = 100
    ) -> Settings:
        """Use fewer trees and a higher learning rate, for experiments that fit dozens of models."""
        return cls(
            max_depth, min_leaf_rows, subsample_pct, n_trees=12, learning_rate=0.5
        )
