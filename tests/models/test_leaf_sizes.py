"""Test tree reuse across candidates that differ only in minimum leaf size."""

import pytest

from listinglab.models.fitting import fit
from listinglab.models.spec import Settings
from tests.models.test_fitting import make_sale_listings


@pytest.mark.parametrize("subsample_pct", [70, 100])
def test_refits_trees_only_if_a_leaf_is_too_small(spark, fitted_parts, subsample_pct):
    price_expr = "if(id < 12, 1e6, 100 + pmod(hash(id), 7))"
    listings = make_sale_listings(
        spark, 300, "if(id < 12, 'dear', string(id % 3))", "80D", price_expr
    )
    candidates = [
        Settings(2, min_leaf_rows, subsample_pct, n_trees=2)
        for min_leaf_rows in (30, 1, 2, 31)
    ]
    models = fit(listings, candidates=candidates)
    assert len(fitted_parts) == 2
    assert models.labels("candidate") == [0, 1, 2, 3]
    expected_nodes = [
        fit(listings, candidates=[settings]).labels("nodes")[0]
        for settings in candidates
    ]
    assert models.labels("nodes") == expected_nodes
    assert expected_nodes[0] != expected_nodes[1]
