"""Executor-side random-hyperplane hashing and exact vector comparison within a bucket tile."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from listinglab.llm.batches import lists


@dataclass(frozen=True)
class HyperplaneLsh:
    """LSH with `tables` hashes of `bits` bits, each bit being the sign of a random projection."""

    tables: int
    bits: int
    seed: int

    @classmethod
    def reaching(
        cls, recall: float, min_cosine: float, bits: int, seed: int
    ) -> HyperplaneLsh:
        """Use enough tables for a pair at `min_cosine` to collide with probability `recall`."""
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** bits
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), bits, seed
        )

    def signatures(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's list of hashes, using separate hyperplanes per vector length."""
        lengths = vectors.value_lengths().to_numpy()
        signatures = np.zeros((len(vectors), self.tables), np.int64)
        for length in np.unique(lengths):
            mask = lengths == length
            signatures[mask] = self.hashes(normalize_vectors(vectors.filter(mask)))
        return lists(signatures.ravel(), self.tables * np.arange(len(vectors) + 1))

    def hashes(
        self, unit_vectors: np.ndarray, n_tables: int | None = None
    ) -> np.ndarray:
        """Hash unit vectors for the first `n_tables` tables (default: all), one table at a time."""
        rng = np.random.default_rng(self.seed)
        bit_weights = 1 << np.arange(self.bits)
        hashes = np.zeros(
            (len(unit_vectors), self.tables if n_tables is None else n_tables), np.int64
        )
        for table_hashes in hashes.T:
            table_hashes[:] = (
                unit_vectors @ rng.standard_normal((unit_vectors.shape[1], self.bits))
                > 0
            ) @ bit_weights
        return hashes

    def links_in(self, tile: pa.Table, min_cosine: float) -> pa.Table:
        """Return each vector's number of `links` in this tile and smallest reachable ID (`root`).

        Each pair is counted once: in the first table where it collides, and only in the tile for
        its two chunks. Pairs within a clique are skipped because they are counted separately.
        """
        tile = tile.sort_by("vec_id")
        unit_vectors = normalize_vectors(tile["vector"].combine_chunks())
        ids = tile["vec_id"].to_numpy()
        chunk = tile["chunk"].to_numpy()
        clique = tile["clique"].to_numpy()
        src, dst = np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1))
        is_new = clique[src] != clique[dst]
        if tile["low"][0] != tile["high"][0]:
            is_new &= chunk[src] != chunk[dst]
        src, dst = src[is_new], dst[is_new]
        nodes, (src, dst) = np.unique([src, dst], return_inverse=True)
        for earlier_hashes in self.hashes(
            unit_vectors[nodes], tile["table"][0].as_py() * is_new.any()
        ).T:
            no_collision = earlier_hashes[src] != earlier_hashes[dst]
            src, dst = src[no_collision], dst[no_collision]
        degrees = np.bincount(np.append(src, dst), minlength=len(nodes))
        roots = _min_reachable_nodes(src, dst, len(nodes))
        columns = {"vec_id": ids[nodes], "links": degrees, "root": ids[nodes[roots]]}
        return pa.table(columns).filter(degrees > 0)


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert non-zero vectors of equal length to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _min_reachable_nodes(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges (`src`, `dst`)."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        edge_roots = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, edge_roots[1], edge_roots[0])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
