"""Near-duplicate detection for embeddings: hyperplane LSH, exact cosines and connected components.

Vectors that share a bucket in any hash table are compared with one matrix product, which returns
a link count and one spanning edge per vector instead of all pairs. Oversized buckets are split
into chunks, and each pair of chunks is compared in its own tile, so no bucket is truncated. Tiling
alone would still be quadratic in the size of a near-duplicate cluster. However, vectors within half
the threshold angle of a pivot form a clique, so their links are counted without comparing them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from listinglab.llm.components import connected_components
from listinglab.llm.hyperplanes import HyperplaneLsh
from listinglab.llm.scratch import materialize
from listinglab.operators.lookup import Lookup, join_lookup
from listinglab.reporting import log_metrics

BUCKET = ["table", "length", "signature"]


@dataclass(frozen=True)
class LshConfig:
    """LSH settings. Vectors are linked if their cosine similarity is at least `min_cosine`.

    A pair exactly at the threshold is found with probability `recall`. Signatures use enough bits
    to keep the average bucket within `bucket_rows`, and enough tables to reach that recall.
    Buckets larger than `chunk_rows` are split into chunks of about that size.
    """

    min_cosine: float = 0.9
    recall: float = 0.99
    bucket_rows: int = 256
    chunk_rows: int = 768
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")

    def hyperplanes(self, rows: int) -> HyperplaneLsh:
        bits = math.ceil(math.log2(max(2, rows / self.bucket_rows)))
        return HyperplaneLsh.reaching(self.recall, self.min_cosine, bits, self.seed)


def cluster_embeddings(
    embeddings: DataFrame, search: LshConfig = LshConfig()
) -> DataFrame:
    """Return one row per `vec_id` with its `n_links`, `component_id` and `kept` flag.

    Each connected component is identified by its smallest `vec_id`, which is the row kept. Cosine
    similarity is computed in double precision.

    An `embedding` that is null, empty or zero, or contains a null or non-finite value, has no
    links. Vectors of different dimensions are never linked; identical vectors are. Duplicate
    `vec_id` rows count once, using their minimum vector. A null `vec_id` has no links and is kept.
    Extra columns are ignored, and empty input produces empty output.
    """
    vectors_df = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    )
    lsh = search.hyperplanes(vectors_df.count())
    log_metrics("hyperplanes", tables=lsh.tables, bits=lsh.bits)

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        return lsh.signatures(vectors)

    valid_vectors = vectors_df.where(
        isnotnull("vec_id") & _is_finite_nonzero(col("vector"))
    )
    valid_vectors = valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    signatures = arrow_udf(compute_signatures, "array<bigint>")("vector")
    signed = materialize(valid_vectors.withColumn("signatures", signatures))
    tiles, cliques = _tiles(signed, search)
    links = tiles.groupBy(*BUCKET, "low", "high").applyInArrow(
        lambda tile: lsh.links_in(tile, search.min_cosine),
        "vec_id bigint, links bigint, root bigint",
    )
    clique_degrees = cliques.groupBy("clique").agg((count("*") - 1).alias("links"))
    clique_links = join_lookup(cliques, clique_degrees, ["clique"]).select(
        "vec_id", "links", "clique"
    )
    links = materialize(links.union(clique_links))

    components = connected_components(links.selectExpr("vec_id AS a", "root AS b"))
    partial_results = (
        vectors_df.selectExpr("vec_id", "0L AS links", "vec_id AS component")
        .union(links.select("vec_id", "links", "vec_id"))
        .union(components.selectExpr("node", "0L", "component"))
    )
    result = partial_results.groupBy("vec_id")
    result = result.agg(
        F.sum("links").alias("n_links"), F.min("component").alias("component_id")
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _explode_buckets(signed: DataFrame) -> DataFrame:
    exploded = signed.select("*", posexplode("signatures").alias("table", "signature"))
    return exploded.withColumn("length", size("vector")).drop("signatures")


def _tiles(signed: DataFrame, search: LshConfig) -> tuple[DataFrame, DataFrame]:
    """Return one row per vector and (`low`, `high`) chunk pair, and a `vec_id` to `clique` mapping.

    A bucket's largest clique is its core. Core chunks are numbered last and are never compared
    with each other.
    """
    buckets = _explode_buckets(signed).groupBy(*BUCKET)
    buckets = buckets.agg(
        count("*").alias("rows"), _pick_random_id("vec_id").alias("pivot")
    )
    oversized = Lookup.of(buckets.where(col("rows") > search.chunk_rows), BUCKET)
    cliques = materialize(
        _assign_cliques(
            oversized.join(_explode_buckets(signed), "inner"), signed, search
        )
    )

    members = signed.join(cliques, "vec_id", "left")
    members = _explode_buckets(
        members.withColumn("clique", coalesce("clique", "vec_id"))
    )
    clique_sizes = (
        oversized.join(members, "inner").groupBy(*BUCKET, "rows", "clique").count()
    )
    cores = clique_sizes.groupBy(*BUCKET, "rows").agg(
        F.max(struct("count", "clique")).alias("core")
    )
    chunk_counts = cores.select(
        *BUCKET,
        col("core.clique").alias("core"),
        ceil(col("core.count") / search.chunk_rows).alias("inner"),
        ceil((col("rows") - col("core.count")) / search.chunk_rows).alias("outer"),
    )
    n_core = zeroifnull("inner")
    n_other = coalesce("outer", lit(1))
    is_core = col("clique") == col("core")
    salt = xxhash64("vec_id", "table")
    chunk = when(is_core, n_other + pmod(salt, n_core)).otherwise(pmod(salt, n_other))
    partner_chunks = sequence(
        lit(0), when(is_core, n_other).otherwise(n_other + n_core) - 1
    )
    chunked = Lookup.of(chunk_counts, BUCKET).join(members).where(n_other > 0)
    paired = chunked.select(
        "*", chunk.alias("chunk"), explode(partner_chunks).alias("partner")
    )
    tile_keys = least("chunk", "partner").alias("low"), greatest(
        "chunk", "partner"
    ).alias("high")
    return (
        paired.select(*BUCKET, *tile_keys, "chunk", "clique", "vec_id", "vector"),
        cliques,
    )


def _assign_cliques(
    bucket_members: DataFrame, signed: DataFrame, search: LshConfig
) -> DataFrame:
    """Assign one `clique` to each vector within half the threshold angle of one of its pivots."""

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    candidates = (
        bucket_members.select("vec_id", "pivot").distinct().join(signed, "vec_id")
    )
    candidates = candidates.join(
        signed.selectExpr("vec_id AS pivot", "vector AS centre"), "pivot"
    )
    norm_product = sqrt(dot("vector", "vector") * dot("centre", "centre"))
    cosine = try_divide(dot("vector", "centre"), norm_product)
    is_close = cosine.between(
        math.cos(math.acos(search.min_cosine) / 2) + 1e-9, 1 + 1e-9
    )
    assignments = materialize(
        candidates.where(is_close)
        .groupBy("vec_id")
        .agg(_pick_random_id("pivot").alias("pivot"))
    )
    # A pivot may itself belong to another clique, so use a member's ID as the clique ID.
    clique_ids = assignments.groupBy("pivot").agg(F.min("vec_id").alias("clique"))
    return join_lookup(assignments, clique_ids, ["pivot"]).select("vec_id", "clique")


def _pick_random_id(name: str) -> Column:
    """Pick a pseudorandom ID by minimum hash. Heavily overlapping groups tend to pick the same."""
    return min_by(name, xxhash64(name))
