"""Exact near-duplicate clustering using a size-aware Jaccard similarity join on word shingles.

Prefix filtering: two similar sets share two shingles within their prefixes, roughly the rarest
quarter of each set. Following Deng, Tao and Li (2018), a small set is indexed under every pair of
shingles in its prefix, which yields few false positives but is quadratic in its size. A large set
scans the posting lists of its prefix instead. The size boundary minimizes the estimated cost.

A cluster of n near duplicates has O(n^2) links, but only O(n) are needed to identify it. Each
posting list is therefore first compared only with its most representative set. Sets that remain in
different components are then compared pairwise, with long lists split into tiles. No link that
could merge two clusters is skipped. Use `find_similar_pairs` for all links between distinct texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from listinglab.functions.reshape import explode_records
from listinglab.llm.components import connected_components
from listinglab.llm.scratch import join_aggregates, total, materialize
from listinglab.llm.shingles import build_shingle_sets
from listinglab.llm.text import text_digest, text_or_empty, unpack_row, pack_row
from listinglab.operators.lookup import Lookup
from listinglab.reporting import log_metrics

# Estimated cost of scanning a long posting list, which first collapses to a few components.
SCANNED_PER_LIST = 8
SIZE_CLASSES_PER_DOUBLING = 4
# Approximate maximum number of sets from a posting list on each side of a tile.
TILE_SETS = 1_024


@dataclass(frozen=True)
class JaccardConfig:
    """Join settings. Texts are linked if their Jaccard similarity is at least `min_pct` percent.

    Each shingle has `words` words. Sets with at most `boundary` shingles are treated as small. The
    boundary affects performance but never the result, and is chosen by estimated cost if omitted.
    """

    words: int = 5
    min_pct: int = 75
    boundary: int | None = None

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.min_pct <= 100:
            raise ValueError(
                "shingles need a word or more, and min_pct must lie in (0, 100]"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.min_pct * (size + other_size - overlap)


def cluster_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row of `docs`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    becomes a single shingle. Each connected component is identified by its smallest `doc_id`.

    Null or blank texts have no shingles and no links. Long texts are not truncated. The threshold
    is inclusive. Repeated rows are treated like any other duplicates. A null `doc_id` is ignored
    when choosing a component ID. Extra columns are ignored, and empty input produces empty output.
    """
    members = _cluster_documents(docs, similarity)
    clusters = members.where(col("size") > 0).groupBy("component")
    clusters = clusters.agg(F.min("doc_id").alias("first"), count("*").alias("members"))
    return join_aggregates(
        members, clusters.where("members > 1"), "component", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first", "doc_id").alias("component_id"),
        coalesce("members", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster, with all columns unchanged."""

    def build_row_key(digest: Column) -> Column:
        return concat_ws(":", "doc_id", F.hex(digest)).alias("identity")

    members = _cluster_documents(docs, similarity).select(
        "*", build_row_key(col("digest"))
    )
    clusters = members.groupBy("component", when(col("size") == 0, col("identity")))
    first_key = F.min(struct(isnull("doc_id"), "doc_id", "identity"))["identity"]
    keys_to_keep = clusters.agg(first_key.alias("identity"))
    keyed_rows = docs.select(pack_row(), build_row_key(text_digest(text_or_empty())))
    return unpack_row(
        keyed_rows.dropDuplicates(["identity"]).join(
            keys_to_keep, "identity", "left_semi"
        )
    )


class SimilarPairs(NamedTuple):
    """Join result: `links` between distinct texts and the `members` that each text represents."""

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> SimilarPairs:
    """Find all similar pairs, representing identical texts by their smallest `doc_id`.

    `links` contains each linked pair of representatives once, with `doc_a` <= `doc_b`, the number
    of shared shingles `n_shared`, and `jaccard`. `members` has one row per row of `docs`: `doc_id`,
    `n_shingles`, `representative` and `n_links`, the number of other rows it is linked to.

    Unlike `cluster_near_duplicates`, the cost grows with the number of links. Edge cases are
    handled the same way. A blank text is its own representative, and a text whose IDs are all
    null has a null representative.
    """
    members, sets = _build_members_and_sets(docs, similarity)
    representatives = members.groupBy("digest").agg(
        F.min("doc_id").alias("id"), count("*").alias("rows")
    )
    texts = materialize(
        sets.select("digest", "set_id", "size").join(representatives, "digest")
    )

    sets = sets.where(F.size("shared") > 0)
    postings = materialize(
        _build_inverted_index(
            sets, similarity, _resolve_size_boundary(sets, similarity)
        )
    )
    pairs = _join_posting_lists(
        postings, lit(True), expr("x.set_id < y.set_id"), similarity
    )
    links = _linked(pairs, sets, similarity)
    for side in "ab":
        side_texts = texts.selectExpr(
            f"set_id AS {side}", f"id AS id_{side}", f"rows AS rows_{side}"
        )
        links = links.join(side_texts, side)
    links = materialize(links.withColumn("ids", sort_array(array("id_a", "id_b"))))

    endpoints = [
        {"set_id": col(src), "more": col(f"rows_{dst}")} for src, dst in ("ab", "ba")
    ]
    link_counts = (
        links.select(explode_records(endpoints))
        .groupBy("set_id")
        .agg(F.sum("more").alias("more"))
    )
    members = join_aggregates(
        members, texts.join(link_counts, "set_id", "left"), "digest"
    )
    return SimilarPairs(
        links.selectExpr("ids[0] AS doc_a", "ids[1] AS doc_b", "n_shared", "jaccard"),
        members.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size > 0, id, doc_id) AS representative",
            "if(size > 0, rows - 1 + zeroifnull(more), 0) AS n_links",
        ),
    )


def _build_members_and_sets(
    docs: DataFrame, similarity: JaccardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id` and `digest`, and the shingle set for each digest."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("digest", text_digest(col("text")))
    members = materialize(
        texts.select("doc_id", "digest", octet_length("text").alias("bytes"))
    )
    n_bytes = total(members, F.sum(col("bytes") + octet_length("digest")))
    return members, materialize(
        build_shingle_sets(texts, n_bytes, similarity.words, similarity.min_pct)
    )


def _cluster_documents(docs: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return each row's `doc_id` and `digest` with its shingle set's `size` and `component`."""
    members, sets = _build_members_and_sets(docs, similarity)
    components = _find_components(sets.where(F.size("shared") > 0), similarity)
    return members.join(
        _with_component(sets.select("digest", "set_id", "size"), components), "digest"
    )


def _find_components(sets: DataFrame, similarity: JaccardConfig) -> DataFrame:
    boundary = _resolve_size_boundary(sets, similarity)
    postings = _build_inverted_index(sets, similarity, boundary)
    pivots = postings.groupBy("list").agg(F.min("set_id").alias("a"))
    pivot_pairs = join_aggregates(postings, pivots, "list").select(
        "a", col("set_id").alias("b")
    )
    components = connected_components(
        _linked(pivot_pairs.where("a != b"), sets, similarity)
    )

    postings = _build_inverted_index(
        _with_component(sets, components), similarity, boundary
    )
    cross_links = materialize(
        _linked(_find_candidate_pairs(postings, similarity), sets, similarity).select(
            "a", "b"
        )
    )
    if cross_links.isEmpty():
        return components
    return connected_components(cross_links.union(components))


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", coalesce("component", "set_id"))


def _prefix_length(similarity: JaccardConfig, shared: str = "shared") -> Column:
    """Return the length of the shared-shingle prefix that must overlap any similar set."""
    min_overlap = floor((col("size") * similarity.min_pct + 99) / 100)
    return (F.size(shared) - min_overlap + 1).cast("int")


def _resolve_size_boundary(sets: DataFrame, similarity: JaccardConfig) -> int:
    boundary = similarity.boundary
    if boundary is None:
        boundary = _find_optimal_boundary(sets, similarity)
    log_metrics("jaccard_boundary", boundary=boundary)
    return boundary


def _find_optimal_boundary(sets: DataFrame, similarity: JaccardConfig) -> int:
    """Return the size boundary that maximizes total savings of pair enumeration over list scans."""
    prefix_length = _prefix_length(similarity, "holders")
    pair_cost = prefix_length / 2 * (prefix_length + 1)
    scan_cost = aggregate(
        F.slice("holders", 1, prefix_length),
        lit(0.0),
        lambda acc, doc_freq: acc + least(doc_freq, lit(SCANNED_PER_LIST)),
    )
    size_classes = sets.groupBy(floor(SIZE_CLASSES_PER_DOUBLING * log2("size")))
    size_classes = size_classes.agg(
        F.max("size").alias("size"), F.sum(scan_cost - pair_cost).alias("saving")
    )
    savings = {0: (cumulative := 0.0)}
    for size, saving in sorted(size_classes.select("size", "saving").collect()):
        savings[size] = (cumulative := cumulative + saving)
    return max(savings, key=savings.get)


def _build_inverted_index(
    sets: DataFrame, similarity: JaccardConfig, boundary: int
) -> DataFrame:
    """Return one row per set and posting `list` that it is indexed under.

    `reach` is an upper bound on its overlap with any set that shares no earlier list with it. Small
    sets appear in single-shingle lists only if a large set could match them, with `scans` false.
    """
    shared = col("shared")
    size = col("size")
    prefix_length = _prefix_length(similarity)

    def build_posting(key: Column, max_overlap: Column, scans: Column) -> Column:
        return struct(
            key.alias("list"), max_overlap.alias("reach"), scans.alias("scans")
        )

    def build_pair_postings(second_index: Column) -> Column:
        # Indexing past the end yields null, which completes the pair for a one-shingle overlap.
        return transform(
            F.slice(shared, 1, second_index),
            lambda shingle: build_posting(
                xxhash64(shingle, get(shared, second_index)),
                F.size(shared) - second_index + 1,
                lit(True),
            ),
        )

    pair_postings = flatten(
        transform(sequence(lit(1), prefix_length), build_pair_postings)
    )
    single_postings = transform(
        F.slice(shared, 1, prefix_length),
        lambda shingle, index: build_posting(
            shingle, F.size(shared) - index, size > boundary
        ),
    )
    postings = concat(
        when(size <= boundary, pair_postings).otherwise(array()),
        when(100 * size > similarity.min_pct * boundary, single_postings).otherwise(
            array()
        ),
    )
    return sets.select("*", inline(postings)).drop("digest", "shared", "holders")


def _find_candidate_pairs(postings: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return candidate pairs (`a`, `b`) that share a posting list but not a component."""
    component_stats = postings.groupBy("list", "component")
    component_stats = component_stats.agg(
        count("*").alias("sets"), F.min("size").alias("smallest")
    )
    list_stats = component_stats.groupBy("list").agg(
        count("*").alias("parts"),
        F.min("smallest").alias("smallest"),
        F.max(struct("sets", "component"))["component"].alias("main"),
    )
    candidates = join_aggregates(postings, list_stats.where("parts > 1"), "list").where(
        similarity.is_reached(col("reach"), col("size"), col("smallest"))
    )
    candidates = materialize(candidates.drop("parts", "smallest"))
    pair_filter = expr("y.component = y.main OR y.component < x.component")
    return _join_posting_lists(
        candidates, expr("component != main"), pair_filter, similarity
    )


def _join_posting_lists(
    postings: DataFrame,
    is_probe: Column,
    pair_filter: Column,
    similarity: JaccardConfig,
) -> DataFrame:
    """Pair each posting `x` that satisfies `is_probe` with candidate postings `y` in its list.

    A list that is small in bytes can still produce a huge number of pairs, which Spark's skew
    handling does not detect. Both sides of a long list are therefore salted into chunks, and each
    pair of chunks is joined as one tile.
    """
    chunk_counts = postings.groupBy("list").agg(
        ceil(count_if(is_probe) / TILE_SETS).alias("x_chunks"),
        ceil(count("*") / TILE_SETS).alias("y_chunks"),
    )
    postings = Lookup.of(chunk_counts.where("y_chunks > 1"), ["list"]).join(postings)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_chunks, n_other_chunks = (
            greatest(f"{name}_chunks", lit(1)) for name in (side, other_side)
        )
        chunk = pmod(xxhash64("set_id"), n_chunks).alias(f"{side}_chunk")
        other_chunk = explode(sequence(lit(0), n_other_chunks - 1)).alias(
            f"{other_side}_chunk"
        )
        return df.select("*", chunk, other_chunk).alias(side)

    max_overlap = least("x.reach", "y.reach")
    return (
        assign_tiles(postings.where(is_probe), "x", "y")
        .join(
            assign_tiles(postings, "y", "x").hint("merge"),
            ["list", "x_chunk", "y_chunk"],
        )
        .where(pair_filter & expr("x.scans OR y.scans"))
        .where(similarity.is_reached(max_overlap, col("x.size"), col("y.size")))
        .selectExpr("x.set_id AS a", "y.set_id AS b")
    )


def _linked(pairs: DataFrame, sets: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return the pairs (`a`, `b`) that meet the threshold, with `n_shared` and `jaccard`."""
    pairs = pairs.distinct()
    for side in "ab":
        side_sets = sets.selectExpr(
            f"set_id AS {side}", f"size AS size_{side}", f"shared AS of_{side}"
        )
        pairs = pairs.join(side_sets.hint("merge"), side)
    overlap = F.size(array_intersect("of_a", "of_b")).cast("bigint")
    size = col("size_a")
    other_size = col("size_b")
    jaccard = overlap / (size + other_size - overlap)
    links = pairs.where(similarity.is_reached(overlap, size, other_size))
    return links.select("a", "b", overlap.alias("n_shared"), jaccard.alias("jaccard"))
