"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Blocks (the "seats" of the apportionment) are allocated to sources by the highest quotients of their
targets, and then to each source's shards in the same way. A shard is a seeded shuffle of about
`shard_words` words from one source, so even a dominant source does not become a hot key. Each
shard fills its quota independently: first with full epochs over its documents, then with a
contiguous range of blocks from a seeded offset. At most two documents per shard are truncated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from listinglab.llm.scratch import total, materialize
from listinglab.llm.text import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    text_or_empty,
    unpack_row,
    pack_row,
    split_words,
)
from listinglab.operators.lookup import Lookup, join_lookup
from listinglab.operators.ordering import with_row_number, with_exclusive_prefix_sums
from listinglab.operators.slices import earlier_rows
from listinglab.sources.workspace import checkpoint

# Weights keyed by source name, or a sequence cycled over the sorted sources (nulls last).
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a mix of `total_words` words (default: the corpus word count).

    Each document is used at most `max_epochs` times. Any resulting shortfall in a source is
    redistributed to the others by weight. Sources missing from `weights` are not sampled. Blocks
    contain `block_words` words, or fewer if sources would average under `min_blocks` blocks.
    """

    weights: Weights
    total_words: int | None = None
    max_epochs: int = 3
    block_words: int = 2_048
    min_blocks: int = 1_000
    shard_words: int = 2**19
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0:
            raise ValueError("a mix needs weights, and none may be negative")
        if (
            min(self.max_epochs, self.block_words, self.min_blocks, self.shard_words)
            < 1
        ):
            raise ValueError("epochs, blocks and shards must be at least 1")


def plan_mix(
    docs: DataFrame, config: MixConfig, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the sampling plan, with one row per input row, without shuffling any text.

    The output has the `carry` columns, the document `size` in words, the `source_size` and `target`
    of its source, the number of words `taken` (including repeats), its `shard`, the shard's `quota`
    in blocks, and `spans`: the `first_word` and `n_words` of each sampled span.

    Null or empty texts have size 0 and are never sampled. A null source is treated as a regular
    source, and duplicate rows as separate documents. Quotient ties go to the first source or shard.
    Result columns overwrite `carry` columns of the same name. Empty input produces empty output,
    and results are deterministic.
    """
    plan_df = _build_mix_plan(docs, struct(*carry).alias("row"), config)
    result_cols = ("size", "source_size", "target", "taken", "shard", "quota", "spans")
    return unpack_row(plan_df, **{name: col(name) for name in result_cols})


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row of `docs` per span in `plan_mix`, with `text` sliced to that span."""
    spans_df = _build_mix_plan(docs, pack_row(), config).select(
        "row", "size", inline("spans")
    )
    text = col("row.text")
    words_with_whitespace = regexp_extract_all(
        text,
        lit(
            f"\\G{WHITESPACE_PATTERN}*+{NON_WHITESPACE_PATTERN}++{WHITESPACE_PATTERN}*+"
        ),
        0,
    )
    sliced_text = concat_ws(
        "", F.slice(words_with_whitespace, col("first_word") + 1, col("n_words"))
    )
    span_text = when(col("n_words") == col("size"), text).otherwise(sliced_text)
    return unpack_row(
        spans_df.select(col("row").withField("text", span_text).alias("row"))
    )


def apportion_sainte_lague(
    votes_df: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Add `seats` by apportioning each group's `house_seats` among its parties by `votes`.

    Seats go to the highest quotients votes / (2 * seat - 1). With n parties, the final divisor
    equals the exactly proportional divisor for a seat total within n / 2 of the actual one. This
    bound fixes all but about two seats per party, so only those are ranked, whatever the total.
    """
    votes_df = checkpoint(votes_df.withColumn("_house", lit(0)))
    group_cols = ["_house", *group_cols]
    group_totals = votes_df.groupBy(*group_cols).agg(
        F.sum("votes").alias("_votes"), count("*").alias("_n")
    )
    group_totals = Lookup.of(group_totals, group_cols, most=F.max("_n"))
    vote_share = zeroifnull(try_divide("votes", "_votes"))
    min_seats = greatest(
        lit(0), floor(vote_share * (col("house_seats") - col("_n") / 2))
    )
    max_seats = ceil(vote_share * (col("house_seats") + col("_n") / 2))
    bounds_df = group_totals.join(votes_df).withColumns(
        {"_sure": min_seats, "_most": max_seats}
    )

    # Each party's first row represents all its guaranteed seats and ranks ahead of contested seats.
    is_guaranteed = col("_seat") == col("_sure")
    candidates_df = bounds_df.withColumn(
        "_seat", explode(sequence("_sure", "_most"))
    ).withColumns(
        {
            "_seats": when(is_guaranteed, col("_sure")).otherwise(1),
            "_is_open": ~is_guaranteed,
            "_rank": -col("votes") / (2 * col("_seat") - 1),
        }
    )
    ranked_df = with_exclusive_prefix_sums(
        candidates_df,
        group_cols,
        ["_is_open", "_rank", party_col],
        {"_given": col("_seats")},
        largest_group=4 * (group_totals.figures["most"] or 0),
    )
    allocated_seats = when(col("_given") < col("house_seats"), col("_seats")).otherwise(
        0
    )
    return (
        ranked_df.groupBy(*votes_df.columns)
        .agg(F.sum(allocated_seats).alias("seats"))
        .drop("_house")
    )


def _build_mix_plan(docs: DataFrame, row: Column, config: MixConfig) -> DataFrame:
    size = F.size(split_words(text_or_empty())).cast("bigint")
    doc_hash = xxhash64(lit(config.seed), "doc_id", "text")
    doc_sizes_df = materialize(
        docs.select(row, "source", size.alias("size"), doc_hash.alias("draw"))
    )
    sources_df, block_words = _compute_source_quotas(doc_sizes_df, config)

    num_shards = ceil((col("source_size") + col("source_rows")) / config.shard_words)
    sharded_df = join_lookup(doc_sizes_df, sources_df, ["source"]).withColumn(
        "shard", pmod("draw", num_shards)
    )
    shard_keys = ["source", "shard"]
    shard_votes = sharded_df.groupBy(*shard_keys, col("seats").alias("house_seats"))
    shard_votes = shard_votes.agg(F.sum("size").alias("votes"))
    quotas_df = apportion_sainte_lague(shard_votes, ["source"], "shard").select(
        *shard_keys, col("votes").alias("shard_size"), col("seats").alias("quota")
    )
    offset = zeroifnull(F.sum("size").over(earlier_rows(shard_keys, ["draw", "size"])))
    offsets_df = join_lookup(
        sharded_df.withColumn("offset", offset), quotas_df, shard_keys
    )
    sampled_words = aggregate(
        "spans.n_words", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return offsets_df.withColumn(
        "spans", _document_spans(block_words, config)
    ).withColumn("taken", sampled_words)


def _compute_source_quotas(
    doc_sizes_df: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return each source's size, `target` and block quota (`seats`), plus the words per block."""
    size_aggs = F.sum("size").alias("source_size"), count("*").alias("source_rows")
    sources_df = checkpoint(doc_sizes_df.groupBy("source").agg(*size_aggs))
    num_sources, total_words = sources_df.agg(
        count("*"), zeroifnull(F.sum("source_size"))
    ).first()
    total_words = total_words if config.total_words is None else config.total_words
    sources_df = _with_targets(
        _with_weights(sources_df, num_sources, config.weights),
        num_sources,
        total_words,
        config,
    )
    total_words = round(total(sources_df, F.sum("target")))
    block_words = max(
        1,
        min(config.block_words, total_words // max(1, num_sources * config.min_blocks)),
    )
    apportionment_cols = {
        "votes": col("target"),
        "house_seats": lit(round(total_words / block_words)),
    }
    quotas_df = apportion_sainte_lague(
        sources_df.withColumns(apportionment_cols), [], "source"
    )
    return (
        quotas_df.select("source", "source_size", "source_rows", "target", "seats"),
        block_words,
    )


def _with_weights(
    sources_df: DataFrame, num_sources: int, weights: Weights
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return sources_df.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    order_by = [isnull("source"), col("source")]
    indexed_df = with_row_number(
        sources_df, [], order_by, "place", start=0, largest_group=num_sources
    )
    weight_cycle = lit([float(weight) for weight in weights])
    return indexed_df.withColumn(
        "weight", weight_cycle[(col("place") % len(weights)).cast("int")]
    )


def _with_targets(
    sources_df: DataFrame, num_sources: int, total_words: int, config: MixConfig
) -> DataFrame:
    """Allocate `total_words` by weight, redistributing any excess over capacity (water-filling).

    Sources saturate in order of capacity per unit weight. Each possible number of saturated sources
    implies a level of words per unit weight for the rest, and the true level is their maximum.
    """
    weight = col("weight")
    capacity = when(weight > 0, col("source_size") * config.max_epochs).otherwise(0)
    order_by = [try_divide(capacity, weight), col("source")]
    prefix_sum_cols = {"full_words": capacity, "full_weight": weight}
    sources_df = checkpoint(
        with_exclusive_prefix_sums(
            sources_df, [], order_by, prefix_sum_cols, largest_group=num_sources
        )
    )
    remaining_weight = total(sources_df, F.sum(weight)) - col("full_weight")
    candidate_level = when(
        weight > 0, try_divide(total_words - col("full_words"), remaining_weight)
    )
    level = total(sources_df, F.max(candidate_level))
    return sources_df.withColumn(
        "target", least(capacity.cast("double"), weight * level)
    )


def _document_spans(block_words: int, config: MixConfig) -> Column:
    """Return the sampled spans of the document at `offset`, treating its shard as circular."""
    size = col("size")
    shard_size = greatest("shard_size", lit(1))
    quota_words = least(col("quota") * block_words, shard_size * config.max_epochs)
    full_epochs = floor(quota_words / shard_size).cast("int")
    remaining_words = quota_words % shard_size
    first_block = pmod(
        xxhash64(lit(config.seed), "source", "shard"), ceil(shard_size / block_words)
    )
    relative_offset = pmod(col("offset") - first_block * block_words, shard_size)

    def make_span(first_word: Column, length: Column) -> Column:
        return struct(
            first_word.alias("first_word"),
            least(length, size - first_word).alias("n_words"),
        )

    start = lit(0).cast("bigint")
    partial_epoch_spans = array(
        make_span(start, remaining_words - relative_offset),
        make_span(shard_size - relative_offset, remaining_words),
    )
    spans = concat(
        array_repeat(make_span(start, size), full_epochs), partial_epoch_spans
    )
    return F.filter(spans, lambda span: span["n_words"] > 0)
