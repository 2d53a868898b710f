"""Document-level and host-level quality filtering.

If most of a host's pages fail, its remaining pages are dropped too. Raw failure rates are noisy
for hosts with few pages, so they are shrunk towards a beta prior fitted across all hosts.
Everything is implemented with Spark SQL expressions, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    xxhash64,
    zeroifnull,
)

from listinglab.llm.scratch import materialize
from listinglab.llm.text import (
    NON_WHITESPACE_PATTERN,
    text_or_empty,
    unpack_row,
    pack_row,
    split_words,
)
from listinglab.operators.lookup import Lookup

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
POSITION_BITS = 30
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Minimum and maximum prior strength as document pseudo-counts. The minimum matches a uniform prior.
PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality checks and for the smoothed host failure rate."""

    min_words: int = 50
    max_repeat_pct: int = 50
    max_symbol_pct: int = 10
    max_dup_line_pct: int = 50
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether a document is too short or dominated by repeated n-grams."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_pct * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive

    def failed(self) -> Column:
        """Return whether `base_failed` holds or the symbol or duplicate line limit is exceeded."""
        too_many_symbols = 100 * col("n_symbols") > self.max_symbol_pct * col(
            "word_chars"
        )
        too_many_dup_lines = 100 * col("n_dup_lines") > self.max_dup_line_pct * col(
            "n_lines"
        )
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def extract_domain(origin: Column) -> Column:
    """Extract a URL's lowercase host without 'www.'. Non-URL values are returned unchanged."""
    host = regexp_extract(
        origin, r"(?i)^[a-z][\w+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1
    )
    return coalesce(nullif(lower(host), lit("")), origin)


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    origin_col: str = "source",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `carry` columns, `QUALITY_METRICS` of `text` and check results for each row.

    `origin_col` contains a URL or hostname. A document is `kept` if it has not `failed` a rule
    and its smoothed `host_failure_rate` is at or below the threshold.

    Null texts are treated as empty and therefore fail. Long texts are not truncated. Rows with a
    null origin have no host, so only document rules apply. Duplicate rows count separately. Result
    columns overwrite `carry` columns of the same name. Empty input produces empty output.
    """
    evaluated_df = _apply_quality_rules(
        docs, struct(*carry).alias("row"), rules, origin_col
    )
    result_cols = (
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "failed",
        "host",
        "host_failure_rate",
    )
    return unpack_row(evaluated_df, **{name: col(name) for name in result_cols})


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin_col: str = "source"
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all columns unchanged."""
    return unpack_row(
        _apply_quality_rules(docs, pack_row(), rules, origin_col).where("kept")
    )


def _apply_quality_rules(
    docs: DataFrame, row: Column, rules: QualityRules, origin_col: str
) -> DataFrame:
    host = extract_domain(col(origin_col).cast("string")).alias("host")
    metrics_df = _compute_quality_metrics(
        docs.select(row, host, text_or_empty().alias("text"))
    )
    failure_flags = {"base_failed": rules.base_failed(), "failed": rules.failed()}
    metrics_df = materialize(metrics_df).withColumns(failure_flags)
    host_passes = zeroifnull("host_failure_rate") <= rules.max_host_failure_rate
    return (
        _compute_host_failure_rates(metrics_df)
        .join(metrics_df)
        .withColumn("kept", ~col("failed") & host_passes)
    )


def _compute_quality_metrics(docs: DataFrame) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    tokenized_df = docs.withColumns(
        {"words": split_words(text), "lines": non_blank_lines}
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("repeats")),
    }
    metric_cols = (value.cast("bigint").alias(name) for name, value in metrics.items())
    return _with_repeats(tokenized_df).select("row", "host", *metric_cols)


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Add `repeats`: the sorted start positions of n-grams that occur more than once in `words`.

    Sorting integers is much cheaper than sorting strings, so each n-gram is first packed into a
    truncated hash plus its position. Only n-grams with matching hashes are compared as text.
    """
    words = col("words")
    start_mask = 2**POSITION_BITS - 1

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_key(_: Column, start: Column) -> Column:
        return xxhash64(*get_ngram(start)).bitwiseAND(~start_mask).bitwiseOR(start)

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(start_mask).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def find_adjacent_duplicates(array_col: str, key_fn) -> Column:
        return F.filter(
            array_col,
            lambda item, i: (key_fn(item) == key_fn(get(array_col, i - 1)))
            | (key_fn(item) == key_fn(get(array_col, i + 1))),
        )

    ngram_slots = array_repeat(lit(0), size(words) - (WINDOW_WORDS - 1))
    candidate_keys = find_adjacent_duplicates(
        "keys", lambda key: shiftright(key, POSITION_BITS)
    )
    return (
        docs.withColumn("keys", sort_array(transform(ngram_slots, pack_key)))
        .withColumn("phrases", sort_array(transform(candidate_keys, resolve_ngram)))
        .withColumn(
            "repeats",
            sort_array(
                find_adjacent_duplicates("phrases", lambda p: p["phrase"])["start"]
            ),
        )
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at `starts`, which must be in ascending order."""
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, n: acc + n)


def _compute_host_failure_rates(metrics_df: DataFrame) -> Lookup:
    """Return a lookup from each host to its `host_failure_rate`, the beta posterior mean."""
    host_counts = metrics_df.where(isnotnull("host")).groupBy("host")
    host_counts = host_counts.agg(
        count("*").alias("pages"), count_if("failed").alias("failures")
    )
    host_lookup = Lookup.of(host_counts, ["host"])
    prior_mean, prior_strength = fit_beta_prior(host_lookup.entries)
    smoothed_rate = (col("failures") + prior_mean * prior_strength) / (
        col("pages") + prior_strength
    )
    return host_lookup.part(
        host_lookup.entries.select("host", smoothed_rate.alias("host_failure_rate"))
    )


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) from per-host `failures` and `pages`.

    Uses Kleinman's (1973) method of moments with equal weights, so large hosts do not dominate.
    Any variance in the rates not explained by sampling noise is attributed to the prior.
    """
    rate = col("failures") / col("pages")
    moments = avg(rate), var_samp(rate), avg(1 / col("pages"))
    mean, variance, mean_inverse_pages = hosts_df.agg(*moments).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not variance or mean_inverse_pages == 1:
        return mean or 0.0, min_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_pages) / (
        1 - mean_inverse_pages
    )
    return mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
