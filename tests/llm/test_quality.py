import random
from collections import Counter

import numpy as np
import pytest

from listinglab.llm.quality import (
    QUALITY_METRICS,
    fit_beta_prior,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_by_key, get_query_plan, records


def reference_quality_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "ab", "é", "#", " ", " ", " ", "\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)),
    ]
    texts += [
        generate_text(49, 1),
        generate_text(50, 2),
        generate_text(200_000, 3, "ab"),
        "x" * 1_000_000,
    ]
    actual = collect_by_key(evaluate_quality(documents(spark, texts)), "doc_id")
    for doc_id, text in enumerate(texts):
        expected = reference_quality_metrics(text)
        assert tuple(actual[doc_id][name] for name in QUALITY_METRICS) == expected
        should_fail = expected[0] < 50 or 2 * expected[-1] > expected[0]
        assert actual[doc_id]["base_failed"] == should_fail
        assert not (should_fail and actual[doc_id]["kept"])


def test_each_rule_rejects_violations_and_exact_threshold_passes(spark):
    expected_by_text = {
        generate_text(80, 1): True,
        f"{generate_text(25, 2)} {generate_text(50, 3)} {generate_text(25, 2)}": True,
        f"{generate_text(26, 2)} {generate_text(50, 3)} {generate_text(26, 2)}": False,
        generate_text(80, 4).replace(" ", "$$ "): False,
        "\n".join([generate_text(200, 5), *["menu"] * 9]): False,
    }
    actual = collect_by_key(
        evaluate_quality(documents(spark, expected_by_text, source=[None] * 5)),
        "doc_id",
    )
    assert [actual[doc_id]["kept"] for doc_id in range(5)] == list(
        expected_by_text.values()
    )


def test_host_filter_drops_clean_pages_from_spam_host_but_not_small_host(
    spark, either_plan
):
    page_counts = {
        "spam": (45, 5),
        "tiny": (2, 1),
        **{f"ok{n}": (n % 3, 20) for n in range(40)},
    }
    urls, texts = zip(
        *(
            (
                f"HTTPS://{'www.' * (page % 2)}{host}.Example:80/{page}",
                generate_text(size, (host, page)),
            )
            for host, (n_failing, n_passing) in page_counts.items()
            for page, size in enumerate([3] * n_failing + [60] * n_passing)
        )
    )
    passing_rows = records(
        evaluate_quality(documents(spark, texts, source=urls)).where("NOT failed")
    )
    assert {row["host"] for row in passing_rows if not row["kept"]} == {"spam.example"}
    rates = {row["host"]: row["host_failure_rate"] for row in passing_rows}
    assert (
        0
        < rates["ok0.example"]
        < rates["tiny.example"]
        < 0.5
        < rates["spam.example"]
        < 0.9
    )


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    page_counts = np.append(rng.integers(1, 60, 20_000), 10**9)
    rows = zip(
        page_counts.tolist(),
        rng.binomial(page_counts, rng.beta(3, 12, len(page_counts))).tolist(),
    )
    hosts_df = make_df(spark, "pages bigint, failures bigint", list(rows))
    assert fit_beta_prior(hosts_df) == pytest.approx((0.2, 15), rel=0.08)


def test_filter_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    texts = [generate_text(60, 1)] * 3 + [None]
    docs = documents(
        spark, texts, doc_id=[1, 1, None, 2], source=["a", "a", None, None]
    )
    filtered_df = drop_low_quality(with_conflicting_columns(docs))
    assert filtered_df.dtypes == with_conflicting_columns(docs).dtypes
    actual = Counter((row["doc_id"], row["kept"]) for row in records(filtered_df))
    assert actual == {(1, "mine"): 2, (None, "mine"): 1}
    evaluated_df = evaluate_quality(
        with_conflicting_columns(docs), carry=["kept", "size"]
    )
    assert (
        Counter((r["size"], r["kept"]) for r in records(evaluated_df))["mine", True]
        == 3
    )
    assert not any(name in get_query_plan(evaluated_df) for name in ("Python", "Arrow"))


def test_empty_input_returns_no_rows(spark):
    assert records(evaluate_quality(documents(spark, []))) == []
