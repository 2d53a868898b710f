import random
import string

import pytest
from pyspark.sql.functions import expr

from listinglab.llm.secret_scan import MASK, SecretScanner
from listinglab.llm.starter_findings import generate_synthetic_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_by_key, get_query_plan, records

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


def make_fake_credential(length, seed, alphabet=string.ascii_letters + string.digits):
    """Generate a seeded random credential. All credentials in these tests come from here and are fake."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


HEX_TOKEN = make_fake_credential(40, 1, "0123456789abcdef")
PEM_BOUNDARY = "-----{} RSA PRIVATE KEY-----"
SECRETS = [
    ('token = "{}" and so on', HEX_TOKEN),
    ('SAID!! TOKEN = "{}"!! LOUDLY!!', HEX_TOKEN.upper()),
    (
        "export AWS_SECRET_ACCESS_KEY={}\n",
        f"{make_fake_credential(20, 2)}/{make_fake_credential(19, 3)}",
    ),
    ("it was {} all along", "AKIA" + make_fake_credential(16, 4).upper()),
    ("😀 see {}, please", "ghp_" + make_fake_credential(36, 5)),
    ('{{"password": "{}"}}', make_fake_credential(11, 6) + "!"),
    (
        "Authorization: Bearer {}",
        f"eyJ{make_fake_credential(20, 7)}.{make_fake_credential(40, 8)}.{make_fake_credential(43, 9)}",
    ),
    ("mysql://root:{}@db.example/shop", make_fake_credential(14, 10)),
    (
        "key:\n{}\ndone",
        "\n".join(
            [
                PEM_BOUNDARY.format("BEGIN"),
                make_fake_credential(64, 11),
                PEM_BOUNDARY.format("END"),
            ]
        ),
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN} today",
    f'sha256: "{make_fake_credential(64, 12, "0123456789abcdef")}"',
    "request_id=123e4567-e89b-12d3-a456-426614174000",
    'api_key = "<your-api-key-here>"',
    "password: ${DATABASE_PASSWORD}",
    "token = xxxxxxxxxxxxxxxxxxxxxxxx",
    "token = request.get_header(name)",
    "the Donaudampfschifffahrtsgesellschaft and AbstractSingletonProxyFactoryBean",
    "order 4929173058261947 at https://shop.example/a/very/long/path/to/some/page.html",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(generate_synthetic_findings(spark))


def test_holdout_accuracy(spark, scanner):
    scored_df = scanner.score(generate_synthetic_findings(spark, 2_000, seed=1))
    assert scored_df.agg(expr("avg(int((score >= 0.5) = is_secret))")).first()[0] > 0.98


def test_secrets_are_located_and_masked(spark, scanner):
    cases = [(f"{NON_SECRETS[0]}\n{template}", secret) for template, secret in SECRETS]
    actual = collect_by_key(
        scanner.scan(documents(spark, [t.format(s) for t, s in cases])), "doc_id"
    )
    for doc_id, (template, secret) in enumerate(cases):
        assert actual[doc_id]["text"] == template.format(MASK)
        [span] = actual[doc_id]["secrets"]
        assert template.format(secret)[span["start"] :][: span["length"]] == secret
        assert actual[doc_id]["n_candidates"] > actual[doc_id]["n_secrets"] == 1


def test_non_secret_candidates_are_not_masked(spark, scanner):
    texts = [*NON_SECRETS, *EDGE_CASE_TEXTS]
    actual = collect_by_key(scanner.scan(documents(spark, texts)), "doc_id")
    for doc_id, text in enumerate(texts):
        assert (actual[doc_id]["text"], actual[doc_id]["secrets"]) == (text, [])
        assert (actual[doc_id]["n_candidates"] > 0) == (text in NON_SECRETS)


def test_scanner_learns_path_feature_from_labelled_findings(spark):
    paths = ["tests/fixtures/a.py", "src/app.py"]
    rows = [
        (make_fake_credential(30, n), "token = ", None, paths[n % 2], n % 2 == 1)
        for n in range(400)
    ]
    findings_df = make_df(
        spark, FINDINGS_SCHEMA, [*rows, (None, None, None, None, None)]
    )
    docs = documents(
        spark, [f"token = {make_fake_credential(30, 999)}"] * 2, source=paths
    )
    actual = collect_by_key(
        SecretScanner.fit(findings_df, max_findings=200).scan(docs), "doc_id"
    )
    assert [actual[doc_id]["n_secrets"] for doc_id in (0, 1)] == [0, 1]
    with pytest.raises(ValueError, match="both secrets and false alarms"):
        SecretScanner.fit(findings_df.where("is_secret"))


def test_redact_handles_long_texts_duplicate_rows_nulls_and_extra_columns(
    spark, scanner
):
    long_text = (
        f"{generate_text(100_000, 1)} {'a' * 300_000}"
        + f'\ntoken = "{HEX_TOKEN}"' * 500
    )
    docs = documents(
        spark, [long_text] * 3, doc_id=[1, 1, None], source=["a", "a", None]
    )
    docs = with_conflicting_columns(docs).checkpoint()
    redacted_df = scanner.redact(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert [
        row["text"] == long_text.replace(HEX_TOKEN, MASK)
        for row in records(redacted_df)
    ] == [True] * 3
    assert not any(
        name in get_query_plan(redacted_df) for name in ("Python", "Arrow", "Exchange")
    )


def test_locates_every_secret_in_large_document(spark, scanner):
    line = f'é token = "{HEX_TOKEN}"\n'
    counts = [1, 2, 3, 8, 9, 20_000]
    actual = collect_by_key(
        scanner.scan(documents(spark, [line * count for count in counts])), "doc_id"
    )
    for doc_id, count in enumerate(counts):
        spans = [(span["start"], span["length"]) for span in actual[doc_id]["secrets"]]
        assert spans == [
            (line.index(HEX_TOKEN) + n * len(line), len(HEX_TOKEN))
            for n in range(count)
        ]


def test_empty_input_returns_no_rows(spark, scanner):
    assert records(scanner.scan(documents(spark, []))) == []
