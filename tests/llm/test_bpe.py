import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from listinglab.llm.bpe import DEFAULT_RANKS, ByteBpe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_by_key, records

# The pre-tokenization regex used with the BPE rank files.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0 　\x00\x7f'.!1é日😀²",
        "'s",
        "'ll",
        "the",
        "A",
    ]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1_500)
    )
    return [*EDGE_CASE_TEXTS, *random_texts, " " * 999, "=" * 999, "ab" * 999]


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, texts, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "other", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [*texts, generate_text(250_000, 1)]
    actual = collect_by_key(
        ByteBpe.load(str(path)).round_trip(documents(spark, texts)), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["ids"] == reference.encode_ordinary(text or "")
        assert actual[doc_id]["decoded"] == (text or "").encode()


def test_offsets_match_unbatched_encoding(spark, bpe, texts):
    tokenizer = Tokenizer.from_str(bpe.definition)
    for row in records(bpe.encode(documents(spark, texts), ["text"], offsets=True)):
        assert (
            list(zip(row["starts"], row["ends"]))
            == tokenizer.encode(row["text"] or "").offsets
        )


def test_decode_joins_multibyte_characters_and_replaces_invalid_tokens(spark, bpe):
    [emoji_ids] = (row["ids"] for row in records(bpe.encode(documents(spark, ["😀"]))))
    assert len(emoji_ids) > 1
    id_lists = [emoji_ids, emoji_ids[:-1], None, [], [64, -1, 10**6, None, 65]]
    ids_df = make_df(spark, "doc_id int, ids array<bigint>", list(enumerate(id_lists)))
    actual = records(bpe.decode(ids_df).orderBy("doc_id"))
    assert [row["text"] for row in actual] == ["😀", "�", "", "", "a���b"]
    assert "😀".encode().startswith(actual[1]["decoded"])


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark, bpe):
    docs_df = with_conflicting_columns(documents(spark, ["a"] * 3, doc_id=[1, 1, None]))
    assert (
        records(bpe.encode(docs_df, ["ids", "value"]))
        == [{"value": "mine", "ids": [64]}] * 3
    )
    assert records(bpe.decode(bpe.encode(documents(spark, [])))) == []
