import numpy as np
import pytest

from listinglab.llm.token_files import count_tokens
from tests.support import records

END = 0x0102


def reference_document_index(tokens):
    start, documents = 0, []
    for offset, token in enumerate(tokens):
        if token == END:
            documents.append((len(documents), start, offset - start, True))
            start = offset + 1
    return documents + [(len(documents), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    "dtype, block_tokens, in_ranges",
    [("<u2", 1, None), ("<u2", 64, False), ("<u4", 7, True), (">i4", 2**20, None)],
)
def test_token_counts_match_sequential_scan(
    spark, tmp_path, dtype, block_tokens, in_ranges
):
    files = {
        "random.bin": np.random.default_rng(1).choice([END, *range(9)], 900).tolist(),
        "one long é%20.bin": [5] * 700 + [END],
        "empty documents.bin": [END] * 3,
        "unterminated.bin": [1, END, 2, 3],
        "its copy.bin": [1, END, 2, 3],
        "astride.bin": [0x0200, 0x0001],
        "nothing.bin": [],
    }
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, dtype).tobytes() + b"\x02")
    actual = {name: [] for name in files}
    for row in records(
        count_tokens(spark, str(tmp_path), END, dtype, block_tokens, in_ranges)
    ):
        actual[row.pop("path").rpartition("/")[2]].append(tuple(row.values()))
    assert {name: sorted(rows) for name, rows in actual.items()} == {
        name: reference_document_index(tokens) for name, tokens in files.items()
    }


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert records(count_tokens(spark, str(tmp_path), END)) == []
