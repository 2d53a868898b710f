"""Synthetic labelled findings to train on until real ones exist. All values are random."""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    get,
    initcap,
    inline,
    lit,
    pmod,
    replace,
    sequence,
    split,
    struct,
    transform,
    upper,
    xxhash64,
)

from listinglab.llm.secret_features import COMMON_WORDS

HEX = string.hexdigits[:16]
ALPHANUMERIC = string.ascii_letters + string.digits
BASE64_ALPHABET = ALPHANUMERIC + "+/"

SECRET_NAMES = (
    "token",
    "api_key",
    "PASSWORD",
    "client_secret",
    "auth",
    "db_pass",
    "accessKey",
)
IDENTIFIER_NAMES = (
    "sha256",
    "commit",
    "checksum",
    "request_id",
    "etag",
    "uuid",
    "public_key",
)
OTHER_NAMES = ("name", "title", "value", "note", "url", "date", "class")
ASSIGNMENTS = (' = "', "=", ": ", '": "', " = '", " = ")
SAMPLE_FILES = (
    "tests/fixtures/login.py",
    "docs/setup.md",
    "examples/demo.js",
    "yarn.lock",
)
CONFIG_FILES = (".env", "config/production.yml", "deploy/main.tf")
OTHER_FILES = ("", "web", "forum", "src/main.py", "lib/client.go", "notes.txt")


class _RandomColumnGenerator:
    """Generates pseudorandom columns determined only by the row's `id` and the seed."""

    def __init__(self, seed: int):
        self.salts = count(seed << 16)

    def below(self, upper_bound: int, *extra_cols: Column) -> Column:
        return pmod(
            xxhash64("id", lit(next(self.salts)), *extra_cols), lit(upper_bound)
        ).cast("int")

    def pick(self, choices: Sequence[Column | str]) -> Column:
        return get(array(*map(lit, choices)), self.below(len(choices)))

    def run(
        self, parts: Sequence[str], min_count: int, max_count: int = 0, joint: str = ""
    ) -> Column:
        """Sample `min_count` to `max_count` items from `parts` and join them with `joint`."""
        choices = split(lit(" ".join(parts)), " ")
        positions = sequence(
            lit(1), min_count + self.below(max(1, max_count - min_count + 1))
        )
        sampled = transform(
            positions, lambda pos: get(choices, self.below(len(parts), pos))
        )
        return array_join(sampled, joint)


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic credentials and common false positives for `SecretScanner.fit`."""
    rng = _RandomColumnGenerator(seed)

    def concat(*parts: Column | str) -> Column:
        return F.concat(*map(lit, parts))

    def random_alnum(min_length: int, max_length: int) -> Column:
        return rng.run(ALPHANUMERIC, min_length, max_length)

    syllables = [consonant + vowel for consonant in "bcdhlmnrst" for vowel in "aeiou"]
    word = rng.run(syllables, 4, 22)
    hex_digest = rng.pick([rng.run(HEX, size) for size in (32, 40, 64)])
    value_cols = {
        "prose": concat(" ", rng.run(syllables, 4, joint=" "), " "),
        "assignment": rng.pick(ASSIGNMENTS),
        "digest": rng.pick([hex_digest, hex_digest, upper(hex_digest)]),
        "random": rng.pick(
            [random_alnum(16, 48), concat(rng.run(BASE64_ALPHABET, 22, 86), "=")]
        ),
        "uuid": concat_ws("-", *(rng.run(HEX, size) for size in (8, 4, 4, 4, 12))),
        "password": rng.pick(
            [
                rng.run(ALPHANUMERIC + "!#%&*@", 8, 20),
                concat(
                    initcap(rng.run(syllables, 3, 5)), rng.run(string.digits, 2, 4), "!"
                ),
            ]
        ),
        "branded": rng.pick(
            [
                concat("AKIA", rng.run(string.ascii_uppercase + string.digits, 16)),
                concat(
                    rng.pick(["ghp_", "sk_live_", "sk-", "AIza"]), random_alnum(24, 48)
                ),
                concat(
                    "xoxb-", rng.run(string.digits, 12), "-", rng.run(ALPHANUMERIC, 24)
                ),
                concat(
                    "eyJ", concat_ws(".", *(random_alnum(20, 60) for _ in range(3)))
                ),
                concat(
                    "-----BEGIN PRIVATE KEY-----\n", rng.run(BASE64_ALPHABET, 40, 200)
                ),
            ]
        ),
        "wording": rng.pick(
            [
                rng.pick([word, initcap(word), upper(word)]),
                replace(initcap(rng.run(COMMON_WORDS, 2, 6, " ")), lit(" ")),
                replace(
                    rng.run(COMMON_WORDS, 2, 6, " "), lit(" "), rng.pick(list("_-/."))
                ),
            ]
        ),
        "number": rng.pick(
            [rng.run(string.digits, 8, 24), rng.run(["2024", "07", "31"], 3, 5, "-")]
        ),
        "stand_in": rng.pick(
            [
                rng.pick([rng.run(filler, 8, 40) for filler in "x*0X"]),
                concat("<your-", rng.run(COMMON_WORDS, 1, 3, "-"), ">"),
                concat("${", upper(rng.run(COMMON_WORDS, 2, 3, "_")), "}"),
                concat("YOUR_", upper(rng.run(COMMON_WORDS, 2, 3, "_"))),
                concat(rng.run(COMMON_WORDS, 2, 3, "."), "("),
                concat(rng.pick(["ghp_", "sk-"]), rng.run("x", 16, 36)),
            ]
        ),
    }

    def build_finding(is_secret: bool, value_types: str, prefix: Column) -> Column:
        paths = OTHER_FILES * 2 + SAMPLE_FILES + CONFIG_FILES
        return struct(
            rng.pick([col(value_type) for value_type in value_types.split()]).alias(
                "candidate"
            ),
            prefix.alias("before"),
            col("prose").alias("after"),
            rng.pick(paths + (CONFIG_FILES if is_secret else SAMPLE_FILES) * 2).alias(
                "path"
            ),
            lit(is_secret).alias("is_secret"),
        )

    def build_assignment(names: Sequence[str]) -> Column:
        return concat(col("prose"), rng.pick(names), col("assignment"))

    credential_prefix = rng.pick(
        ["Authorization: Bearer ", "my password is ", "postgres://admin:"]
    )
    templates = [
        build_finding(True, "digest digest random", build_assignment(SECRET_NAMES)),
        build_finding(
            True, "uuid password password branded", build_assignment(SECRET_NAMES)
        ),
        build_finding(True, "digest random password", credential_prefix),
        build_finding(
            True, "branded", rng.pick([col("prose"), build_assignment(OTHER_NAMES)])
        ),
        build_finding(False, "stand_in wording", build_assignment(SECRET_NAMES)),
        build_finding(False, "stand_in wording", credential_prefix),
        build_finding(
            False, "digest random uuid number", build_assignment(IDENTIFIER_NAMES)
        ),
        build_finding(
            False, "wording wording number uuid", build_assignment(OTHER_NAMES)
        ),
        build_finding(False, "wording wording number digest uuid random", col("prose")),
    ]
    values_df = spark.range(0, num_rows, numPartitions=4).withColumns(value_cols)
    return values_df.select(inline(array(rng.pick(templates))))
