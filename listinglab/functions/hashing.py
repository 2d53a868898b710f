"""Hash expressions for deterministic sampling and content fingerprinting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, lit, md5, substring

from listinglab.market import SEED


def stable_bucket(key_col: str, num_buckets: int, seed: int | Column = SEED) -> Column:
    """Assign a deterministic bucket from the key and seed, independent of other rows.

    Uses the first eight hex digits of MD5('key:seed'), so it can be reproduced outside Spark.
    """
    digest = md5(concat(col(key_col), lit(":"), lit(seed).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets).cast(
        "int"
    )


def fingerprint(col_names: Sequence[str]) -> Column:
    """Compute a null-safe 128-bit hash of `col_names`. Strings are hashed in full.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # Spark's hash skips nulls, so add null indicators to distinguish which column was null.
    hash_inputs = [
        expr for name in col_names for expr in (f"`{name}`", f"isnull(`{name}`)")
    ]
    forward_args = ", ".join(hash_inputs)
    reversed_args = ", ".join(reversed(hash_inputs))
    return F.expr(f"struct(xxhash64(1, {forward_args}), xxhash64(2, {reversed_args}))")
