"""Reproducible train/test splits and cross-validation folds that avoid shuffling the input."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from listinglab.functions.dates import month_start
from listinglab.functions.hashing import stable_bucket
from listinglab.functions.numbers import ceil_share
from listinglab.functions.reshape import explode_values
from listinglab.market import NUM_FOLDS, SEED, TEST_FRACTION
from listinglab.operators.lookup import join_lookup
from listinglab.operators.ranks import select_at_ranks

TEST_PERCENT = round(100 * TEST_FRACTION)
# Number of leading hash bits used to bucket rows before sorting.
HASH_BUCKET_BITS = 10


def is_train() -> Column:
    return expr("split = 'train'")


def is_test() -> Column:
    return expr("split = 'test'")


def with_hash_split(df: DataFrame, seed: int | Column = SEED) -> DataFrame:
    """Add `split`, about 80% 'train' and 20% 'test', based only on a hash of `id`."""
    is_holdout = stable_bucket("id", 100, seed) < TEST_PERCENT
    return df.withColumn("split", when(is_holdout, "test").otherwise("train"))


def with_three_way_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Like `with_hash_split`, with another 20% of the rows assigned to 'validation'."""
    split_index = floor(stable_bucket("id", 100, seed) / TEST_PERCENT).cast("int")
    holdout_label = get(lit(["test", "validation"]), split_index)
    return df.withColumn("split", coalesce(holdout_label, lit("train")))


def with_month_split(df: DataFrame, month: str) -> DataFrame:
    """Add `split`: 'test' in `month` (yyyy-MM) and 'train' before it. Later rows are dropped."""
    created_month = month_start("created_on")
    test_month = lit(date.fromisoformat(f"{month}-01"))
    split = when(created_month < test_month, "train").otherwise("test")
    return df.where(created_month <= test_month).withColumn("split", split)


def with_hash_fold(
    df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add `own_fold`, the row's validation fold, based only on a hash of `id`."""
    _check_folds(num_folds)
    return df.withColumn("own_fold", stable_bucket("id", num_folds, seed))


def explode_folds(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Replicate each row per `fold`; `split` is 'valid' in its `own_fold`, otherwise 'train'.

    This also works on data pre-aggregated by `own_fold`, which is far cheaper than on raw rows.
    """
    split = when(col("fold") == col("own_fold"), "valid").otherwise("train")
    return df.withColumn("fold", explode_values(range(num_folds))).withColumn(
        "split", split
    )


def with_exact_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`, with exactly ceil(test_fraction * n) of each group's n rows in 'test'."""
    split_df = _split_by_hash_rank(
        df, keys, [ceil_share("n", test_fraction)], seed, "split"
    )
    return split_df.withColumn(
        "split", when(col("split") == 0, "test").otherwise("train")
    )


def with_equal_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add `fold`, splitting each group evenly; any remainder is spread over the first folds."""
    _check_folds(num_folds)
    end_ranks = [
        expr(f"n DIV {num_folds} * {k} + least(n % {num_folds}, {k})")
        for k in range(1, num_folds)
    ]
    return _split_by_hash_rank(df, keys, end_ranks, seed, "fold")


def _check_folds(num_folds: int) -> None:
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")


def _split_by_hash_rank(
    df: DataFrame,
    keys: Sequence[str],
    end_ranks: Sequence[Column],
    seed: int,
    output_col: str,
) -> DataFrame:
    """Rank each group by a hash of its unique `id` and number the splits delimited by `end_ranks`.

    Only the sort keys at the split boundaries are selected; each row is then compared with them.
    """
    id_hash = xxhash64(lit(seed), "id")
    rank_key = struct(id_hash.alias("draw"), "id")
    leading_bits = shiftright(id_hash, 64 - HASH_BUCKET_BITS)
    boundaries = select_at_ranks(df, keys, rank_key, leading_bits, end_ranks)
    split_index = " + ".join(
        f"if(_ticket <= picked[{k}], 0, 1)" for k in range(len(end_ranks))
    )
    joined = join_lookup(df.withColumn("_ticket", rank_key), boundaries.drop("n"), keys)
    return joined.select(*df.columns, expr(split_index).alias(output_col))
