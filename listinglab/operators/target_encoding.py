"""Target encoding for districts: a smoothed mean price per square metre without label leakage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull

from listinglab.functions.listings import price_per_m2
from listinglab.market import DISTRICT_PRICE, SMOOTHING_ROWS
from listinglab.operators.lookup import Lookup
from listinglab.operators.splits import explode_folds, is_train


def compute_district_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Sum and count prices per square metre by operation type, `keys` and district."""
    return df.groupBy("operation_type", *keys, "district").agg(
        F.sum(price_per_m2()).alias("district_sum"),
        F.count(price_per_m2()).alias("district_rows"),
    )


@dataclass(frozen=True)
class DistrictPriceEncoder:
    """Target encoder that smooths district means towards the operation type's `group_mean`."""

    districts: Lookup
    groups: Lookup

    @classmethod
    def fit(cls, df: DataFrame) -> DistrictPriceEncoder:
        """Fit in one pass over `df`; the group means are rolled up from the district totals."""
        return cls._from_totals(compute_district_totals(df), ["operation_type"])

    @classmethod
    def fit_per_fold(cls, df: DataFrame, num_folds: int) -> DistrictPriceEncoder:
        """Fit each `fold` on its out-of-fold rows (`own_fold` != `fold`), in a single pass."""
        keys = ["operation_type", "fold"]
        train_totals = explode_folds(
            compute_district_totals(df, "own_fold"), num_folds
        ).where(is_train())
        sums = (F.sum(name).alias(name) for name in ("district_sum", "district_rows"))
        return cls._from_totals(
            train_totals.groupBy(*keys, "district").agg(*sums), keys
        )

    @classmethod
    def _from_totals(
        cls, totals: DataFrame, keys: Sequence[str]
    ) -> DistrictPriceEncoder:
        districts = Lookup.of(totals, [*keys, "district"])
        mean = try_divide(F.sum("district_sum"), F.sum("district_rows"))
        group_means = districts.entries.groupBy(*keys).agg(mean.alias("group_mean"))
        return cls(districts, districts.part(group_means, keys))

    def encode(
        self,
        df: DataFrame,
        in_fit_set: Column | None = None,
        k: int | Column = SMOOTHING_ROWS,
    ) -> DataFrame:
        """Add the district price and its row count, `district_rows` (0 for an unseen district).

        Rows matching `in_fit_set` get leave-one-out encoding. The group mean acts as a prior with
        a weight of `k` rows, so an unseen district gets exactly that mean.
        """
        total = zeroifnull("district_sum")
        count = zeroifnull("district_rows")
        loo_total, loo_count = total, count
        if in_fit_set is not None:
            loo_total -= when(in_fit_set, price_per_m2()).otherwise(0)
            loo_count -= in_fit_set.cast("int")
        smoothed = try_divide(loo_total + k * col("group_mean"), loo_count + k)
        joined = self.groups.join(self.districts.join(df))
        encoded = joined.withColumns({DISTRICT_PRICE: smoothed, "district_rows": count})
        return encoded.drop("district_sum", "group_mean")


def with_district_price(
    df: DataFrame, fit_condition: Column | None = None, k: int = SMOOTHING_ROWS
) -> DataFrame:
    """Fit the encoder on rows matching `fit_condition` (default: all), then encode every row."""
    fit_condition = lit(True) if fit_condition is None else fit_condition
    return DistrictPriceEncoder.fit(df.where(fit_condition)).encode(
        df, fit_condition, k
    )
