"""Data type, not-null and primary key constraints, validated before loading a table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, isnull, when

from listinglab.functions.numbers import not_nan
from listinglab.functions.reshape import alias_columns
from listinglab.operators.lookup import join_lookup
from listinglab.sources.schemas import Schema


class ConstraintError(ValueError):
    """Raised when a load fails validation. `violations` maps each violated rule to its details."""

    def __init__(self, violations: dict[str, object]):
        super().__init__(f"the load breaks constraints: {violations}")
        self.violations = violations


def has_violations() -> Column:
    return col("broken_rules") != ""


@dataclass(frozen=True)
class Constraints:
    """Every column of `schema` is required and `key` is unique. Rules are named 'rule:column'."""

    schema: Schema
    key: str

    @property
    def rules(self) -> list[str]:
        return [*(f"not_null:{name}" for name in self.schema), self._unique_rule]

    @property
    def _unique_rule(self) -> str:
        return f"unique:{self.key}"

    def is_complete(self) -> Column:
        return ~reduce(or_, self._missing().values())

    def enforce(self, df: DataFrame) -> None:
        """Raise `ConstraintError` on any violation. Only keys and counts are shuffled."""
        dtypes = dict(df.dtypes)
        mistyped = [
            name for name, dtype in self.schema.items() if dtypes.get(name) != dtype
        ]
        if mistyped:
            raise ConstraintError(
                {f"type:{name}": dtypes.get(name, "absent") for name in mistyped}
            )
        counts = {
            rule: count_if(is_missing) for rule, is_missing in self._missing().items()
        }
        counts[self._unique_rule] = when(F.count(self.key) > 1, F.count(self.key))
        per_key = df.groupBy(self.key).agg(*alias_columns(counts))
        totals = (
            per_key.agg(*alias_columns({rule: F.sum(rule) for rule in counts}))
            .first()
            .asDict()
        )
        if any(totals.values()):
            raise ConstraintError(
                {rule: count for rule, count in totals.items() if count}
            )

    def with_broken_rules(self, df: DataFrame) -> DataFrame:
        """Add comma-separated `broken_rules`. All rows with a duplicate key violate uniqueness."""
        key_counts = df.groupBy(self.key).agg(F.count(self.key).alias("_copies"))
        flagged = join_lookup(df, key_counts.where(col("_copies") > 1), [self.key])
        checks = {**self._missing(), self._unique_rule: col("_copies").isNotNull()}
        violations = concat_ws(
            ",", *(when(failed, rule) for rule, failed in checks.items())
        )
        return flagged.select(*df.columns, violations.alias("broken_rules"))

    def _missing(self) -> dict[str, Column]:
        return {
            f"not_null:{name}": isnull(not_nan(name) if dtype == "double" else name)
            for name, dtype in self.schema.items()
        }
