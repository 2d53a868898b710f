"""Dictionary encoding of categorical values as integer codes.

A dictionary is a table with the group keys, `column_name`, `value` and `code`. It grows with
the data, so it is joined as a DataFrame and never collected into a list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from listinglab.functions.reshape import explode_records
from listinglab.operators.lookup import Lookup
from listinglab.operators.ordering import with_row_number

ENTRY_KEYS = ("column_name", "value")


def explode_categories(columns: Sequence[str]) -> Column:
    """Return a generator expression that unpivots `columns` into (`column_name`, `value`) rows."""
    return explode_records(
        {"column_name": name, "value": F.col(name)} for name in columns
    )


def build_sorted_dictionary(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Assign zero-based codes to the distinct values per group and column, in code point order."""
    values = (
        df.select(*keys, explode_categories(columns)).dropna(subset="value").distinct()
    )
    encoded = with_row_number(
        values, [*keys, "column_name"], ["value"], "code", start=0
    )
    return encoded.withColumn("code", F.col("code").cast("int"))


def build_dictionary_from_lists(
    df: DataFrame, keys: Sequence[str], array_cols: Mapping[str, str]
) -> DataFrame:
    """Encode values by array index; `array_cols` maps each column to its array of categories."""
    exploded = explode_records(
        {"column_name": name, "list": F.col(col)} for name, col in array_cols.items()
    )
    entries = posexplode("list").alias("code", "value")
    return df.select(*keys, exploded).select(*keys, "column_name", entries)


def build_dictionary_lookup(dictionary: DataFrame, keys: Sequence[str]) -> Lookup:
    return Lookup.of(
        dictionary.select(*keys, *ENTRY_KEYS, "code"), [*keys, *ENTRY_KEYS]
    )


def with_category_codes(
    df: DataFrame, dictionary: Lookup, columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_code` for each column from the group's dictionary; unseen values get null."""
    keys = [key for key in dictionary.keys if key not in ENTRY_KEYS]
    for name in columns:
        entries = dictionary.entries.where(F.col("column_name") == name)
        entries = entries.selectExpr(*keys, f"value AS {name}", f"code AS {name}_code")
        df = dictionary.part(entries, [*keys, name]).join(df)
    return df
