import pytest

from listinglab.sources.schemas import TABLE_SCHEMAS, to_ddl
from tests.support import assert_same_rows, make_df


@pytest.fixture
def given(spark):
    """Return a factory that builds an in-memory source from the rows given for each table."""
    return lambda **tables: {
        name: make_df(spark, to_ddl(TABLE_SCHEMAS[name]), rows)
        for name, rows in tables.items()
    }


@pytest.fixture
def expect():
    """Return a helper that asserts a DataFrame contains exactly the given tuples, in any order."""
    return lambda actual_df, *expected_rows: assert_same_rows(
        actual_df,
        [dict(zip(actual_df.columns, row, strict=True)) for row in expected_rows],
    )
