import pytest

from listinglab.plans.listings import cleaning, reposts
from listinglab.plans.profiling import raw_export
from tests.support import INF, NAN

COLUMNS = (
    "id l2 l4 surface_total surface_covered price currency lat lon created_on".split()
)
ROWS = [
    ("a", "Q", "x", 100.0, 80.0, 1000.0, "USD", 1.0, None, "2020-01-02"),
    ("b", "Q", "x", 100.0, 80.0, 1000.0, "USD", 1.0, NAN, "2020-01-01"),
    ("c", "Q", "x", 5.0, 10.0, 50.0, "USD", 4.0, 7.0, None),
    ("d", "Q", "X", NAN, 20.0, 700.0, "PEN", None, None, None),
    ("e", "Q", None, None, INF, None, "usd", None, None, None),
    ("f", None, "x", 0.0, None, 7.0, "PEN", None, None, None),
]


@pytest.fixture
def source(given):
    return given(
        raw_listings=[dict(zip(COLUMNS, row), operation_type="Venta") for row in ROWS]
    )


def test_location_cardinality(spark, source, expect):
    null_levels = ((level, 0, 6) for level in ("l1", "l3", "l5", "l6"))
    expect(
        raw_export.location_cardinality(spark, source),
        ("l2", 1, 1),
        ("l4", 2, 1),
        *null_levels,
    )


def test_category_value_counts(spark, source, expect):
    actual_df = raw_export.category_value_counts(spark, source).where(
        "column_name = 'currency'"
    )
    expected = (
        ("Q", "USD", 3, 0.6),
        ("Q", "PEN", 1, 0.2),
        ("Q", "usd", 1, 0.2),
        (None, "PEN", 1, 1.0),
    )
    expect(actual_df.drop("column_name"), *expected)


def test_top_districts(spark, source, expect):
    expected = ("Q", 1, "x", 3), ("Q", 2, "X", 1), ("Q", 3, None, 1), (None, 1, "x", 1)
    expect(raw_export.top_districts(spark, source), *expected)


def test_surface_coverage(spark, source, expect):
    expect(
        raw_export.surface_coverage(spark, source),
        ("Q", 5, 3, 1, 1, 20.0, 3, 1, 35 / 3, 20.0, 3, 4),
        (None, 1, 1, 0, 0, 0.0, 0, 0, None, None, 1, 1),
    )


def test_surface_price_correlation(spark, source, expect):
    actual_df = raw_export.surface_price_correlation(spark, source)
    surface_total_df = actual_df.where("surface_column = 'surface_total'").drop(
        "surface_column"
    )
    expect(surface_total_df, ("Q", 3, 1.0), (None, 0, None))


def test_feature_correlation(spark, source, expect):
    expect(
        raw_export.feature_correlation(spark, source).where("feature_a = 'lat'"),
        ("Venta", "lat", "lon", 1, None),
        ("Venta", "lat", "rooms", 0, None),
        ("Venta", "lat", "surface_covered", 3, -1.0),
        ("Venta", "lat", "surface_total", 3, -1.0),
    )


def test_cleaning_funnel(spark, source, expect):
    expect(cleaning.cleaning_funnel(spark, source), ("Q", 5, 4, 3, 3, 1, 1, 1, 1))


def test_price_bounds(spark, source, expect):
    bounds = 2 + 0.04 * (50 - 2), 1000.0
    expect(cleaning.price_bounds(spark, source), ("Venta", 5, *bounds, *bounds, 1, 1))


def test_impute_coordinates(spark, source, expect):
    expect(
        cleaning.impute_coordinates(spark, source).drop("l2", "l4"),
        *((key, 1.0, 7.0, False, True) for key in "ab"),
        ("c", 4.0, 7.0, False, False),
        *((key, None, None, False, False) for key in "def"),
    )


def test_tiny_surface_listings(spark, source, expect):
    expect(
        cleaning.tiny_surface_listings(spark, source),
        ("c", "Venta", "x", None, 5.0, 50.0, 10.0, 1),
        ("f", "Venta", "x", None, 0.0, 2.0, None, 2),
    )


def test_repost_groups(spark, source, expect):
    expected = ("b", "2020-01-01", 0, "b", 1, 2), ("a", "2020-01-02", 0, "b", 2, 2)
    expect(reposts.repost_groups(spark, source), *expected)


def test_duplicate_report(spark, source, expect):
    expected = ("Q", 5, 5, 1, 2, 1, 2), (None, 1, 1, 0, 0, 0, 0)
    expect(reposts.duplicate_report(spark, source), *expected)
