from datetime import datetime
from itertools import count, islice

from tests.models.by_hand import bucket

JANUARY, FEBRUARY, MARCH = (datetime(2020, month, 1) for month in (1, 2, 3))
MONDAY = datetime(2026, 7, 6)


def generate_ids_in_bucket(target_bucket: int, num_ids: int) -> list[str]:
    """Return IDs that hash to `target_bucket` out of 100 buckets.

    Buckets below 20 form the test split, and the bucket modulo 5 is the fold.
    """
    return list(
        islice(
            (key for key in map(str, count()) if bucket(key, 100) == target_bucket),
            num_ids,
        )
    )


def make_listing(
    key,
    district="A",
    price=1.0,
    surface=1.0,
    kind="Casa",
    operation="Venta",
    on=JANUARY,
):
    return str(key), on, district, float(surface), kind, operation, float(price)


def make_prediction_log_row(
    key,
    district="A",
    surface=1.0,
    operation="Venta",
    at=MONDAY,
    version="1",
    latency=1.0,
):
    return (
        key,
        at,
        operation,
        district,
        float(surface),
        "Casa",
        10.0 * key,
        version,
        latency,
    )
