"""Spark session setup and the size thresholds at which operators switch execution plans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARTITIONS = 16_384

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class SizeThreshold:
    """A session config entry for the size above which an operator uses its fully distributed plan."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a lookup table to broadcast.
BROADCAST_THRESHOLD_BYTES = SizeThreshold("spark.listinglab.broadcastBytes", 32 * 2**20)
# Maximum number of rows to sort without checking for skew, or to merge without a shuffle.
MAX_UNSLICED_ROWS = SizeThreshold("spark.listinglab.unslicedRows", 100_000)
# Maximum number of models fitted concurrently, each running its own Spark jobs.
MAX_CONCURRENT_FITS = SizeThreshold("spark.listinglab.concurrentFits", 12)


def get_target_partitions(spark: SparkSession) -> int:
    """Return a partition count that gives each core several tasks."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        MAX_PARTITIONS,
        max(4 * spark.sparkContext.defaultParallelism, shuffle_partitions),
    )


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("listinglab")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to each item in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS.of(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
