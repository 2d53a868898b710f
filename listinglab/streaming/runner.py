"""Read file streams and process them in micro-batches with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from listinglab.operators.duplicates import deduplicate_within_batches
from listinglab.session import configured
from listinglab.sources.readers import Source, conform_to_schema, resolve_table
from listinglab.sources.schemas import TABLE_SCHEMAS, to_ddl
from listinglab.sources.tables import Table

STATE_STORE = "spark.sql.streaming.stateStore"
# Deduplication state is large, so keep it on disk in RocksDB and checkpoint only the changelog.
ROCKSDB_STATE_CONFIG = {
    f"{STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Batch size, trigger and state settings for a streaming query.

    `every` is the trigger interval, e.g. '30 seconds'. If unset, the job processes the available
    files and returns. `state_partitions` is fixed by a job's first run and defaults to the
    session's shuffle partition count.
    """

    files_per_batch: int = 1_000
    every: str | None = None
    state_partitions: int | None = None

    def arrivals(
        self, spark: SparkSession, source: Source, table_name: str
    ) -> DataFrame:
        """Return the stream supplied for `table_name`, or stream from its folder or output table."""
        df_or_path = resolve_table(source, table_name)
        if isinstance(df_or_path, DataFrame):
            return conform_to_schema(df_or_path, table_name)
        reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        source_table = Table(spark, df_or_path)
        return reader.parquet(
            source_table.appended_files() if source_table.exists() else df_or_path
        )

    def first_arrivals(self, stream_df: DataFrame, key: str) -> DataFrame:
        """Deduplicate by `key` across all micro-batches and runs, keeping the first occurrence."""
        return deduplicate_within_batches(stream_df, key).dropDuplicates([key])

    def run(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
        commit_table: Table,
    ) -> None:
        """Call `batch_handler` with each micro-batch and a tag that is stable across retries.

        Writing with that tag makes the batch idempotent. A batch is committed once `commit_table`,
        the last table the handler writes, has the tag. The streaming checkpoint is stored in that
        table's folder.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_tag = f"batch-{batch_id}"
            if commit_table.has(batch_tag):
                # Already committed, but the batch must still be consumed to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                batch_handler(batch_df, batch_tag)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{commit_table.path}/_progress")
            .trigger(**trigger)
        )
        spark = stream_df.sparkSession
        conf = {
            key: spark.conf.get(key, None) or value
            for key, value in ROCKSDB_STATE_CONFIG.items()
        }
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings when it starts.
        with configured(spark, conf):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
