"""Base class and shared helpers for streaming jobs: sources, checkpoints and sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from funnelwright.declarations import InputTable
from funnelwright.operators.joins import union_all
from funnelwright.session import (
    PARQUET_BYTES_PER_TASK,
    SHUFFLE_PARTITIONS,
    state_partitions,
    task_size_conf,
    temporary_settings,
)
from funnelwright.storage.files import FileSystem, file_stream_reader
from funnelwright.storage.tables import StoredTable
from funnelwright.storage.warehouse import Layer, Warehouse

# For state with one row per channel and week. Use few partitions, since each writes files in every micro-batch.
SMALL_STATE_CONF = {SHUFFLE_PARTITIONS: "4"}


def large_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config for state that grows with the data: RocksDB instead of the heap, and one partition
    per core unless the session overrides it. The partition count cannot change after the first run.
    """
    prefix = "spark.sql.streaming.stateStore"
    return task_size_conf(spark, PARQUET_BYTES_PER_TASK) | {
        SHUFFLE_PARTITIONS: str(state_partitions(spark)),
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
    }


class StreamingJob(ABC):
    """Base class for jobs that stream Parquet files from ``<table name>/`` under a landing directory."""

    name: ClassVar[str]
    inputs: ClassVar[tuple[InputTable, ...]]
    settings: Mapping[str, str] = {}
    read_options: Mapping[str, int] = {}

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, given one stream per input."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def finish(self) -> None:
        """Run any work that cannot be done per batch, after the streams have stopped. A no-op by default."""

    def open_streams(self, landing: str) -> list[DataFrame]:
        streams = []
        for table in self.inputs:
            input_dir = f"{landing}/{table.name}"
            FileSystem(self.spark, input_dir).make_folder(input_dir)
            reader = (
                file_stream_reader(self.spark)
                .schema(table.schema)
                .options(**self.read_options)
            )
            streams.append(reader.parquet(input_dir, recursiveFileLookup=True))
        return streams

    def start(self, landing: str, every: str | None) -> list[StreamingQuery]:
        """Start or resume streaming from a directory with a trigger interval such as ``5 minutes``.

        Without an interval, the queries process all available data and then stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_dir = self.warehouse.path(Layer.STATE, self.name, "checkpoints")
        with temporary_settings(self.spark, self.settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{query_name}"
                )
                for query_name, writer in self.writers(
                    *self.open_streams(landing)
                ).items()
            ]

    def follow(
        self, landing: str, every: str, finish_after_seconds: int = 24 * 3600
    ) -> None:
        """Stream until a query fails or is stopped, pausing to call ``finish`` daily (by default) and at the end."""
        is_stopped = False
        while not is_stopped:
            self.spark.streams.resetTerminated()
            queries = self.start(landing, every)
            try:
                is_stopped = self.spark.streams.awaitAnyTermination(
                    finish_after_seconds
                )
            finally:
                for query in queries:
                    query.stop()
            self.catch_up(landing)

    def catch_up(self, landing: str) -> None:
        """Process the data that has arrived since the last run, then stop and call ``finish``."""
        self.process(landing)
        self.finish()

    def process(self, landing: str) -> None:
        """Run the queries until all available data has been processed."""
        queries = self.start(landing, every=None)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def for_each_batch(
    process_batch: Callable[..., None], *streams: DataFrame
) -> DataStreamWriter:
    """Call ``process_batch(batch, *dfs)`` for every micro-batch, numbered from 1, with the new rows of each stream.

    The streams advance together under one checkpoint. ``process_batch`` must be idempotent. Each micro-batch
    is cached, so its files are read only once.
    """
    stream_columns = [stream.columns for stream in streams]

    def split_and_process(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            dfs = [
                batch_df.filter(col("_stream") == index).select(*cols)
                for index, cols in enumerate(stream_columns)
            ]
            process_batch(batch_id + 1, *dfs)
        finally:
            batch_df.unpersist()

    combined = union_all(
        stream.withColumn("_stream", lit(index)) for index, stream in enumerate(streams)
    )
    return combined.writeStream.foreachBatch(split_and_process)


def write_updates(
    aggregated_df: DataFrame,
    table: StoredTable,
    write_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Write the groups updated by each micro-batch, using one of the table's write methods."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id + 1):
            # The batch was written before a restart, but Spark must still evaluate it to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_fn(batch_df, batch_id + 1)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)
