"""Helpers for starting streaming queries and reading their output tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from farelens.filesystem import join_path
from farelens.session import session_settings
from farelens.sources.tables import SCHEMAS

# For state that grows with the input: store it on disk in RocksDB and checkpoint only the changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# For state with only a few rows. Tasks aggregate before the shuffle, so one partition is enough.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "1"}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        files_per_batch: Maximum files per micro-batch. Defaults to all available files.
        poll_every: Processing-time trigger interval, such as "1 minute". By default the stream
            processes the available files and stops, and the next run resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with the configured limit on files per micro-batch."""
        # By default Spark ignores files modified more than a week before the newest one.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch is None:
            return reader
        return reader.option("maxFilesPerTrigger", self.files_per_batch)


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and a function that reads its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()


def read_table_stream(
    spark: SparkSession, folder: str, table_name: str, trigger: TriggerConfig
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the table's declared schema."""
    return trigger.reader(spark).schema(SCHEMAS[table_name]).parquet(folder)


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    trigger: TriggerConfig,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointing under `output_dir` alongside its output."""
    writer = writer.option(
        "checkpointLocation", join_path(output_dir, "_progress", name)
    )
    if trigger.poll_every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger.poll_every)
    # A streaming query copies the session's settings when it starts.
    with session_settings(spark, settings or {}):
        return writer.start()
