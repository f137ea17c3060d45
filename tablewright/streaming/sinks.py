"""Sinks that write a stream to a stored table.

Each sink processes all available input, stops, and returns the stored table. When called again with
the same ``path``, even after a crash, it resumes from its checkpoint with exactly-once semantics.
The checkpoint is stored under ``path`` so that it stays in sync with the table.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.errors import InputError
from tablewright.sources.files import Folder, join_path
from tablewright.streaming.store import BatchStore
from tablewright.workspace import SHUFFLE_PARTITIONS_KEY

_CHECKPOINT_DIR = "progress"


class Mergeable(Protocol):
    """A stored table with idempotent merges: each batch ID is applied at most once."""

    store: BatchStore

    def merge(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def read(self) -> DataFrame: ...


def append_stream(stream_df: DataFrame, path: str) -> DataFrame:
    """Append every row of the stream to a Parquet table."""
    data_path = join_path(path, "rows")
    _start(
        stream_df.writeStream.format("parquet").option("path", data_path), path
    ).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(data_path)


def create_streaming_session(
    spark: SparkSession, state_partitions: int = 2
) -> SparkSession:
    """Create an isolated session for streaming, copying the caller's config except shuffle partitions.

    Each state store partition writes a file per batch, so aggregates with few groups should use few
    partitions.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or session.conf.get(key, None) is None:
            session.conf.set(key, value)
    session.conf.set(SHUFFLE_PARTITIONS_KEY, state_partitions)
    return session


def publish_streaming_aggregate(
    spark: SparkSession, aggregate_df: DataFrame, path: str
) -> DataFrame:
    """Overwrite the table after each batch of a streaming aggregate, which may use another session."""
    store = BatchStore(spark, path)
    _require_checkpoint(spark, store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.is_due(batch_id):
            store.replace(batch_df, batch_id)
        else:
            # Spark commits a batch's state only when it is computed, so replays must be computed too.
            batch_df.write.format("noop").mode("overwrite").save()

    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    _start(writer, path).awaitTermination()
    return store.read()


def merge_stream(stream_df: DataFrame, table: Mergeable) -> DataFrame:
    """Merge every batch of the stream into the table."""
    _require_checkpoint(stream_df.sparkSession, table.store)
    _start(
        stream_df.writeStream.foreachBatch(table.merge), table.store.path
    ).awaitTermination()
    return table.read()


def _require_checkpoint(spark: SparkSession, store: BatchStore) -> None:
    """Raise if the table has committed batches but no checkpoint.

    A new stream starts at batch ID 0, so its first batches would be skipped as replays.
    """
    if store.next_batch and not Folder(spark, store.path).has(_CHECKPOINT_DIR):
        raise InputError(
            f"the table at {store.path} was not filled by a stream that can resume"
        )


def _start(writer: DataStreamWriter, path: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", join_path(path, _CHECKPOINT_DIR))
    return writer.trigger(availableNow=True).start()
