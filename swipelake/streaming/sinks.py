"""Streaming sinks with exactly-once semantics.

Each sink writes its table to ``<root>/table`` and its checkpoint to ``<root>/checkpoint``.
Restarting a job with the same root resumes from the checkpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from swipelake.session import configure_session, set_defaults
from swipelake.sources.versioned import VersionedTable, retrying

# Default to RocksDB so state can exceed the heap, with changelog checkpointing so each
# micro-batch persists only its changes. Session settings take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` callback that returns its current output."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the sink's contents."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def follow(self, interval: str = "30 seconds") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        return self.writer.trigger(processingTime=interval).start()


def append_to_files(df: DataFrame, root: str) -> StreamJob:
    """Append a stream to a Parquet sink. Its metadata log hides files from uncommitted batches."""
    path = f"{root}/table"
    writer = _create_stream_writer(df, root).format("parquet").option("path", path)
    return StreamJob(
        writer, lambda: df.sparkSession.read.schema(df.schema).parquet(path)
    )


def apply_to_table(
    df: DataFrame,
    root: str,
    output_mode: str,
    apply_batch: Callable[[VersionedTable, DataFrame], VersionedTable],
    partition_by: str | None = None,
    schema: StructType | str | None = None,
) -> StreamJob:
    """Commit ``apply_batch(table, batch_df)`` for each micro-batch, using ``output_mode``.

    Each commit records its batch ID, so a batch replayed after a restart is not applied twice.
    Pass ``schema`` if the table schema differs from the stream schema.
    """

    def open_table() -> VersionedTable:
        return VersionedTable.open(
            df.sparkSession, f"{root}/table", partition_by, schema or df.schema
        )

    @retrying
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = open_table()
        if batch_id > table.notes.get("batch_id", -1):
            apply_batch(table, batch_df).commit(batch_id=batch_id)
        else:
            # Force evaluation: the state store only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        _create_stream_writer(df, root)
        .outputMode(output_mode)
        .foreachBatch(commit_batch)
    )
    return StreamJob(writer, lambda: open_table().read())


def for_each_batch(
    df: DataFrame,
    root: str,
    action: Callable[[DataFrame], None],
    read: Callable[[], DataFrame],
) -> StreamJob:
    """Run ``action`` on each micro-batch. It must be idempotent, as restarts can replay a batch."""
    return StreamJob(
        _create_stream_writer(df, root).foreachBatch(
            lambda batch_df, _: action(batch_df)
        ),
        read,
    )


def _create_stream_writer(df: DataFrame, root: str) -> DataStreamWriter:
    configure_session(df.sparkSession)
    set_defaults(df.sparkSession, _STATE_STORE_CONFIG)
    return df.writeStream.option("checkpointLocation", f"{root}/checkpoint")
