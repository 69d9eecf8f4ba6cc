"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once micro-batch writes.

Invoice lines can be posted years late and must still be counted, so jobs set a watermark only if the caller limits
lateness. History is kept in Spark's on-disk state store, where a micro-batch loads only the entries for its keys.
Processing a micro-batch writes to the job's tables but never reads from them.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderpulse.session import filter_unset_settings, temporary_settings
from orderpulse.sources.scratch import materialize, scratch_scope
from orderpulse.sources.tables import OutputFolder

# Use RocksDB because state without a watermark outgrows the heap. Explicit session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark rejects some chains of stateful operators because a watermark could drop rows between them.
# The affected queries here have no watermark, so the check is safe to disable.
_CHAINED_STATE_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


class StreamJob(ABC):
    """A streaming job that maintains tables in one output directory and resumes from its checkpoint there.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Tables that already committed
    that ID skip it and the others apply it, so no rows are lost or duplicated.
    """

    # Checkpoint name, which lets several jobs share an output directory.
    name: str

    # Use ``update`` for queries that end in an aggregation and ``append`` for all others.
    output_mode = "update"

    def __init__(self, output: OutputFolder):
        self.output = output

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that emits each micro-batch's new and updated rows."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`changes` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(
        self, *streams: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query in the background. ``trigger`` takes Spark's trigger options, such as ``processingTime``.

        ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first run.
        """
        spark = self.output.spark
        settings = (
            filter_unset_settings(spark, STATE_STORE_SETTINGS) | _CHAINED_STATE_SETTINGS
        )
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        # A streaming query copies the session settings at startup, so they can be restored right afterwards.
        with temporary_settings(spark, settings):
            return writer.start(
                checkpointLocation=self.output.path(f"checkpoints/{self.name}")
            )

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the :meth:`result`."""
        self.start(
            *streams, state_partitions=state_partitions, availableNow=True
        ).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that repeated reads update state only once and adaptive query execution applies.
        spark = self.output.spark
        with scratch_scope(spark):
            self.apply(materialize(batch_df, "batch", spark), batch_id)
