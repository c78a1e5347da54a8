"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reeltally.errors import LostCheckpointError
from reeltally.settings import default_settings
from reeltally.storage.files import FileSystem
from reeltally.storage.journal import Journal
from reeltally.storage.scratch import scratch_folder, scratch_scope
from reeltally.storage.warehouse import Batch, Warehouse

# Keep operator state on disk instead of on the heap, and avoid a read before every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSink:
    """A sink that writes one named stream to a warehouse.

    The checkpoint is stored inside the warehouse because their batch IDs must stay in sync. By
    default the stream processes all available data and stops; pass, for example,
    `trigger={"processingTime": "5 minutes"}` to keep it running. `after_commit` is called with the
    warehouse after every batch, and is retried if the stream stopped before it returned.
    """

    warehouse: Warehouse
    name: str
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    after_commit: Callable[[Warehouse], object] | None = None

    def start(
        self, stream: DataFrame, process_batch: Callable[..., object], *args
    ) -> StreamingQuery:
        """Commit `process_batch(transaction, batch_df, *args)` per batch of a stateless stream."""
        return self._launch(
            stream.writeStream.foreachBatch(self._handler(process_batch, *args))
        )

    def start_updates(
        self, aggregated: DataFrame, process_batch: Callable[..., object]
    ) -> StreamingQuery:
        """Commit `process_batch(transaction, updated_rows)` per batch of a streaming aggregation."""
        handler = self._handler(process_batch)

        def handle_batch(updated_rows: DataFrame, batch_id: int) -> None:
            # Spark only advances its state if the batch is fully evaluated, even on a retry.
            try:
                updated_rows.persist().count()
                handler(updated_rows, batch_id)
            finally:
                updated_rows.unpersist()

        return self._launch(
            aggregated.writeStream.outputMode("update").foreachBatch(handle_batch)
        )

    def start_files(self, stream: DataFrame, folder: str) -> StreamingQuery:
        """Append a stream to a Parquet directory. Spark's file sink keeps its own commit log."""
        return self._launch(stream.writeStream.format("parquet").option("path", folder))

    def counters(self) -> DataFrame:
        """Return one row with the counts of received and committed batches across all restarts."""
        committed_count = self.warehouse.snapshot().batches_applied(self.name)
        return self.warehouse.spark.sql(
            "SELECT bigint(:taken) AS queue_push_count, bigint(:published) AS queue_pop_count",
            args={"taken": self._intake().last_number(), "published": committed_count},
        )

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.root}/_streams/{self.name}"

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint = FileSystem(self.warehouse.spark, f"{self._folder}/checkpoint")
        received_count = self._intake().last_number()
        if received_count and not checkpoint.exists(f"offsets/{received_count - 1}"):
            raise LostCheckpointError(
                f"{checkpoint.root} lacks batch {received_count - 1}, so new batches would pass for repeats."
                " Restore it, or stream only the rows not yet taken in, under a new name."
            )
        writer = writer.option("checkpointLocation", checkpoint.root)
        with default_settings(self.warehouse.spark, _STATE_SETTINGS):
            return writer.trigger(**self.trigger).start()

    def _intake(self) -> Journal:
        return Journal(self.warehouse.spark, f"{self._folder}/intake")

    def _handler(
        self, process_batch: Callable[..., object], *args
    ) -> Callable[[DataFrame, int], None]:
        intake_journal = self._intake()

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            if intake_journal.last_number() == batch_id:
                intake_journal.write(batch_id + 1, {"batch": batch_id})
            with scratch_scope():
                self.warehouse.apply(
                    Batch(self.name, batch_id), process_batch, batch_df, *args
                )
            if self.after_commit:
                self.after_commit(self.warehouse)

        return handle_batch


def replay(
    start_query: Callable[..., StreamingQuery], *feeds: Sequence[DataFrame]
) -> None:
    """Replay stored feeds, each a sequence of batches. `start_query` receives one stream per feed.

    Each batch is written to a landing directory. The query processes it, stops, and resumes from
    its checkpoint for the next batch, as a scheduled job would.
    """
    spark = feeds[0][0].sparkSession
    landing_dirs = [scratch_folder(spark, "landing") for _ in feeds]
    for batches in zip(*feeds, strict=True):
        streams = []
        for batch_df, landing_dir in zip(batches, landing_dirs):
            batch_df.write.mode("append").parquet(landing_dir)
            streams.append(
                spark.readStream.schema(batch_df.schema).parquet(landing_dir)
            )
        start_query(*streams).awaitTermination()
