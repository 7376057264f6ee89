"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ambit.sources.store import Store


@dataclass(frozen=True)
class StreamJob:
    """A stream and the function that applies each micro-batch to the store at ``output``.

    The checkpoint is stored under ``output``, and Spark replays any unfinished batch on restart.
    The batch ID is committed atomically with the tables, which makes writes idempotent: replaying
    an already committed batch leaves the store unchanged.
    """

    stream: DataFrame
    output: str
    apply_batch: Callable[[DataFrame, Store], None]
    output_mode: str = "append"

    def catch_up(self) -> Store:
        """Process all available data, then stop and return the store."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return Store(self.stream.sparkSession, self.output)

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval``."""
        return self._writer().trigger(processingTime=interval).start()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch unless it has already been committed."""
        store = Store(batch.sparkSession, self.output)
        if batch_id <= store.notes.get("batch", -1):
            # Stateful operators commit their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit(batch=batch_id):
            self.apply_batch(batch, store)

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.process
        )
        return writer.option("checkpointLocation", f"{self.output}/_stream")
