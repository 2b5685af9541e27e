"""Write a stream to stored tables with exactly-once semantics.

Spark's checkpoint records which rows belong to each micro-batch, and the last batch is replayed after a failure.
Every table write is labelled with the batch ID and is idempotent, so a replay completes any missing writes
without creating duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbwatch.sources.scratch import scratch_scope
from ebbwatch.sources.stored import TableFolder


@dataclass(frozen=True)
class LiveTable:
    """The output table ``name``, maintained by calling ``apply_batch`` on each labelled micro-batch of ``stream``."""

    stream: DataFrame
    apply_batch: Callable[[DataFrame, str], object]
    output: TableFolder
    name: str

    def start(self, trigger_interval: str = "5 minutes") -> StreamingQuery:
        """Start a long-running query that processes one micro-batch per ``trigger_interval``."""
        return self._writer().trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        if not self.output.table(self.name).exists():
            self.apply_batch(
                self.output.spark.createDataFrame([], self.stream.schema),
                "before-any-batch",
            )
        return self.read()

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.output.read(self.name)

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{self.output.path}/checkpoint"
        )
        return writer.foreachBatch(self._apply_numbered)

    @scratch_scope()
    def _apply_numbered(self, batch: DataFrame, batch_id: int) -> None:
        self.apply_batch(batch, f"batch-{batch_id}")
