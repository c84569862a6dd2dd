"""Source, sink and trigger configuration shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loipe import scratch
from loipe.sources.feed import Endpoint
from loipe.sources.warehouse import Dataset, Warehouse


@dataclass(frozen=True)
class Streams:
    """Runs streaming jobs that read responses from `landing` and write tables to `warehouse`.

    With an `interval` such as '1 minute' a job keeps running; otherwise it processes the available
    data and stops. In both modes, the next run resumes from a checkpoint in the warehouse.
    """

    landing: Dataset
    warehouse: Warehouse
    interval: str | None = None
    files_per_batch: int | None = None

    def responses(self, endpoint: Endpoint) -> DataFrame:
        """Read an endpoint's responses as a stream with the declared schema."""
        return self.landing.stream(endpoint.landed_table, self.files_per_batch)

    def start(
        self, name: str, stream_df: DataFrame, write_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to `write_batch`.

        An interrupted batch is replayed on restart, so `write_batch` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.released():
                write_batch(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.warehouse.path}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )
