"""Streaming ingestion of files from a landing directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from rowtrail.functions.times import timestamp_literal
from rowtrail.sources.declared import Source
from rowtrail.sources.folders import Folder
from rowtrail.sources.warehouse import STREAMS, Warehouse

BatchHandler = Callable[[DataFrame, int], None]


class Inbox:
    """A landing directory for a declared source's files, and the checkpoint of the single stream that reads it.

    Producers write to a staging path, then move the completed file or directory into ``location``. Sink
    tables track batch IDs from this checkpoint, so it must be retained for as long as those tables are.
    """

    def __init__(self, warehouse: Warehouse, name: str, source: Source) -> None:
        self._spark = warehouse.spark
        self._source = source
        self._home = Folder(warehouse.spark, warehouse.location(STREAMS, name))
        self.location = self._home.make("inbox")

    def start(self, handler: BatchHandler, **trigger: str | bool) -> StreamingQuery:
        """Start the stream from its checkpoint with the given trigger, e.g. ``processingTime="5 minutes"``."""
        writer = self._source.read_stream(
            self._spark, self.location
        ).writeStream.foreachBatch(handler)
        return writer.trigger(**trigger).start(
            checkpointLocation=self._home.path("checkpoint")
        )

    def drain(self, handler: BatchHandler) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        self.start(handler, availableNow=True).awaitTermination()

    def deliver(self, df: DataFrame) -> None:
        """Stage ``df`` and move it into the landing directory, so that the stream sees all rows at once."""
        name = self._home.reserve("delivery")
        df.write.save(self._home.path(name), self._source.format)
        self._home.move(name, f"{self.location}/{name}")

    def replay(
        self,
        archive_df: DataFrame,
        arrival_col: str,
        handler: BatchHandler,
        num_deliveries: int = 3,
    ) -> None:
        """Replay archived rows through the stream in arrival order.

        Rows are split into deliveries covering equal time intervals. The stream stops after each delivery and
        resumes from its checkpoint for the next. Rows with the same arrival time go into the same delivery.
        """
        name = self._home.reserve("replay")
        numbered_df = archive_df.withColumn(
            "delivery", _delivery_number(archive_df, arrival_col, num_deliveries)
        )
        numbered_df.write.save(
            self._home.path(name), self._source.format, partitionBy="delivery"
        )
        for index in range(num_deliveries):
            if self._home.exists(f"{name}/delivery={index}"):
                self._home.move(
                    f"{name}/delivery={index}", f"{self.location}/{name}-{index}"
                )
                self.drain(handler)
        self._home.release(name)


def _delivery_number(
    archive_df: DataFrame, arrival_col: str, num_deliveries: int
) -> Column:
    min_ts, max_ts = archive_df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    cutoffs = (
        [
            min_ts + (max_ts - min_ts) * i / num_deliveries
            for i in range(1, num_deliveries)
        ]
        if min_ts
        else []
    )
    return sum(
        (
            when(col(arrival_col) > timestamp_literal(cutoff), 1).otherwise(0)
            for cutoff in cutoffs
        ),
        lit(0),
    )
