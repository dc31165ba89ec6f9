"""Helpers for running batch jobs on a stream with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gainboard.sources.store import ChangeFeed


class IncrementalResult(Protocol):
    """A materialized result that can be updated incrementally."""

    location: str

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        """Merge a batch into the result. Batch IDs must increase; replaying a batch is a no-op."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_location: str,
    process_batch: Callable[[int, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` for each micro-batch, resuming from `checkpoint_location`.

    The query stops after processing all available data unless `trigger_interval` is set, e.g. to "1 minute".
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_id, batch_df)
        )
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )


def start_incremental_merge(
    stream: DataFrame | ChangeFeed,
    result: IncrementalResult,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges a stream, or a store's change feed, into `result`.

    The checkpoint is stored under the result's location because its batch IDs are valid only for that result.
    """
    feed = (
        stream if isinstance(stream, ChangeFeed) else ChangeFeed(stream, lambda df: df)
    )
    return start_foreach_batch(
        feed.notices,
        f"{result.location}/_checkpoint",
        lambda batch_id, notifications: result.merge(
            batch_id, feed.rows(notifications)
        ),
        trigger_interval,
    )
