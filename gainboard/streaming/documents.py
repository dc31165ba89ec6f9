"""Streaming ingestion of landed documents and fetch health monitoring."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gainboard.functions.labels import Overrides
from gainboard.functions.times import truncate_to_hour
from gainboard.plans.ingest import append_documents
from gainboard.plans.roster import append_players, filter_by_competition
from gainboard.sources.batches import BatchTable, KeyedTable, CommitListings
from gainboard.sources.documents import (
    COMPETITION,
    PLAYER,
    validate_fetches,
    read_landed_stream,
)
from gainboard.sources.store import TableStore
from gainboard.streaming.runner import start_foreach_batch


def stream_ingest(
    store: TableStore,
    folder: str,
    *,
    skill_names: Overrides = None,
    run_time: datetime | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each player document that lands in `folder` to the history tables exactly once.

    If `run_time` is not set, a missing fetch time defaults to the batch's processing time.
    """
    return start_foreach_batch(
        read_landed_stream(store.spark, folder, PLAYER, files_per_batch),
        f"{store.create().location}/_checkpoints/{PLAYER.name}",
        lambda _, documents: append_documents(
            store, documents, run_time or datetime.now(UTC), skill_names
        ),
        every,
    )


def stream_sync_roster(
    store: TableStore,
    folder: str,
    *,
    competition_id: int | None = None,
    build_names: Overrides = None,
    run_time: datetime | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Add new entrants to the roster from each competition document that lands in `folder`.

    If `competition_id` is set, documents for other competitions are skipped.
    """

    def sync_batch(_: int, documents: DataFrame) -> None:
        competition_docs = filter_by_competition(documents, competition_id)
        append_players(
            store, competition_docs, run_time or datetime.now(UTC), build_names
        )

    # Use one checkpoint per competition so that documents skipped by one stream are still read by another.
    checkpoint_name = (
        COMPETITION.name
        if competition_id is None
        else f"{COMPETITION.name}_{competition_id}"
    )
    stream = read_landed_stream(store.spark, folder, COMPETITION, files_per_batch)
    return start_foreach_batch(
        stream,
        f"{store.create().location}/_checkpoints/{checkpoint_name}",
        sync_batch,
        every,
    )


class FetchHealth:
    """Tracks the volume and failure rate of player fetches per clock hour, ignoring duplicate documents."""

    _COUNTS = {
        "documents": "count(*)",
        "errors": "count_if(reason = 'fetch_error')",
        "malformed": "count_if(reason != 'fetch_error')",
    }

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        key_schema = {"hour_start": "timestamp_ntz"}
        fetch_schema = {"doc_seq": "bigint", **key_schema, "reason": "string"}
        hourly_schema = {**key_schema, **dict.fromkeys(self._COUNTS, "bigint")}
        self._listings: CommitListings = {}
        self._fetches = BatchTable(
            spark,
            f"{location}/fetches",
            fetch_schema,
            ranged_by="doc_seq",
            listings=self._listings,
        )
        self._hours = KeyedTable(
            spark,
            f"{location}/hours",
            hourly_schema,
            [*key_schema],
            listings=self._listings,
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        self._listings.clear()
        if self._hours.has_batch(batch_id):
            return
        timestamped = batch_df.where("fetched_at IS NOT NULL")
        validated = validate_fetches(timestamped).select(
            "doc_seq", truncate_to_hour("fetched_at").alias("hour_start"), "reason"
        )
        existing = self._fetches.read(
            before=batch_id, reaching=timestamped.select(F.min("doc_seq")).first()[0]
        )
        self._fetches.append(
            batch_id, validated.distinct().join(existing, "doc_seq", "left_anti")
        )

        count_exprs = (
            F.expr(f"{expr} AS {name}") for name, expr in self._COUNTS.items()
        )
        self._hours.add(
            batch_id,
            self._fetches.read_batch(batch_id).groupBy("hour_start").agg(*count_exprs),
        )

    def read(self) -> DataFrame:
        self._listings.clear()
        return self._hours.read().selectExpr(
            "*", "(errors + malformed) / documents AS failure_rate"
        )
