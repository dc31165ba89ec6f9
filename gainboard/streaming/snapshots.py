"""Streaming snapshot deduplication and detection of partially written snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.times import descending_time_key
from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.selection import first_per_key
from gainboard.schema import OVERALL, PLAYER_STATS
from gainboard.sources.batches import BatchTable, CommitListings
from gainboard.sources.scratch import materialize_if_large

_POLL_COLUMNS = {
    name: PLAYER_STATS.columns[name]
    for name in ("id", "player_id", "snapshot_date", "created_date")
}


class DistinctSnapshots:
    """Deduplicates `player_stats` by player and snapshot time. The output is append-only.

    Rows with a null snapshot time can't be matched on that key, so they are deduplicated by id.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._listings: CommitListings = {}
        self._emitted = BatchTable(
            spark, f"{location}/emitted", PLAYER_STATS.columns, listings=self._listings
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        self._listings.clear()
        if batch_id in self._emitted.batches():
            return
        dedup_keys = ["player_id", "snapshot_date"]
        dated = batch_df.where("snapshot_date IS NOT NULL")
        # This lower bound lets Parquet statistics skip files that end before the batch's oldest snapshot.
        min_snapshot_date = dated.select(F.min("snapshot_date")).scalar()
        emitted = self._emitted.read(before=batch_id)
        emitted_dated = emitted.where(F.col("snapshot_date") >= min_snapshot_date)
        new_dated = first_per_key(dated, dedup_keys, ["id"]).join(
            emitted_dated, dedup_keys, "left_anti"
        )

        undated = batch_df.where("snapshot_date IS NULL").distinct()
        min_id = undated.select(F.min("id")).scalar()
        emitted_undated = emitted.where(
            F.isnull("snapshot_date") & (F.col("id") >= min_id)
        )
        self._emitted.append(
            batch_id,
            new_dated.unionByName(undated.join(emitted_undated, "id", "left_anti")),
        )

    def read(self) -> DataFrame:
        self._listings.clear()
        return self._emitted.read().drop("batch")


def polls_and_totals(skilling: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Union polls and totals as input for `SnapshotAlerts`. Each poll is represented by its total-experience row."""
    polls = skilling.where(F.col("skill_name") == OVERALL).selectExpr(
        *_POLL_COLUMNS, "true AS is_poll"
    )
    return polls.unionByName(
        player_stats.selectExpr(*_POLL_COLUMNS, "false AS is_poll")
    )


def find_unmatched_polls(
    polls: DataFrame, totals: DataFrame, seconds: int
) -> DataFrame:
    """Return the polls that aren't followed within `seconds` by a totals row for the same player.

    Snapshot times must match unless either is null. Nearly all polls match on snapshot time in the
    first pass, so few rows reach the second.
    """
    unmatched = _asof_anti_join(
        polls, totals, ["player_id", "snapshot_date"], "next_totals", seconds
    )
    fallback_time_expr = "if(snapshot_date IS NULL, next_totals, next_undated)"
    return _asof_anti_join(
        materialize_if_large(unmatched),
        totals,
        ["player_id"],
        fallback_time_expr,
        seconds,
    )


def _asof_anti_join(
    polls: DataFrame,
    totals: DataFrame,
    join_keys: list[str],
    match_time_expr: str,
    seconds: int,
) -> DataFrame:
    """Return the polls with no forward as-of match within `seconds`, using an ordered union to avoid a range join."""
    events = polls.selectExpr(*_POLL_COLUMNS, "true AS is_poll").union(
        totals.selectExpr(*_POLL_COLUMNS, "false")
    )
    with_next_totals = OrderedGroups.of(
        events, join_keys, [descending_time_key("created_date"), "is_poll", "id"]
    ).running(
        next_totals=(F.min, F.expr("if(is_poll, NULL, created_date)")),
        next_undated=(
            F.min,
            F.expr("if(is_poll OR snapshot_date IS NOT NULL, NULL, created_date)"),
        ),
    )
    within_tolerance = f"{match_time_expr} <= created_date + INTERVAL {seconds} SECONDS"
    return with_next_totals.rows.where(
        f"is_poll AND ({within_tolerance}) IS NOT TRUE"
    ).select(*_POLL_COLUMNS)


class SnapshotAlerts:
    """Tracks polls that have skill rows but no matching totals, which indicates an interrupted ingest.

    Either side may arrive first, with any delay. Late-arriving totals clear the alert.
    """

    def __init__(self, spark: SparkSession, location: str, seconds: int = 60) -> None:
        self.location = location
        self.seconds = seconds
        self._listings: CommitListings = {}
        self._totals = BatchTable(
            spark, f"{location}/totals", _POLL_COLUMNS, listings=self._listings
        )
        self._alerts = BatchTable(
            spark, f"{location}/alerts", _POLL_COLUMNS, listings=self._listings
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        """Merge a batch of `polls_and_totals` rows and update the open alerts."""
        self._listings.clear()
        if batch_id in self._alerts.batches():
            return
        self._totals.append(batch_id, batch_df.where("NOT is_poll"))
        new_polls = batch_df.where("is_poll").select(*_POLL_COLUMNS)
        # Open alerts were already checked against all earlier totals, so only read back to the oldest new poll.
        min_created_date = new_polls.select(F.min("created_date")).scalar()
        earlier_totals = self._totals.read(before=batch_id).where(
            F.col("created_date") >= min_created_date
        )
        totals = earlier_totals.unionByName(self._totals.read_batch(batch_id))
        polls = new_polls.unionByName(self._alerts.read().drop("batch")).distinct()
        self._alerts.replace(
            batch_id, find_unmatched_polls(polls, totals, self.seconds)
        )

    def read(self) -> DataFrame:
        self._listings.clear()
        return self._alerts.read().drop("batch")
