"""Incrementally maintained team aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.values import without_noise
from gainboard.operators.players import join_players, filter_players_with_team
from gainboard.operators.scoring import get_max_rates, filter_scored_metrics
from gainboard.operators.selection import exclude_metrics
from gainboard.plans.efficiency import compute_family_scores, extract_scored_gains
from gainboard.schema import BOSS, CLUE
from gainboard.sources.batches import BatchTable, KeyedTable, CommitListings
from gainboard.sources.scratch import materialize
from gainboard.streaming.progress import DAY_NUMBER, ProgressTracker

Reader = Callable[[], DataFrame]
"""Reads a table. Called for every batch so that a running stream picks up newly added players."""

# Clue types containing this string are rollups of the others; including them would double-count every clue.
CLUE_TOTAL = "All"


class TeamBossHours:
    """A scoreboard of each team's efficient boss hours, republished after every batch.

    A player whose score is null due to an invalid rate adds no hours and is counted in `void_players`.
    Each batch rescores the affected players and assigns them to their current team. A change in rates
    triggers a full recompute.
    """

    def __init__(
        self, spark: SparkSession, location: str, players: Reader, rates: Reader
    ) -> None:
        self.location = location
        self._players = players
        self._rates = rates
        self._kills = ProgressTracker(
            spark, location, BOSS.table, BOSS.series, [BOSS.counter]
        )
        self._listings: CommitListings = {}
        score_schema = {"player_id": "bigint", "team": "string", "hours": "double"}
        self._scores = KeyedTable(
            spark,
            f"{location}/scores",
            score_schema,
            ["player_id"],
            listings=self._listings,
        )
        count_schema = dict.fromkeys(["scored_players", "void_players"], "bigint")
        board_schema = {
            "team": "string",
            **count_schema,
            "ehb": "double",
            "rates_digest": "bigint",
        }
        self._board = BatchTable(
            spark, f"{location}/board", board_schema, listings=self._listings
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        self._listings.clear()
        if batch_id in self._board.batches():
            return
        self._kills.merge(batch_id, filter_scored_metrics(batch_df, BOSS))
        rates, board = self._rates(), self._board.read()
        rates_digest = (
            get_max_rates(rates)
            .selectExpr("nvl(bit_xor(xxhash64(family, metric, rate)), 0)")
            .first()[0]
        )
        if board.where(F.col("rates_digest") != rates_digest).isEmpty():
            affected_ids = self._kills.changes(batch_id).select("player_id").distinct()
            kills = self._kills.read_after(batch_id, affected_ids).join(
                affected_ids, "player_id", "left_semi"
            )
        else:
            kills = self._kills.read_after(batch_id)

        scores = materialize(
            join_players(
                compute_family_scores(extract_scored_gains(kills, BOSS), rates),
                self._players(),
            )
        )
        previous_scores = self._scores.read(batch_id, needed_for=scores).join(
            scores, "player_id", "left_semi"
        )
        if not self._scores.has_batch(batch_id):
            self._scores.upsert(batch_id, scores)
        updated_board = _apply_score_changes(
            board, added=scores, removed=previous_scores
        )
        self._board.replace(
            batch_id, updated_board.withColumn("rates_digest", F.lit(rates_digest))
        )

    def read(self) -> DataFrame:
        self._listings.clear()
        return self._board.read().drop("batch", "rates_digest")


def _apply_score_changes(
    board: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Return the scoreboard with the `added` player scores applied and the `removed` ones retracted."""

    def to_team_deltas(scores: DataFrame, sign: int) -> DataFrame:
        measure_exprs = (
            "int(hours IS NOT NULL)",
            "int(hours IS NULL)",
            "coalesce(hours, 0)",
        )
        return filter_players_with_team(scores).selectExpr(
            "team", *(f"{sign} * {expr}" for expr in measure_exprs)
        )

    measures = ["scored_players", "void_players", "ehb"]
    combined = (
        board.select("team", *measures)
        .union(to_team_deltas(added, 1))
        .union(to_team_deltas(removed, -1))
    )
    totals = combined.groupBy("team").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return totals.where("scored_players + void_players > 0").withColumn(
        "ehb", without_noise("ehb")
    )


class TeamDailyClues:
    """Aggregates clue readings, completions and active players by team and day.

    A late-arriving reading updates its own day and that of the next reading. Stored aggregates aren't
    restated when a player changes team, so use a new location after updating the roster's teams.
    """

    def __init__(self, spark: SparkSession, location: str, players: Reader) -> None:
        self.location = location
        self._players = players
        self._clues = ProgressTracker(
            spark, location, CLUE.table, CLUE.series, [CLUE.counter]
        )
        measure_schema = dict.fromkeys(["readings", "gain", "active_players"], "bigint")
        key_schema = {"team": "string", "day": "date"}
        self._listings: CommitListings = {}
        self._days = KeyedTable(
            spark,
            f"{location}/days",
            key_schema | measure_schema,
            [*key_schema],
            listings=self._listings,
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        self._listings.clear()
        if self._days.has_batch(batch_id):
            return
        self._clues.merge(
            batch_id, exclude_metrics(batch_df, CLUE.metric, [CLUE_TOTAL])
        )
        self._days.add(batch_id, self._corrections(batch_id))

    def read(self) -> DataFrame:
        self._listings.clear()
        return self._days.read()

    def _corrections(self, batch_id: int) -> DataFrame:
        """Return the batch's signed deltas to the daily team aggregates.

        A player is active on a day if they have at least one positive delta. Positive deltas are therefore
        counted before and after the batch, starting from the earliest day that it affects.
        """
        first_day = (
            self._clues.changes(batch_id).selectExpr(f"min({DAY_NUMBER})").first()[0]
        )
        start_time = F.date_from_unix_date(F.lit(first_day)).cast("timestamp_ntz")
        delta = f"delta_{CLUE.counter}"
        old_delta = f"old_delta_{CLUE.counter}"
        increase_count_expr = f"sum(int({delta} > 0) - int({old_delta} > 0))"
        per_player = (
            self._clues.changes_through(batch_id, first_day)
            .where(F.col("created_date") >= start_time)
            .groupBy("player_id", F.expr("date(created_date) AS day"))
            .agg(
                F.expr(f"count_if(is_new AND batch = {batch_id}) AS readings"),
                F.expr(
                    f"sum({delta} - {old_delta}) FILTER (WHERE batch = {batch_id}) AS gain"
                ),
                F.expr(
                    f"({increase_count_expr} FILTER (WHERE batch < {batch_id}) > 0) IS TRUE AS was_active"
                ),
                F.expr(f"{increase_count_expr} > 0 AS is_active"),
            )
            .where("gain IS NOT NULL")
        )
        return join_players(
            per_player, filter_players_with_team(self._players()), ["team"]
        ).selectExpr(
            "team",
            "day",
            "readings",
            "gain",
            "int(is_active) - int(was_active) AS active_players",
        )
