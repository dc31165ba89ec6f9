"""Player analytics: leaderboards, daily time series, activity streaks and rank changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gainboard.operators.players import join_players
from gainboard.operators.ranking import top_n_per_group
from gainboard.operators.series import (
    UNIONED_SERIES_KEYS,
    compute_series_gains,
    union_families,
    with_deltas,
)
from gainboard.operators.timeline import fill_missing_days
from gainboard.schema import OVERALL, PLAYER_STATS, PLAYERS, SKILL, SKILLING
from gainboard.sources.tables import scan_history, scan_table


def metric_leaderboards(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the top `size` players by gain for each skill, boss and clue type, breaking ties by name."""
    gains = compute_series_gains(
        union_families(scan_history(spark, data_dir)), UNIONED_SERIES_KEYS, "amount"
    )
    positive_gains = join_players(
        gains.where("gain > 0"), scan_table(spark, data_dir, PLAYERS)
    )
    metric_keys = ["family", "metric"]
    leaders = top_n_per_group(
        positive_gains, metric_keys, [F.desc("gain"), "rsn", "player_id"], size
    )
    gap_to_leader = F.max("gain").over(Window.partitionBy(*metric_keys)) - F.col("gain")
    return leaders.select(
        *metric_keys,
        "place",
        "rsn",
        "team",
        "gain",
        gap_to_leader.alias("behind_leader"),
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's skill hours for every tracked day, with daily and weekly gains.

    Days without readings are forward-filled.
    """
    daily_stats = (
        scan_table(spark, data_dir, PLAYER_STATS)
        .where("ehp IS NOT NULL")
        .groupBy("player_id", F.expr("date(created_date) AS day"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("max_by(ehp, struct(created_date, id)) AS ehp"),
        )
    )
    window_clause = "OVER (PARTITION BY player_id ORDER BY day)"
    return fill_missing_days(daily_stats, ["player_id"]).selectExpr(
        "player_id",
        "day",
        "if(observed, readings, 0) AS readings",
        "ehp",
        f"ehp - lag(ehp, 1) {window_clause} AS day_gain",
        f"ehp - lag(ehp, 7) {window_clause} AS week_gain",
    )


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's streaks of consecutive days with a gain in total experience."""
    overall_readings = scan_table(spark, data_dir, SKILLING).where(
        F.col("skill_name") == OVERALL
    )
    active_days = (
        with_deltas(overall_readings, ["player_id"], ["exp"])
        .groupBy("player_id", F.expr("date(created_date) AS day"))
        .agg(F.expr("sum(delta_exp) AS gain"))
        .where("gain > 0")
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key_expr = (
        "day - row_number() OVER (PARTITION BY player_id ORDER BY day) AS streak"
    )
    streaks = (
        active_days.selectExpr("*", streak_key_expr)
        .groupBy("player_id", "streak")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("count(*) AS days"),
            F.expr("sum(gain) AS gain"),
        )
    )
    is_longest_expr = (
        "row_number() OVER (PARTITION BY player_id ORDER BY days DESC, first_day) = 1"
    )
    return streaks.selectExpr("* EXCEPT (streak)", f"{is_longest_expr} AS is_longest")


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's change in game-wide rank per skill, ignoring unranked readings."""
    rank_stats = (
        scan_table(spark, data_dir, SKILLING)
        .where("rank >= 1")
        .groupBy(*SKILL.series)
        .agg(
            F.expr("min_by(rank, struct(created_date, id)) AS first_rank"),
            F.expr("max_by(rank, struct(created_date, id)) AS last_rank"),
            F.expr("min(struct(rank, created_date)) AS best"),
        )
    )
    return join_players(
        rank_stats, scan_table(spark, data_dir, PLAYERS), ["rsn"]
    ).selectExpr(
        "rsn",
        "skill_name",
        "first_rank",
        "last_rank",
        "best.rank AS best_rank",
        "best.created_date AS best_at",
        "first_rank - last_rank AS climbed",
    )
