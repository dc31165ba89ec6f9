"""Query, reshape and export the stored history tables."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.defaults import THIRD_WEEK
from gainboard.functions.times import timestamp_literal
from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.players import join_players
from gainboard.operators.ranking import number_rows
from gainboard.operators.reshape import flatten_pivot, pivot_metrics
from gainboard.operators.selection import deduplicate_ordered
from gainboard.plans.reports import report_order
from gainboard.schema import (
    BOSS,
    BOSSING,
    PLAYER_STATS,
    PLAYERS,
    READING_ORDER,
    SKILLING,
    STORED_TABLES,
)
from gainboard.sources.outputs import publish
from gainboard.sources.tables import scan_table

SNAPSHOT_SKILLS = ("Overall", "Firemaking", "Agility", "Mining", "Slayer")

# Default query for `run_sql`: players with at least `min_kills` kills, aggregated by team and boss.
EXPERIENCED_KILLERS_QUERY = """
    SELECT team, boss_name, count(*) AS players, sum(readings) AS readings, max(kills) AS top_kills
    FROM (
        SELECT player_id, boss_name, count(*) AS readings, max(kills) AS kills
        FROM bossing
        WHERE created_date >= :since AND kills >= :min_kills AND boss_name <> :skip_boss
        GROUP BY player_id, boss_name
    ) AS seasoned
    JOIN players ON players.id = seasoned.player_id
    GROUP BY team, boss_name
"""
EXPERIENCED_KILLERS_ARGS = {
    "since": THIRD_WEEK,
    "min_kills": 100,
    "skip_boss": "Ka'Veth The Pale",
}

_views_lock = threading.Lock()


def run_sql(
    spark: SparkSession,
    data_dir: str,
    text: str | None = None,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the five stored tables as temporary views of the same name and run a SQL query.

    `args` are bound to the `:name` parameter markers as values and are never parsed as SQL.
    """
    if text is None:
        text, args = EXPERIENCED_KILLERS_QUERY, {
            **EXPERIENCED_KILLERS_ARGS,
            **(args or {}),
        }
    query_params = {
        name: timestamp_literal(value) if isinstance(value, datetime) else value
        for name, value in (args or {}).items()
    }
    with _views_lock:
        for table in STORED_TABLES:
            scan_table(spark, data_dir, table).createOrReplaceTempView(table.name)
        return spark.sql(text, args=query_params)


def get_player_history(
    spark: SparkSession, data_dir: str, player_id: int = 1
) -> DataFrame:
    """Return all stored skill readings for one player."""
    return scan_table(spark, data_dir, SKILLING).where(F.col("player_id") == player_id)


def pivot_skills_by_snapshot(
    spark: SparkSession,
    data_dir: str,
    skills: Sequence[str] = SNAPSHOT_SKILLS,
    values: Sequence[str] = ("exp", "rank"),
) -> DataFrame:
    """Pivot skill readings to one row per player and snapshot, keeping the latest of any duplicates."""
    snapshot_keys = ["player_id", "snapshot_date"]
    predicate = F.col("skill_name").isin(list(skills)) & F.isnotnull("snapshot_date")
    skilling = scan_table(spark, data_dir, SKILLING).where(predicate)
    readings = deduplicate_ordered(skilling, snapshot_keys, "skill_name").rows
    pivoted_df = pivot_metrics(readings, snapshot_keys, "skill_name", values, skills)
    return flatten_pivot(pivoted_df, snapshot_keys, values, skills)


def sort_history(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Export the boss history sorted by team, name, boss and time, with a `position` row number."""
    bossing = scan_table(spark, data_dir, BOSSING)
    players = scan_table(spark, data_dir, PLAYERS)
    columns = ["id", "team", "rsn", "boss_name", "kills", "created_date"]
    joined_df = join_players(bossing, players, spread_by=["id"]).select(*columns)
    sorted_df = joined_df.orderBy(report_order("boss_name", *READING_ORDER))
    return publish(sorted_df, output, fmt, position="position").select(
        "position", *columns
    )


def sort_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lifetime totals with a `position` row number by team, name and newest reading first."""
    player_stats = scan_table(spark, data_dir, PLAYER_STATS)
    joined_df = join_players(
        player_stats, scan_table(spark, data_dir, PLAYERS), spread_by=["id"]
    )
    columns = ["id", "team", "rsn", "ehb", "ehp", "ehc", "created_date"]
    order = ["team", "rsn", *map(F.desc, READING_ORDER)]
    return number_rows(joined_df.select(*columns), order, "position").select(
        "position", *columns
    )


def compact_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the boss history, collapsing consecutive equal kill counts into validity intervals.

    Each interval is valid from its first reading until the next interval starts. Gains are preserved.
    """
    bossing = scan_table(spark, data_dir, BOSSING)
    intervals_df = (
        OrderedGroups.of(bossing, BOSS.series, READING_ORDER)
        .neighbours(
            previous={"previous_id": "id", "previous_kills": "kills"},
            following={"next_kills": "kills", "next_date": "created_date"},
        )
        .with_columns(
            {
                "opens": F.expr(
                    "previous_id IS NULL OR kills IS DISTINCT FROM previous_kills"
                )
            }
        )
        .running(run=(F.sum, F.expr("int(opens)")))
        .rows.groupBy(*BOSS.series, "run", "kills")
        .agg(
            F.expr("max(id) FILTER (WHERE opens) AS first_id"),
            F.expr("min(created_date) AS valid_from"),
            F.expr("max(created_date) AS last_seen"),
            F.expr(
                "max(next_date) FILTER (WHERE kills IS DISTINCT FROM next_kills) AS valid_to"
            ),
            F.expr("count(*) AS readings"),
        )
    )
    interval_cols = ["valid_from", "last_seen", "valid_to", "readings"]
    return publish(
        intervals_df.select("first_id", *BOSS.series, "kills", *interval_cols), output
    )
