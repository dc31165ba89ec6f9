"""Data quality checks for the gains used to score competitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.times import hours_between
from gainboard.operators.players import join_players
from gainboard.operators.scoring import join_rates
from gainboard.operators.series import deduplicate_snapshots, with_deltas
from gainboard.operators.timeline import find_drops_with_recovery
from gainboard.schema import BOSS, BOSSING, PLAYERS, RATES, SKILL, SKILLING
from gainboard.sources.scratch import materialize_if_large
from gainboard.sources.tables import scan_table


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decrease in a ranked experience counter, with its likely cause and recovery time.

    A decrease with an older snapshot date indicates a stale cache. Any other is a game rollback,
    or unknown if either snapshot date is missing.
    """
    ranked_readings = (
        scan_table(spark, data_dir, SKILLING).where("exp >= 0").drop("ehp", "rank")
    )
    cause_expr = """
        CASE WHEN snapshot_date < previous_snapshot THEN 'older_snapshot'
             WHEN snapshot_date >= previous_snapshot THEN 'rollback'
             ELSE 'unknown' END AS cause"""
    return find_drops_with_recovery(ranked_readings, SKILL.series, "exp").selectExpr(
        "id",
        *SKILL.series,
        "created_date",
        "exp",
        "previous_exp",
        cause_expr,
        "recovered_at",
    )


def gain_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported boss gains against the net change in ranked kills and return the discrepancies.

    The report omits kills gained across a missing reading, and credits a player's lifetime kills
    when they first become ranked: reported_gain = ranked_gain - lost_in_gaps + from_unranked.
    """

    def build_net_change_expr(condition: str) -> str:
        sort_key = f"if({condition}, struct(created_date, id), NULL)"
        return f"coalesce(max_by(kills, {sort_key}) - min_by(kills, {sort_key}), 0)"

    discrepancies = (
        with_deltas(scan_table(spark, data_dir, BOSSING), BOSS.series, ["kills"])
        .groupBy(*BOSS.series)
        .agg(
            F.expr("sum(delta_kills) AS reported_gain"),
            F.expr(f"{build_net_change_expr('kills >= 0')} AS ranked_gain"),
            F.expr(f"{build_net_change_expr('kills IS NOT NULL')} AS plain_gain"),
        )
        .where("plain_gain != reported_gain OR plain_gain != ranked_gain")
    )
    return join_players(
        discrepancies, scan_table(spark, data_dir, PLAYERS), ["rsn"]
    ).selectExpr(
        "rsn",
        "boss_name",
        "reported_gain",
        "ranked_gain",
        "plain_gain - reported_gain AS lost_in_gaps",
        "plain_gain - ranked_gain AS from_unranked",
    )


def implausible_gains(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Return gains between snapshots whose efficient hours exceed `factor` times the elapsed hours."""
    skilling = scan_table(spark, data_dir, SKILLING)
    readings = skilling.selectExpr(
        "*", f"'{SKILL.name}' AS family", "skill_name AS metric"
    )
    readings_with_rates = join_rates(
        readings, scan_table(spark, data_dir, RATES), spread_by=["id"]
    )
    flagged_gains = (
        deduplicate_snapshots(
            readings_with_rates.where("rate > 0"), SKILL.series, "exp"
        )
        .select(
            *SKILL.series,
            F.expr("previous_snapshot AS from_time"),
            F.expr("snapshot_date AS to_time"),
            F.expr("exp - previous_exp AS gain"),
            hours_between("previous_snapshot", "snapshot_date").alias("elapsed_hours"),
            F.expr("(exp - previous_exp) / rate AS efficient_hours"),
        )
        .where(F.col("efficient_hours") > factor * F.col("elapsed_hours"))
    )
    players = scan_table(spark, data_dir, PLAYERS)
    gains_with_players = join_players(
        materialize_if_large(flagged_gains), players, spread_by=["to_time"]
    )
    return gains_with_players.select(
        "rsn", "team", *flagged_gains.drop("player_id").columns
    )
