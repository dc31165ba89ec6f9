"""Validate the manually maintained rates and measure the impact of outdated or missing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.analytics.teams import rank_teams
from gainboard.operators.players import join_players
from gainboard.operators.scoring import join_rates, get_max_rates
from gainboard.operators.series import UNIONED_SERIES_KEYS, union_families, with_deltas
from gainboard.plans.efficiency import compute_scored_gains
from gainboard.schema import BOSS, PLAYERS, RATES, SKILL
from gainboard.session import run_concurrently
from gainboard.sources.scratch import materialize
from gainboard.sources.tables import scan_history, scan_table


def implied_rates(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Compare each stored rate with the rate implied by the service's counter and hours deltas."""
    readings = union_families(scan_history(spark, data_dir, [SKILL, BOSS]))
    increase_filter = (
        "FILTER (WHERE delta_amount > 0 AND delta_hours > 0 AND previous_amount >= 0)"
    )
    implied = (
        with_deltas(readings, UNIONED_SERIES_KEYS, ["amount", "hours"])
        .groupBy("family", "metric")
        .agg(
            F.expr(f"count(*) {increase_filter} AS steps"),
            F.expr(
                f"sum(delta_amount) {increase_filter} / sum(delta_hours) {increase_filter} AS implied_rate"
            ),
        )
    )
    stored = get_max_rates(scan_table(spark, data_dir, RATES)).withColumnRenamed(
        "rate", "kept_rate"
    )
    status = (
        F.when(F.expr("coalesce(kept_rate, 0) = 0"), "no_rate")
        .when(F.expr("steps = 0"), "no_evidence")
        .when(
            F.expr("abs(kept_rate - implied_rate)") > tolerance * F.col("implied_rate"),
            "outdated",
        )
        .otherwise("ok")
    )
    return implied.join(stored, ["family", "metric"], "left").withColumn(
        "status", status
    )


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored metrics with a missing or zero rate, and the scores that adding one would restore.

    `void_scores` counts the rostered players who have the metric. `restorable_scores` counts those for
    whom it is the family's only unrated metric, and `restorable_hours` sums their other hours in that family.
    """
    gains = compute_scored_gains(scan_history(spark, data_dir))
    gains_with_rates = join_rates(gains, scan_table(spark, data_dir, RATES))
    score_window = "OVER (PARTITION BY player_id, family)"
    score_terms = join_players(
        gains_with_rates, scan_table(spark, data_dir, PLAYERS), columns=[]
    ).selectExpr(
        "family",
        "metric",
        "coalesce(rate, 0) = 0 AS unusable",
        f"count_if(coalesce(rate, 0) = 0) {score_window} = 1 AS alone",
        f"sum(try_divide(gain, rate)) {score_window} AS other_hours",
    )
    return (
        score_terms.where("unusable")
        .groupBy("family", "metric")
        .agg(
            F.expr("count(*) AS void_scores"),
            F.expr("count_if(alone) AS restorable_scores"),
            F.expr(
                "coalesce(sum(other_hours) FILTER (WHERE alone), 0) AS restorable_hours"
            ),
        )
    )


def standings_at_implied_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's hours and rank under the stored rates and the service's implied rates.

    Metrics with no implied rate fall back to their stored rate.
    """
    players = scan_table(spark, data_dir, PLAYERS)
    stored = scan_table(spark, data_dir, RATES)
    implied = (
        get_max_rates(stored)
        .join(implied_rates(spark, data_dir), ["family", "metric"], "full")
        .selectExpr("family", "metric", "coalesce(implied_rate, rate) AS rate")
    )
    gains = compute_scored_gains(scan_history(spark, data_dir))
    gains, implied = run_concurrently(spark, materialize, [gains, implied])
    baseline, rescored = run_concurrently(
        spark, lambda rates: rank_teams(gains, rates, players), [stored, implied]
    )
    implied_standings = rescored.selectExpr(
        "team", "hours AS implied_hours", "place AS implied_place"
    )
    return (
        baseline.select("team", "hours", "place")
        .join(implied_standings, "team")
        .selectExpr("*", "place - implied_place AS places_gained")
    )
