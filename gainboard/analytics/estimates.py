"""Aggregate statistics across all players, mostly approximated with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.values import count_at_most
from gainboard.operators.players import join_players
from gainboard.operators.ranking import top_n_per_group
from gainboard.operators.series import (
    UNIONED_SERIES_KEYS,
    latest_per_series,
    compute_series_gains,
    union_families,
    with_deltas,
)
from gainboard.operators.skew import join_lookup
from gainboard.schema import PLAYER_STATS, PLAYERS, SKILL, SKILLING
from gainboard.sources.scratch import materialize, materialize_if_large
from gainboard.sources.tables import scan_history, scan_table

# Quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Number of evenly spaced quantiles used to estimate percentile ranks, keeping the error within 0.005.
PERCENTILE_STEPS = 250
# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15


def approx_gain_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive gains per metric, for use in setting goals."""
    gains = compute_series_gains(
        union_families(scan_history(spark, data_dir)), UNIONED_SERIES_KEYS, "amount"
    )
    quantiles = F.percentile_approx("gain", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        gains.where("gain > 0")
        .groupBy("family", "metric")
        .agg(F.count("*").alias("players"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active player counts per skill.

    Weekly counts merge the daily HyperLogLog sketches, which avoids shuffling player IDs to count them.
    """
    deltas = with_deltas(scan_table(spark, data_dir, SKILLING), SKILL.series, ["exp"])
    daily_sketches = (
        deltas.where("delta_exp > 0")
        .groupBy("skill_name", F.expr("date(created_date) AS active_day"))
        .agg(F.hll_sketch_agg("player_id", DISTINCT_SKETCH_BITS).alias("players"))
    )
    return (
        daily_sketches.selectExpr(
            "*", "explode(sequence(active_day, active_day + 6)) AS day"
        )
        .groupBy("skill_name", "day")
        .agg(
            F.expr(
                "max(if(day = active_day, hll_sketch_estimate(players), NULL)) AS day_players"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(players)) AS week_players"),
        )
        .where("day_players IS NOT NULL")
        .withColumn("week_players", F.greatest("week_players", "day_players"))
    )


def approx_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per player and skill, the fraction of rostered players with equal or less experience."""
    ranked_readings = scan_table(spark, data_dir, SKILLING).where("exp >= 0")
    latest_readings = latest_per_series(
        ranked_readings.select(*SKILL.series, "created_date", "id", "exp"), SKILL.series
    )
    player_readings = join_players(
        latest_readings, scan_table(spark, data_dir, PLAYERS), ["rsn"]
    )
    current_exp = materialize(player_readings.select("rsn", "skill_name", "exp"))

    probabilities = ", ".join(
        f"{step / PERCENTILE_STEPS}D" for step in range(1, PERCENTILE_STEPS + 1)
    )
    skill_quantiles = current_exp.groupBy("skill_name").agg(
        F.expr(
            f"percentile_approx(exp, array({probabilities}), {QUANTILE_ACCURACY}) AS scale"
        )
    )
    exp_with_quantiles = join_lookup(
        current_exp,
        materialize_if_large(skill_quantiles),
        ["skill_name"],
        spread_by=["rsn"],
    )
    quantile_rank = count_at_most(F.col("scale"), PERCENTILE_STEPS, F.col("exp"))
    return exp_with_quantiles.select(
        "rsn",
        "skill_name",
        "exp",
        (quantile_rank / PERCENTILE_STEPS).alias("percentile"),
    )


def heavily_polled_players(
    spark: SparkSession, data_dir: str, percent: int = 2
) -> DataFrame:
    """Return players who account for at least `percent` percent of a day's polls.

    Counts are exact: map-side aggregation combines a heavy hitter's polls before the shuffle.
    """
    polls = scan_table(spark, data_dir, PLAYER_STATS).withColumn(
        "day", F.expr("date(created_date)")
    )
    player_counts = polls.groupBy("day", "player_id").agg(F.count("*").alias("polls"))
    daily_counts = polls.groupBy("day").agg(F.count("*").alias("day_polls"))
    # At most 100 / percent players can meet the threshold, so the top-N limit drops none of them.
    candidates = top_n_per_group(
        player_counts, ["day"], [F.desc("polls"), "player_id"], 100 // percent
    )
    heavy_hitters = candidates.join(daily_counts, "day").where(
        F.col("polls") * 100 >= F.col("day_polls") * percent
    )
    return heavy_hitters.select("day", "player_id", "polls", "day_polls")
