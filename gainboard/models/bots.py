"""Detect bots by scoring players as outliers across several behavior features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.times import hours_between
from gainboard.models.vectors import sum_of
from gainboard.operators.players import join_players
from gainboard.operators.scoring import join_rates
from gainboard.operators.series import UNIONED_SERIES_KEYS
from gainboard.plans.efficiency import get_scored_readings
from gainboard.schema import BOSS, PLAYER_STATS, PLAYERS, RATES, SKILL
from gainboard.sources.scratch import materialize
from gainboard.sources.tables import scan_history, scan_table

# SQL expression for each feature. Higher values indicate more bot-like play.
BEHAVIOR_FEATURES = {
    "pace": "ln(hours_per_day)",
    "steadiness": "-ln(variation + 0.05)",
    "rest": "active_share",
    "monotony": "concentration",
}
# Scores are discounted for short histories: a player tracked for this many days gets half the raw score.
HALF_CONFIDENCE_DAYS = 2
# Floor on the standard deviation, so that a near-constant feature can't dominate the score.
MIN_DEVIATION = 0.1


def compute_behavior_features(player_stats: DataFrame) -> DataFrame:
    """Compute pace, its coefficient of variation and the share of active days for each player with gains.

    Uses one snapshot per day, so that polling frequency doesn't affect the result.
    """
    window_sql = "OVER (PARTITION BY player_id ORDER BY day)"
    deltas_df = (
        player_stats.where("snapshot_date IS NOT NULL AND ehp + ehb IS NOT NULL")
        .groupBy("player_id", F.expr("date(snapshot_date) AS day"))
        .agg(F.expr("max(snapshot_date) AS taken"), F.expr("max(ehp + ehb) AS hours"))
        .selectExpr(
            "player_id",
            "taken",
            f"lag(taken) {window_sql} AS taken_before",
            f"greatest(hours - lag(hours) {window_sql}, 0) AS rise",
        )
        .withColumn("span", hours_between("taken_before", "taken") / 24)
        .where("span > 0")
    )
    totals_df = deltas_df.groupBy("player_id").agg(
        F.expr("count(*) AS steps"),
        F.expr("sum(span) AS days"),
        F.expr("sum(rise) AS gained"),
        F.expr("sum(rise * rise / span) AS squares"),
        F.expr("sum(if(rise > 0, span, 0)) AS active_days"),
    )
    variation_sql = "sqrt(greatest(squares * days / (gained * gained) - 1, 0))"
    return totals_df.where("gained > 0").selectExpr(
        "player_id",
        "days",
        "gained / days AS hours_per_day",
        f"if(steps >= 3, {variation_sql}, NULL) AS variation",
        "active_days / days AS active_share",
    )


def compute_gain_concentration(readings: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each player's top metric by hours gained and Herfindahl `concentration` (1 if all in one metric)."""
    gains_df = (
        readings.where("amount >= 0")
        .groupBy(*UNIONED_SERIES_KEYS)
        .agg(F.expr("max(amount) - min(amount) AS gain"))
        .where("gain > 0")
    )
    hours_df = (
        join_rates(gains_df, rates)
        .where("rate > 0")
        .selectExpr("*", "gain / rate AS hours")
    )
    return hours_df.groupBy("player_id").agg(
        F.expr("sum(hours * hours) / pow(sum(hours), 2) AS concentration"),
        F.expr("max(struct(hours, metric)).metric AS top_metric"),
    )


def score_bot_suspects(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Score every rostered player who gained hours; a high `score` warrants manual review.

    Each feature becomes a z-score centred on the median, and the four are combined on the same scale.
    Negative z-scores offset positive ones, so one unusual feature doesn't by itself imply a suspect.
    `main_reason` is the feature with the highest z-score.
    """
    readings_df = get_scored_readings(scan_history(spark, data_dir, [SKILL, BOSS]))
    concentration_df = compute_gain_concentration(
        readings_df, scan_table(spark, data_dir, RATES)
    )
    features_df = compute_behavior_features(
        scan_table(spark, data_dir, PLAYER_STATS)
    ).join(concentration_df, "player_id", "left")
    players_df = materialize(
        join_players(features_df, scan_table(spark, data_dir, PLAYERS))
    )

    quantiles = players_df.select(
        *(
            F.percentile_approx(F.expr(feature_sql), [0.5, 0.9])
            for feature_sql in BEHAVIOR_FEATURES.values()
        )
    ).first()
    feature_scores = []
    for (name, feature_sql), feature_quantiles in zip(
        BEHAVIOR_FEATURES.items(), quantiles, strict=True
    ):
        # Features are skewed, so estimate the spread from the upper half, below the tail that contains bots.
        # The 90th percentile of a normal distribution is 1.28 standard deviations above its median.
        median, p90 = feature_quantiles or (0.0, 0.0)
        stddev = max((p90 - median) / 1.28, MIN_DEVIATION)
        z_score = F.zeroifnull((F.expr(feature_sql) - median) / stddev)
        feature_scores.append(
            F.struct(z_score.alias("sigmas"), F.lit(name).alias("habit"))
        )

    raw_score_sql = f"{sum_of('oddities.sigmas')} / sqrt({len(BEHAVIOR_FEATURES)})"
    scored_df = players_df.withColumn("oddities", F.array(*feature_scores)).selectExpr(
        "player_id",
        "rsn",
        "team",
        "days",
        "hours_per_day",
        "variation",
        "active_share",
        "concentration",
        "top_metric",
        f"{raw_score_sql} * days / (days + {HALF_CONFIDENCE_DAYS}) AS score",
        "array_max(oddities).habit AS main_reason",
    )
    return scored_df.withColumn("is_suspect", F.col("score") >= threshold)
