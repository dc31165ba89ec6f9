"""Forecast player activity for the week starting at a cutoff, training on the preceding week.

The models are trained on rolling forecast origins, one for each of the seven preceding days, using outcomes
known by the cutoff, and then predict at the cutoff. Both are regularised, so they handle any amount of
history: with less data, predictions shrink toward a player's recent pace and a 50% dropout probability.
Rows at or after the cutoff are only used for the actual outcomes reported alongside the predictions.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.defaults import LAST_WEEK
from gainboard.functions.times import hours_between, timestamp_literal
from gainboard.models.vectors import dot, logistic_regression, ridge_regression
from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.players import join_players
from gainboard.schema import PLAYER_STATS, PLAYERS, READING_ORDER
from gainboard.sources.scratch import materialize
from gainboard.sources.tables import scan_table

DAYS_PER_WEEK = 7
# Half-lives, in days, of the exponentially weighted pace and activity averages.
HALF_LIVES = (1, 3, 14)
# Regularisation strength: how strongly the weights shrink toward their prior.
L2_PENALTY = 1.0

_FEATURES = (
    *(f"sqrt({DAYS_PER_WEEK} * pace_{days})" for days in HALF_LIVES),
    *(f"activity_{days}" for days in HALF_LIVES),
    "ln(1 + quiet_days)",
    "1 / (1 + tracked_days)",
    f"sqrt({DAYS_PER_WEEK} * pace_{HALF_LIVES[-1]}) * exp(-quiet_days / 3)",
    "1D",
)
_RECENT_PACE_WEIGHTS = np.eye(len(_FEATURES))[1]


def _explode_forecast_origins(player_stats: DataFrame, cutoff: datetime) -> DataFrame:
    """Explode each reading into one row per `origin`: the cutoff (day 0) and the seven days before it.

    `age` and `next_age` are the days from the reading and the next reading to the origin, positive if
    before it. `span` and `rise` are the days elapsed and hours gained since the previous reading.
    `horizon` is the outcome window in days: a week at the cutoff, otherwise the days until the cutoff.
    """
    readings_df = player_stats.select(
        "player_id",
        *READING_ORDER,
        F.expr("ehp + ehb AS hours"),
        (hours_between(timestamp_literal(cutoff), "created_date") / 24).alias("day"),
    ).where(f"hours IS NOT NULL AND day < {DAYS_PER_WEEK}")
    return (
        OrderedGroups.of(readings_df, ["player_id"], READING_ORDER)
        .neighbours(
            {"previous_hours": "hours", "previous_day": "day"}, {"next_day": "day"}
        )
        .rows.selectExpr("*", f"explode(sequence(-{DAYS_PER_WEEK}, 0)) AS origin")
        .selectExpr(
            "player_id",
            "origin",
            "hours",
            f"if(origin < 0, -origin, {DAYS_PER_WEEK}) AS horizon",
            "origin - day AS age",
            "origin - next_day AS next_age",
            "coalesce(day - previous_day, 0) AS span",
            "greatest(hours - previous_hours, 0) AS rise",
        )
    )


def build_weekly_examples(
    player_stats: DataFrame, players: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build point-in-time `features` and the following week's `gain` per rostered player and origin.

    There is one row for the cutoff and one `is_past` row per earlier origin, provided the player has a prior
    reading. Gains over shorter horizons are scaled to a week; `gain` is null if the horizon has no readings.
    An example gets full `weight` if it has a week of history before its origin and a one-week horizon.
    """

    def decayed_rate_sql(value_sql: str, half_life: int) -> str:
        weight_sql = f"if(age > 0, pow(0.5, age / {half_life}), NULL)"
        # Add 0.1 days to the denominator so that closely spaced readings can't inflate the rate.
        return f"sum({value_sql} * {weight_sql}) / (sum(span * {weight_sql}) + 0.1)"

    def hours_as_of_sql(age: str) -> str:
        return (
            f"max(hours) FILTER (WHERE age > {age} AND (next_age > {age}) IS NOT TRUE)"
        )

    last_gain_age_sql = (
        "coalesce(min(age) FILTER (WHERE age > 0 AND rise > 0), max(age))"
    )
    agg_exprs = [
        *(f"{decayed_rate_sql('rise', days)} AS pace_{days}" for days in HALF_LIVES),
        *(
            f"{decayed_rate_sql('if(rise > 0, span, 0)', days)} AS activity_{days}"
            for days in HALF_LIVES
        ),
        f"{last_gain_age_sql} - min(age) FILTER (WHERE age > 0) AS quiet_days",
        "sum(span) FILTER (WHERE age > 0) AS tracked_days",
        f"{hours_as_of_sql('-horizon')} - {hours_as_of_sql('0')} AS gain",
        "bool_or(age <= 0 AND age > -horizon) AS read_in_week",
    ]
    exploded_df = _explode_forecast_origins(player_stats, cutoff)
    aggregated_df = exploded_df.groupBy("player_id", "origin", "horizon").agg(
        *map(F.expr, agg_exprs)
    )
    return join_players(
        aggregated_df.where("tracked_days IS NOT NULL"), players, ["rsn"]
    ).selectExpr(
        "rsn",
        "origin < 0 AS is_past",
        f"array({', '.join(_FEATURES)}) AS features",
        "horizon",
        f"horizon * least(tracked_days, {DAYS_PER_WEEK}) / {DAYS_PER_WEEK * DAYS_PER_WEEK} AS weight",
        f"if(read_in_week, gain * ({DAYS_PER_WEEK} / horizon), NULL) AS gain",
    )


def _build_train_and_predict_sets(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    tables = (scan_table(spark, data_dir, table) for table in (PLAYER_STATS, PLAYERS))
    examples_df = materialize(build_weekly_examples(*tables, cutoff))
    return examples_df.where("is_past AND gain IS NOT NULL"), examples_df.where(
        "NOT is_past"
    )


def forecast_weekly_gain(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_WEEK
) -> DataFrame:
    """Predict the efficient hours each player will gain in the week starting at `cutoff`.

    The target is square-root transformed so that outliers don't dominate the fit.
    """
    train_df, predict_df = _build_train_and_predict_sets(spark, data_dir, cutoff)
    weights = ridge_regression(
        train_df.selectExpr("*", "sqrt(greatest(gain, 0)) AS target"),
        _RECENT_PACE_WEIGHTS,
        L2_PENALTY,
    )
    predicted = F.greatest(dot("features", weights), F.lit(0)) ** 2
    return predict_df.select(
        "rsn", predicted.alias("predicted_gain"), F.expr("gain AS actual_gain")
    )


def dropout_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_WEEK
) -> DataFrame:
    """Predict the probability that each player gains nothing in the week starting at `cutoff`."""
    # Include the horizon as a feature, since more players are idle for a day than for a week.
    train_df, predict_df = (
        df.withColumn(
            "features", F.expr(f"array_append(features, 1 - horizon / {DAYS_PER_WEEK})")
        )
        for df in _build_train_and_predict_sets(spark, data_dir, cutoff)
    )
    labelled_df = train_df.selectExpr("*", "double(gain <= 0) AS target")
    weights = logistic_regression(labelled_df, len(_FEATURES) + 1, L2_PENALTY)
    risk = 1 / (1 + F.exp(-dot("features", weights)))
    return predict_df.select(
        "rsn", risk.alias("risk"), F.expr("gain <= 0 AS went_idle")
    )
