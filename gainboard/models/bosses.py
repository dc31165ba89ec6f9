"""Estimate boss weights from historical data instead of maintaining them manually."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.values import typed_literal
from gainboard.models.vectors import (
    by_name,
    catalogue,
    collect_bounded,
    gram_matrix,
    least_squares,
    to_vectors,
)
from gainboard.operators.players import join_players
from gainboard.operators.selection import deduplicate_ordered
from gainboard.schema import BOSS, BOSSING, PLAYER_STATS, PLAYERS
from gainboard.sources.scratch import materialize
from gainboard.sources.tables import scan_table


def estimate_player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each gain in kills as the product of a player factor and a boss factor.

    This makes players who fought different bosses comparable. The fit minimises squared error in log space
    with an L2 penalty on the players' log factors, which shrinks factors with few observations toward 1.
    """
    order_key = "struct(created_date, id)"
    gains_df = (
        scan_table(spark, data_dir, BOSSING)
        .where("kills >= 0")
        .groupBy(*BOSS.series)
        .agg(F.expr(f"max_by(kills, {order_key}) - min_by(kills, {order_key}) AS gain"))
        .where("gain > 0")
        .selectExpr(*BOSS.series, "ln(gain) AS log_gain")
    )
    observed_df = materialize(
        join_players(gains_df, scan_table(spark, data_dir, PLAYERS), ["rsn"])
    )
    boss_effect = by_name(*_fit_boss_effects(observed_df), "boss_name")

    log_strength = F.sum(F.col("log_gain") - boss_effect) / (F.count("*") + 1)
    observation_count = F.expr("count(*) AS observations")
    players_df = observed_df.groupBy("player_id", "rsn").agg(
        observation_count, F.exp(log_strength).alias("factor")
    )
    bosses_df = (
        observed_df.groupBy("boss_name")
        .agg(observation_count)
        .withColumn("factor", F.exp(boss_effect))
    )
    value_cols = ["observations", "factor"]
    return players_df.selectExpr(
        "'player' AS kind", "rsn AS name", *value_cols
    ).unionByName(
        bosses_df.selectExpr("'boss' AS kind", "boss_name AS name", *value_cols)
    )


def _fit_boss_effects(observed: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the boss names and their optimal log factors, solved in closed form.

    With boss effects fixed, a player's optimal effect is their residual sum divided by (observations + 1).
    Substituting this leaves one linear equation per boss, whose coefficients are sums over players.
    """
    boss_totals = sorted(
        collect_bounded(
            observed.groupBy("boss_name").agg(F.count("*"), F.sum("log_gain"))
        )
    )
    if not boss_totals:
        return [], np.zeros(0)
    boss_names, counts, sums = map(list, zip(*boss_totals, strict=True))
    indicators_df = to_vectors(
        observed.withColumn("fought", F.lit(1)),
        ["player_id"],
        "boss_name",
        "fought",
        boss_names,
        F.expr("sum(log_gain) AS total"),
        F.expr("sqrt(count(*) + 1) AS damping"),
    )
    scaled_vector = F.expr("transform(array_append(vector, total), x -> x / damping)")
    gram = gram_matrix(indicators_df, scaled_vector, len(boss_names) + 1)
    return boss_names, np.linalg.solve(
        np.diag(counts) - gram[:-1, :-1], sums - gram[:-1, -1]
    )


def fit_boss_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each boss's hours per kill by least squares against the service's lifetime total.

    A boss's rate is the reciprocal of its weight, and a weight near 0 marks a boss that shouldn't be scored.
    Each snapshot with a total and no null kill counts is a training sample.
    """
    bossing_df = scan_table(spark, data_dir, BOSSING)
    boss_names = catalogue(bossing_df, "boss_name")
    # Union each snapshot's total with its kills, as a row with a null boss, to avoid a join.
    snapshot_keys = ["player_id", "snapshot_date"]
    totals_df = scan_table(spark, data_dir, PLAYER_STATS).select(
        "id", *snapshot_keys, "ehb"
    )
    combined_df = (
        bossing_df.select("id", *snapshot_keys, "boss_name", "kills")
        .unionByName(totals_df, allowMissingColumns=True)
        .where("snapshot_date IS NOT NULL")
        .withColumn("item", F.struct("boss_name"))
    )
    snapshots_df = to_vectors(
        deduplicate_ordered(combined_df, snapshot_keys, "item").rows,
        snapshot_keys,
        "boss_name",
        "kills",
        boss_names,
        F.expr("max(ehb) AS ehb"),
        F.expr(
            "bool_and(kills IS NOT NULL) FILTER (WHERE boss_name IS NOT NULL) AS complete"
        ),
    )
    samples_df = materialize(
        snapshots_df.where("complete AND ehb IS NOT NULL").select("vector", "ehb")
    )
    weights = least_squares(samples_df, "vector", "ehb", len(boss_names))
    return (
        samples_df.selectExpr("posexplode(vector) AS (slot, kills)")
        .where("kills > 0")
        .groupBy("slot")
        .agg(F.expr("count(*) AS samples"))
        .select(
            F.get(typed_literal(boss_names, "array<string>"), "slot").alias(
                "boss_name"
            ),
            "samples",
        )
        .withColumn("hours_per_kill", by_name(boss_names, weights, "boss_name"))
    )
