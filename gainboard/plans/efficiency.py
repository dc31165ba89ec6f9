"""Efficiency scores: each player's gains per metric family, converted to hours using stored rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.operators.players import join_players
from gainboard.operators.reshape import compute_metric_order
from gainboard.operators.scoring import (
    join_rates,
    get_max_rates,
    bind_positional_rates,
    rate_weighted_sum,
    filter_scored_metrics,
)
from gainboard.operators.series import (
    UNIONED_SERIES_KEYS,
    compute_series_gains,
    union_families,
)
from gainboard.schema import BOSS, CLUE, PLAYERS, RATE_CELLS, RATES, SKILL, MetricFamily
from gainboard.sources.outputs import publish
from gainboard.sources.scratch import materialize
from gainboard.sources.tables import scan_history, scan_table

# Metric families in the efficiency table's column order.
TABLE_FAMILIES = (BOSS, SKILL, CLUE)


def get_scored_readings(history: Mapping[MetricFamily, DataFrame]) -> DataFrame:
    """Union the readings of all metrics that count towards efficiency scores."""
    return union_families(
        {f: filter_scored_metrics(readings, f) for f, readings in history.items()}
    )


def compute_scored_gains(history: Mapping[MetricFamily, DataFrame]) -> DataFrame:
    """Compute the `gain` for each player, family and scored metric."""
    return compute_series_gains(
        get_scored_readings(history), UNIONED_SERIES_KEYS, "amount"
    )


def extract_scored_gains(progress: DataFrame, family: MetricFamily) -> DataFrame:
    """Select the gains of scored metrics from a family's precomputed progress rows."""
    return filter_scored_metrics(progress, family).selectExpr(
        "player_id",
        f"'{family.name}' AS family",
        f"{family.metric} AS metric",
        f"cumulative_{family.counter} AS gain",
    )


def compute_family_scores(gains: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate scored gains per player and family; `hours` is null if any rate is invalid."""
    # Gains are already reduced to one row per player and metric. Later per-player steps reuse this shuffle.
    gains_with_rates = join_rates(gains, rates).select(
        "player_id", "family", "gain", "rate"
    )
    return rate_weighted_sum(
        gains_with_rates.repartition("player_id"), ["player_id", "family"]
    )


def publish_scores(
    gains: DataFrame,
    rates: DataFrame,
    players: DataFrame,
    output: str | None = None,
    fmt: str = "parquet",
    families: tuple[MetricFamily, ...] = TABLE_FAMILIES,
    position: str | None = None,
) -> DataFrame:
    """Publish one row per scored player with a score column per family, sorted by player name."""
    score_exprs = (
        f"max(hours) FILTER (WHERE family = '{f.name}') AS {f.score}" for f in families
    )
    scores = (
        compute_family_scores(gains, rates)
        .groupBy("player_id")
        .agg(*map(F.expr, score_exprs))
    )
    joined_df = join_players(scores, players)
    sorted_df = joined_df.orderBy("rsn", "player_id").select(
        "rsn", "team", *(f.score for f in families)
    )
    return publish(sorted_df, output, fmt, position)


def _load_and_publish_scores(
    spark: SparkSession,
    data_dir: str,
    families: tuple[MetricFamily, ...],
    output: str | None,
    fmt: str,
) -> DataFrame:
    gains = compute_scored_gains(scan_history(spark, data_dir, families))
    rates = scan_table(spark, data_dir, RATES)
    players = scan_table(spark, data_dir, PLAYERS)
    return publish_scores(gains, rates, players, output, fmt, families)


def publish_skill_hours(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Publish `ehp`, each player's experience gains in efficient hours."""
    return _load_and_publish_scores(spark, data_dir, (SKILL,), output, fmt)


def boss_hours(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Publish `ehb`, each player's boss kills in efficient hours."""
    return _load_and_publish_scores(spark, data_dir, (BOSS,), output, fmt)


def publish_clue_hours(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Publish `ehc`, each player's clue completions in efficient hours."""
    return _load_and_publish_scores(spark, data_dir, (CLUE,), output, fmt)


def publish_efficiency_table(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Publish each player's boss, skill and clue scores in one wide table."""
    return _load_and_publish_scores(spark, data_dir, TABLE_FAMILIES, output, fmt)


def _match_rates_by_position(
    series: DataFrame, players: DataFrame, rate_cells: DataFrame
) -> DataFrame:
    metric_order = compute_metric_order(
        join_players(series, players), "metric", within=["family"]
    )
    return bind_positional_rates(metric_order, rate_cells)


def publish_efficiency_by_position(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Publish scores using spreadsheet-style positional matching: the n-th metric uses the n-th rate."""
    players = scan_table(spark, data_dir, PLAYERS)
    gains = materialize(compute_scored_gains(scan_history(spark, data_dir)))
    rates = _match_rates_by_position(
        gains, players, scan_table(spark, data_dir, RATE_CELLS)
    )
    return publish_scores(gains, materialize(rates), players, output, fmt)


def audit_positional_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metric's positional rate with the rate looked up by metric name.

    Adding a metric shifts all later metrics onto an adjacent rate; this report shows those mismatches.
    """
    series = (
        get_scored_readings(scan_history(spark, data_dir))
        .select(*UNIONED_SERIES_KEYS)
        .distinct()
    )
    positional_rates = _match_rates_by_position(
        series,
        scan_table(spark, data_dir, PLAYERS),
        scan_table(spark, data_dir, RATE_CELLS),
    )
    named_rates = get_max_rates(scan_table(spark, data_dir, RATES)).withColumnRenamed(
        "rate", "named_rate"
    )
    return positional_rates.join(named_rates, ["family", "metric"], "left").selectExpr(
        "*", "(rate = named_rate) IS TRUE AS agrees"
    )
