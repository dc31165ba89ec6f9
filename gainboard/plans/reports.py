"""The five published reports: one row per player, with latest values, deltas and cumulative gains."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.times import format_timestamp
from gainboard.functions.values import typed_literal
from gainboard.operators.players import join_players
from gainboard.operators.reshape import (
    flatten_pivot,
    list_metrics,
    compute_metric_order,
    pivot_metrics,
    unpivot_metrics,
)
from gainboard.operators.selection import include_metrics, matches_any_name
from gainboard.operators.series import (
    UNIONED_SERIES_KEYS,
    series_progress,
    union_families,
)
from gainboard.schema import (
    BOSS,
    CLUE,
    FOCUS_SKILLS,
    PLAYER_STATS,
    PLAYERS,
    SKILL,
    MetricFamily,
)
from gainboard.sources.outputs import publish
from gainboard.sources.scratch import materialize
from gainboard.sources.tables import scan_history, scan_table

TOTALS_MEASURES = ("ehb", "ehp", "ehc")


def get_progress_columns(measures: Iterable[str]) -> list[str]:
    """Return the value, delta and cumulative column names for each measure."""
    return [
        f"{prefix}{name}"
        for name in measures
        for prefix in ("", "delta_", "cumulative_")
    ]


@dataclass(frozen=True)
class WideReport:
    """A pivoted report with one column block per metric: `numbers`, then the latest reading's timestamp."""

    name: str
    family: MetricFamily
    numbers: tuple[str, ...]
    only: tuple[str, ...] | None = None
    """The metrics to include, matched case-insensitively. None includes all."""

    @property
    def values(self) -> list[str]:
        return [*self.numbers, "created_date"]

    def choose(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self.only is None
            else include_metrics(rows, self.family.metric, self.only)
        )


SKILLS_REPORT = WideReport("skills", SKILL, tuple(get_progress_columns(SKILL.measures)))
BOSSES_REPORT = WideReport("bosses", BOSS, tuple(get_progress_columns(BOSS.measures)))
CLUES_REPORT = WideReport("clues", CLUE, tuple(get_progress_columns(CLUE.measures)))
FOCUS_REPORT = WideReport("focus", SKILL, ("cumulative_exp",), only=FOCUS_SKILLS)


def get_wide_reports(focus_skills: Iterable[str] = FOCUS_SKILLS) -> list[WideReport]:
    """Return the four wide report definitions for a competition."""
    focus_report = replace(FOCUS_REPORT, only=tuple(focus_skills))
    return [SKILLS_REPORT, BOSSES_REPORT, CLUES_REPORT, focus_report]


def compute_player_progress(
    readings: DataFrame, players: DataFrame, family: MetricFamily
) -> DataFrame:
    """Compute each rostered player's progress per metric in a family, including `rsn` and `team`.

    The roster is joined last, after aggregating to one row per series.
    """
    valid_readings = readings.where(F.isnotnull(family.metric))
    return join_players(
        series_progress(valid_readings, family.series, family.measures), players
    )


def publish_wide_report(
    progress: DataFrame,
    report: WideReport,
    output: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write a wide report, sorted by player name, from a materialized `compute_player_progress` result.

    Returns the written report in long format: one row per player and populated block, with its
    `row_position` and `block_position` in the output files.
    """
    metric = report.family.metric
    selected = report.choose(progress)
    metrics = list_metrics(selected, metric)

    # Range partitioning by name co-locates each player's rows and orders the files in one shuffle.
    # Sampling the range bounds evaluates the input a second time, so format timestamps afterwards.
    sort_keys = ["rsn", "player_id"]
    long_df = selected.repartitionByRange(*sort_keys).withColumn(
        "created_date", format_timestamp("last_date")
    )
    pivoted = pivot_metrics(
        long_df, [*sort_keys, "team"], metric, report.values, metrics
    ).sortWithinPartitions(*sort_keys)
    wide_df = flatten_pivot(pivoted, ["rsn", "team"], report.values, metrics)

    written = publish(wide_df, output, fmt, position="row_position")
    value_types = dict(long_df.select(*report.values).dtypes)
    return unpivot_metrics(
        written, ["rsn", "team", "row_position"], metric, value_types, metrics
    )


def report_order(*tiebreakers: str) -> list[Column | str]:
    """Return the report sort keys: team (nulls last), player name, then `tiebreakers`."""
    return [F.asc_nulls_last("team"), "rsn", *tiebreakers]


def publish_totals_report(
    player_stats: DataFrame,
    players: DataFrame,
    output: str | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """Write each player's lifetime hours, sorted by team and name, and return them with `row_position`."""
    progress = series_progress(player_stats, ["player_id"], TOTALS_MEASURES)
    rows = (
        join_players(progress, players)
        .orderBy(report_order("player_id"))
        .select(
            "rsn",
            "team",
            *get_progress_columns(TOTALS_MEASURES),
            format_timestamp("last_date").alias("created_date"),
        )
    )
    return publish(rows, output, fmt, position="row_position")


def _load_and_publish_report(
    spark: SparkSession, data_dir: str, report: WideReport, output: str | None, fmt: str
) -> DataFrame:
    readings = report.choose(scan_table(spark, data_dir, report.family.table))
    progress = compute_player_progress(
        readings, scan_table(spark, data_dir, PLAYERS), report.family
    )
    return publish_wide_report(materialize(progress), report, output, fmt)


def publish_skills_report(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Publish each player's experience and hours per skill, with latest delta and cumulative gain."""
    return _load_and_publish_report(spark, data_dir, SKILLS_REPORT, output, fmt)


def publish_bosses_report(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Publish each player's kills and hours per boss, with latest delta and cumulative gain."""
    return _load_and_publish_report(spark, data_dir, BOSSES_REPORT, output, fmt)


def publish_clues_report(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Publish each player's completions per clue type, with latest delta and cumulative gain."""
    return _load_and_publish_report(spark, data_dir, CLUES_REPORT, output, fmt)


def publish_focus_skills_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
    skills: Iterable[str] = FOCUS_SKILLS,
) -> DataFrame:
    """Publish the experience that each player gained in the competition's focus skills."""
    return _load_and_publish_report(
        spark, data_dir, replace(FOCUS_REPORT, only=tuple(skills)), output, fmt
    )


def publish_lifetime_totals_report(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "csv"
) -> DataFrame:
    """Publish each player's lifetime efficient hours, with latest delta and cumulative gain."""
    player_stats = scan_table(spark, data_dir, PLAYER_STATS)
    return publish_totals_report(
        player_stats, scan_table(spark, data_dir, PLAYERS), output, fmt
    )


def list_report_headers(
    spark: SparkSession, data_dir: str, focus_skills: Iterable[str] = FOCUS_SKILLS
) -> DataFrame:
    """List the column names and positions of the four wide reports, for consumers that read by position.

    If two names differ only in case, the later one gets a numeric suffix in the output files.
    """
    reports = get_wide_reports(focus_skills)
    series = (
        union_families(scan_history(spark, data_dir))
        .select(*UNIONED_SERIES_KEYS)
        .distinct()
    )
    player_series = join_players(series, scan_table(spark, data_dir, PLAYERS))

    def report_name_if_included(report: WideReport) -> Column:
        is_included = F.col("family") == report.family.name
        if report.only is not None:
            is_included &= matches_any_name("metric", report.only)
        return F.when(is_included, report.name)

    player_series = player_series.withColumn(
        "report", F.explode(F.array(*map(report_name_if_included, reports)))
    )
    metric_order = compute_metric_order(
        player_series.where("report IS NOT NULL"), "metric", within=["report"]
    )

    value_columns = typed_literal(
        {report.name: report.values for report in reports}, "map<string, array<string>>"
    )
    metric_headers = (
        metric_order.withColumn("block", value_columns[F.col("report")])
        .selectExpr("*", "posexplode(block) AS (offset, value)")
        .selectExpr(
            "report",
            "3 + (position - 1) * size(block) + offset AS column_position",
            r"regexp_replace(concat(value, '_', metric), r'(?U)\s+\z', '') AS column_name",
            "metric",
        )
    )
    key_headers = (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit([report.name for report in reports])).alias("report"))
        .selectExpr(
            "report",
            "stack(2, 1L, 'rsn', 2L, 'team') AS (column_position, column_name)",
        )
    )
    return key_headers.unionByName(metric_headers, allowMissingColumns=True)
