"""Progress in long format, for charts and further analysis."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.defaults import LAST_WEEK
from gainboard.functions.times import timestamp_literal
from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.players import join_players
from gainboard.operators.series import (
    UNIONED_SERIES_KEYS,
    delta_col,
    series_progress,
    deduplicate_snapshots,
    union_families,
    with_cumulative,
)
from gainboard.schema import CLUE, CLUES, PLAYERS, READING_ORDER, SKILL, SKILLING
from gainboard.sources.tables import scan_history, scan_table


def history_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every skill reading with its delta from the previous reading and its cumulative gain."""
    skilling = scan_table(spark, data_dir, SKILLING)
    return with_cumulative(skilling, SKILL.series, SKILL.measures).select(
        "id",
        *SKILL.series,
        "created_date",
        "exp",
        "delta_exp",
        "cumulative_exp",
        "delta_ehp",
        "cumulative_ehp",
        "is_latest",
    )


def compute_all_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest value, latest delta and cumulative gain per rostered player and metric."""
    readings = union_families(scan_history(spark, data_dir))
    progress = series_progress(readings, UNIONED_SERIES_KEYS, ["amount"])
    return join_players(progress, scan_table(spark, data_dir, PLAYERS)).selectExpr(
        "family",
        "rsn",
        "metric",
        "team",
        "amount",
        "delta_amount AS delta",
        "cumulative_amount AS cumulative",
        "readings",
        "first_date",
        "last_date",
    )


def compute_progress_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill progress by event time (`snapshot_date`) rather than ingest time.

    Unlike the reports, this is unaffected by duplicates, by stale snapshots served from a cache, and by
    missing or unranked readings.
    """
    snapshots = deduplicate_snapshots(
        scan_table(spark, data_dir, SKILLING), SKILL.series, "exp"
    )
    aggregations = {
        "snapshots": "count(*)",
        "exp": "max(exp) FILTER (WHERE is_latest)",
        "snapshot_date": "max(snapshot_date)",
        "delta_exp": "max(step) FILTER (WHERE is_latest)",
        "cumulative_exp": "sum(step)",
    }
    progress = (
        snapshots.withColumn("step", delta_col("exp"))
        .groupBy(*SKILL.series)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregations.items()))
    )
    progress_with_players = join_players(progress, scan_table(spark, data_dir, PLAYERS))
    return progress_with_players.select("rsn", "team", "skill_name", *aggregations)


def find_report_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_WEEK
) -> DataFrame:
    """Return the clue report cells that were added or updated since `as_of`.

    The earlier report covers a prefix of each series, so both versions are computed in a single pass.
    """
    clues = scan_table(spark, data_dir, CLUES).where("clue_type IS NOT NULL")
    readings = clues.withColumnRenamed("clue_completions", "done").withColumn(
        "is_old", F.col("created_date") < timestamp_literal(as_of)
    )
    changes = (
        OrderedGroups.of(readings, CLUE.series, READING_ORDER)
        .neighbours(
            previous={"previous_done": "done"}, following={"next_is_old": "is_old"}
        )
        .rows.withColumn("delta", delta_col("done"))
        .groupBy(*CLUE.series)
        .agg(
            F.expr(
                "max(done) FILTER (WHERE is_old AND next_is_old IS NOT TRUE) AS old_completions"
            ),
            F.expr("max(done) FILTER (WHERE next_is_old IS NULL) AS new_completions"),
            F.expr("sum(delta) FILTER (WHERE is_old) AS old_gain"),
            F.expr("sum(delta) AS new_gain"),
        )
        .where("NOT (old_completions <=> new_completions AND old_gain <=> new_gain)")
    )
    return join_players(
        changes, scan_table(spark, data_dir, PLAYERS), ["rsn"]
    ).selectExpr(
        "rsn",
        "clue_type",
        "if(old_gain IS NULL, 'added', 'updated') AS change",
        "old_completions",
        "new_completions",
        "old_gain",
        "new_gain",
    )
