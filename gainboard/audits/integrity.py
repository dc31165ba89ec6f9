"""Completeness and consistency checks for the history tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.times import descending_time_key
from gainboard.functions.values import typed_literal
from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.selection import deduplicate_ordered
from gainboard.schema import (
    FAMILIES,
    HISTORY_TABLES,
    OVERALL,
    PLAYER_STATS,
    PLAYERS,
    SKILLING,
)
from gainboard.sources.tables import scan_table

# SQL predicate for each violation, evaluated on the rows that `_count_violations_per_player` prepares.
_INTEGRITY_CHECKS = {
    "null_metric": "metric IS NULL",
    "null_counter": "is_negative IS NULL",
    "negative_counter": "is_negative",
    "null_snapshot_date": "snapshot_date IS NULL",
    "tied": "age = next_age",
    "late": "first_arrival != arrival",
    "repeated_snapshot": "snapshot_date = other_snapshot",
}


def _union_history_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four history tables, adding `table_number`, `metric`, `amount` and the `counter` to check.

    Player stats rows have an empty metric and a null amount, and use skill hours (`ehp`) as the counter.
    """
    columns = {
        family.table: (family.metric, family.counter, family.counter)
        for family in FAMILIES
    }
    columns[PLAYER_STATS] = ("''", "bigint(NULL)", "ehp")
    table_dfs = (
        scan_table(spark, data_dir, table).selectExpr(
            f"{HISTORY_TABLES.index(table)} AS table_number",
            "id",
            "player_id",
            "snapshot_date",
            "created_date",
            f"{metric} AS metric",
            f"{amount} AS amount",
            f"double({counter}) AS counter",
        )
        for table, (metric, amount, counter) in columns.items()
    )
    return reduce(DataFrame.unionByName, table_dfs)


def _table_name() -> Column:
    names = typed_literal([table.name for table in HISTORY_TABLES], "array<string>")
    return F.get(names, F.expr("int(table_number)")).alias("table_name")


def _count_violations_per_player(history: DataFrame) -> DataFrame:
    # Prune columns early because the rows are sorted twice. `age` and `arrival` are descending sort keys.
    df = history.select(
        "player_id",
        "table_number",
        "metric",
        "snapshot_date",
        F.expr("counter < 0 AS is_negative"),
        descending_time_key("created_date").alias("age"),
        F.bitwise_not("id").alias("arrival"),
    )
    series_keys = ["player_id", "table_number", "metric"]
    by_time = (
        OrderedGroups.of(df, series_keys, ["age", "arrival"])
        # A row is on time if it was ingested before every row with a later timestamp.
        .running(first_arrival=(F.max, "arrival")).neighbours(
            following={"next_age": "age"}
        )
    )
    by_snapshot = OrderedGroups.of(
        by_time.rows, series_keys, ["snapshot_date", "arrival"]
    )
    df = by_snapshot.neighbours(previous={"other_snapshot": "snapshot_date"}).rows
    return df.groupBy("player_id", "table_number").agg(
        F.expr("count(*) AS row_count"),
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in _INTEGRITY_CHECKS.items()
        ),
    )


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned, incomplete, tied, late and duplicate rows in each history table.

    The last three compare a row with previously ingested rows of its series: `tied` shares a timestamp
    with one, `late` has an earlier timestamp than one, and `repeated_snapshot` shares a snapshot with one.
    """
    violations = _count_violations_per_player(_union_history_tables(spark, data_dir))
    roster = scan_table(spark, data_dir, PLAYERS).selectExpr(
        "id AS player_id", "true AS known"
    )
    with_orphan_counts = violations.join(roster, "player_id", "left").selectExpr(
        "*", "if(known, 0, row_count) AS unknown_player"
    )
    # Add a placeholder row per table so that empty tables still appear in the result.
    placeholders = spark.range(len(HISTORY_TABLES), numPartitions=1).toDF(
        "table_number"
    )
    count_cols = ["row_count", "unknown_player", *_INTEGRITY_CHECKS]
    return (
        with_orphan_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(_table_name())
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
    )


def history_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, max id, latest timestamp and counter sum per history table and player.

    Use these to reconcile two copies of the history, such as a store and its backup.
    """
    checksums = (
        _union_history_tables(spark, data_dir)
        .groupBy("player_id", "table_number")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("max(id) AS max_id"),
            F.expr("max(created_date) AS last_created"),
            F.expr("sum(amount) AS amount_sum"),
        )
    )
    player_names = scan_table(spark, data_dir, PLAYERS).selectExpr(
        "id AS player_id", "rsn"
    )
    return checksums.join(player_names, "player_id", "left").select(
        _table_name(),
        "player_id",
        "rsn",
        "row_count",
        "max_id",
        "last_created",
        "amount_sum",
    )


def incomplete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that appear in some but not all of the four history tables."""
    count_cols = ["skill_rows", "boss_rows", "clue_rows", "stats_rows"]
    return (
        _union_history_tables(spark, data_dir)
        .where("snapshot_date IS NOT NULL")
        .groupBy("player_id", "snapshot_date")
        .agg(
            *(
                F.expr(f"count_if(table_number = {n}) AS {name}")
                for n, name in enumerate(count_cols)
            ),
            F.expr("min(created_date) AS first_created"),
        )
        .where(F.least(*count_cols) == 0)
    )


def overall_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots whose overall experience differs from the sum of their skills.

    `unusable` counts the missing and unranked skills, which explain most differences.
    """
    snapshot_keys = ["player_id", "snapshot_date"]
    readings = (
        scan_table(spark, data_dir, SKILLING)
        .where("snapshot_date IS NOT NULL")
        .withColumn("skill", F.lower("skill_name"))
    )
    return (
        deduplicate_ordered(readings, snapshot_keys, "skill")
        .rows.withColumn("is_total", F.col("skill") == OVERALL.lower())
        .groupBy(*snapshot_keys)
        .agg(
            F.expr("max(exp) FILTER (WHERE is_total) AS overall_exp"),
            F.expr("sum(if(NOT is_total AND exp >= 0, exp, 0)) AS skills_exp"),
            F.expr("count_if(NOT is_total) AS skills"),
            F.expr("count_if(NOT is_total AND (exp >= 0) IS NOT TRUE) AS unusable"),
        )
        .where("overall_exp >= 0 AND overall_exp != skills_exp")
        .selectExpr(
            *snapshot_keys,
            "overall_exp",
            "skills_exp",
            "overall_exp - skills_exp AS difference",
            "skills",
            "unusable",
        )
    )
