"""Store maintenance: rename metrics, archive players and compact small files.

Each job updates a table in a single commit and derives its remaining work from table state, so jobs are
idempotent and an interrupted run can be resumed by rerunning it. Streaming consumers of the store don't
retract rows they have already processed: rebuild them from scratch after renaming or archiving.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.values import typed_literal
from gainboard.operators.scoring import join_rates
from gainboard.operators.series import (
    UNIONED_SERIES_KEYS,
    series_progress,
    union_families,
)
from gainboard.operators.skew import join_lookup
from gainboard.plans.roster import get_current_entrants
from gainboard.plans.storage import create_scratch_store
from gainboard.schema import (
    COMPETITION_DOCS,
    FAMILIES,
    HISTORY_TABLES,
    PLAYERS,
    RATES,
    STORED_TABLES,
    MetricFamily,
    Table,
)
from gainboard.session import run_concurrently
from gainboard.sources.scratch import materialize, materialize_if_large
from gainboard.sources.store import TableStore
from gainboard.sources.tables import scan_history, scan_table

Renames = Mapping[str, Mapping[str, str]]
"""Old-to-new metric name mappings, keyed by family name."""

# Spelling variants and renamed metrics from the March 2025 competition.
RENAMES: Renames = {
    "skill": {"mining": "Mining", "AGILITY": "Agility", "StarLore": "Stargazing"},
    "boss": {"Vault Of Murmurs": "Murmur Vault"},
    "clue": {"Guardian Clue": "Warden Clue"},
}
TARGET_FILE_BYTES = 128 << 20


def rename_metrics(
    store: TableStore, renames: Renames, rates: DataFrame | None = None
) -> None:
    """Rename metrics in the history and rates tables, merging series split by spelling variants.

    Names match exactly and only within their family. The renamed `rates` (default: the store's own)
    are saved to the store. A new name can't also be an old name, or a rerun would rename it again.
    """
    if unknown_families := renames.keys() - {family.name for family in FAMILIES}:
        raise ValueError(f"there is no family {min(unknown_families)!r}")
    if chained_names := [
        name
        for mapping in renames.values()
        for name in mapping.values()
        if name in mapping
    ]:
        raise ValueError(f"{chained_names[0]!r} is both an old and a new name")
    rates = scan_table(store.spark, store.location, RATES) if rates is None else rates

    def rename_family_metrics(family: MetricFamily) -> None:
        rows = store.read_with_layout(family.table)
        if not rows.where(
            F.col(family.metric).isin(list(renames.get(family.name, ())))
        ).isEmpty():
            new_name = _map_metric_name(renames, F.lit(family.name), family.metric)
            store.replace(family.table, rows.withColumn(family.metric, new_name))

    run_concurrently(store.spark, rename_family_metrics, FAMILIES)
    new_rates = rates.withColumn(
        "metric", _map_metric_name(renames, F.col("family"), "metric")
    ).select(*RATES.columns)
    stored_rates = store.read(RATES) if store.holds(RATES) else None
    if (
        stored_rates is None
        or not new_rates.exceptAll(stored_rates)
        .union(stored_rates.exceptAll(new_rates))
        .isEmpty()
    ):
        store.keep_rates(new_rates)


def _map_metric_name(renames: Renames, family: Column, metric: str) -> Column:
    lookup = typed_literal(
        {name: dict(pairs) for name, pairs in renames.items()},
        "map<string, map<string, string>>",
    )
    return F.coalesce(
        F.try_element_at(F.try_element_at(lookup, family), metric), metric
    )


def preview_renames(
    spark: SparkSession, data_dir: str, renames: Renames = RENAMES
) -> DataFrame:
    """Dry-run renames on a scratch store and return each resulting series with its rate and gain before and after."""
    store = create_scratch_store(spark, data_dir)
    rename_metrics(store, renames, scan_table(spark, data_dir, RATES))

    def compute_progress(folder: str) -> DataFrame:
        return series_progress(
            union_families(scan_history(spark, folder)), UNIONED_SERIES_KEYS, ["amount"]
        )

    new_name = _map_metric_name(renames, F.col("family"), "metric")
    baseline = (
        compute_progress(data_dir)
        .withColumns({"changed": new_name != F.col("metric"), "metric": new_name})
        .groupBy(*UNIONED_SERIES_KEYS)
        .agg(
            F.expr("sum(if(changed, readings, 0)) AS renamed"),
            F.expr("sum(cumulative_amount) AS gain_before"),
        )
    )
    comparison = materialize_if_large(
        compute_progress(store.location).join(baseline, UNIONED_SERIES_KEYS)
    )
    return join_rates(comparison, store.read(RATES)).selectExpr(
        "family",
        "player_id",
        "metric",
        "readings",
        "renamed",
        "cumulative_amount AS gain",
        "gain_before",
        "rate",
    )


def retire_players(store: TableStore, documents: DataFrame) -> None:
    """Archive players who are absent from every competition's latest entrant list, along with their history.

    `documents` must cover all competitions. Orphaned readings are archived too. Archived ids are
    never reused, so an archived name that reappears is treated as a new player.
    """
    active_names = get_current_entrants(documents).select("rsn").distinct()
    active_players = store.read(PLAYERS).join(active_names, "rsn", "left_semi")
    active_players = materialize(
        active_players.selectExpr("id AS player_id", "true AS stays")
    )
    archive = store.archive.create()

    def archive_inactive_rows(table: Table) -> None:
        rows = _with_player_id(store.read_with_layout(table), table)
        rows = join_lookup(
            rows, active_players, ["player_id"], "left", spread_by=["id"]
        )
        inactive_rows = rows.where("stays IS NULL")
        # Until the live table is replaced, a retry gets the same batch number and overwrites that archive batch.
        batch = store.generation(table)
        if batch in archive.table(table).batches() or not inactive_rows.isEmpty():
            archive.append(table, batch, inactive_rows)
            store.replace(table, rows.where("stays"))

    run_concurrently(store.spark, archive_inactive_rows, HISTORY_TABLES)
    archive_inactive_rows(PLAYERS)


def _with_player_id(rows: DataFrame, table: Table) -> DataFrame:
    return rows.withColumn("player_id", F.col("id")) if table is PLAYERS else rows


def _amount_sum(table: Table) -> Column:
    counters = [family.counter for family in FAMILIES if family.table is table]
    return (F.sum(*counters) if counters else F.lit(None).cast("long")).alias(
        "amount_sum"
    )


def preview_archival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run archival on a scratch store and summarize live and archived rows per table and player."""
    store = create_scratch_store(spark, data_dir)
    retire_players(store, scan_table(spark, data_dir, COMPETITION_DOCS))
    summaries = (
        _with_player_id(source_store.read(table), table)
        .groupBy(
            F.lit(table.name).alias("table_name"),
            "player_id",
            F.lit(store_name).alias("place"),
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("max(id) AS max_id"),
            _amount_sum(table),
        )
        for store_name, source_store in {
            "live": store,
            "archive": store.archive,
        }.items()
        for table in STORED_TABLES
    )
    return reduce(DataFrame.union, summaries)


def compact_small_files(
    store: TableStore, before: date, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact history files for each ingest day earlier than `before` into files of about `target_bytes`.

    Returns active file counts before and after compaction, per table and day. Files in the store's
    base directory aren't owned by the store, so they are neither compacted nor counted.
    """
    if target_bytes < 1:
        raise ValueError(f"the target size must be positive, not {target_bytes}")

    def count_files(table: Table, alias: str) -> DataFrame:
        return (
            store.table(table)
            .layout()
            .groupBy("ingest_day")
            .agg(F.sum("files").alias(alias))
        )

    def compact_table(table: Table) -> DataFrame:
        files_before = count_files(table, "files_before")
        store.table(table).merge_files(
            F.col("ingest_day") < before, target_bytes, order=["id"]
        )
        file_counts = files_before.join(count_files(table, "files_after"), "ingest_day")
        return file_counts.select(F.lit(table.name).alias("table_name"), "*")

    return reduce(
        DataFrame.union, run_concurrently(store.spark, compact_table, HISTORY_TABLES)
    )


def summarize_history_by_day(store: TableStore) -> DataFrame:
    """Return summary statistics per history table and ingest day. Compaction must leave these unchanged."""
    daily_summaries = (
        store.read_with_layout(table)
        .groupBy(F.lit(table.name).alias("table_name"), "ingest_day")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT player_id) AS players"),
            F.expr("min(id) AS min_id"),
            F.expr("max(id) AS max_id"),
            _amount_sum(table),
        )
        for table in HISTORY_TABLES
    )
    return reduce(DataFrame.union, daily_summaries)
