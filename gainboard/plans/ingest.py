"""Flatten player documents and load them into the four history tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.defaults import RUN_TIME
from gainboard.functions.labels import Overrides, enum_name, metric_label
from gainboard.operators.ranking import with_offsets
from gainboard.plans.intake import (
    read_accepted,
    release_rostered_documents,
    record_new_documents,
    find_pending_batches,
)
from gainboard.plans.roster import append_players
from gainboard.plans.storage import create_scratch_store
from gainboard.schema import (
    BOSS,
    CLUE,
    COMPETITION_DOCS,
    FAMILIES,
    HISTORY_TABLES,
    PLAYER_DOCS,
    PLAYER_STATS,
    SKILL,
    MetricFamily,
    Table,
)
from gainboard.session import run_concurrently
from gainboard.sources.documents import PLAYER, read_landed, get_valid_documents
from gainboard.sources.scratch import materialize_if_large
from gainboard.sources.store import TableStore
from gainboard.sources.tables import scan_table

# Maps each snapshot section to the name of its counter field.
SECTIONS = {"skills": "experience", "bosses": "kills", "activities": "score"}

SNAPSHOT_DATE_EXPR = (
    "try_cast(body.latest_snapshot.created_at AS TIMESTAMP_NTZ) AS snapshot_date"
)

# The service does not provide clue hours, so `ehc` is null.
TOTALS_EXPR = "struct(body.player.ehb, body.player.ehp, double(NULL) AS ehc)"


@dataclass(frozen=True)
class Route:
    """A rule that routes entries from a snapshot section to a metric family."""

    section: str
    family: MetricFamily
    hours: str
    """SQL expression for the hours of an `entry`."""
    word: str | None = None
    """Text that an entry's label must contain. None matches all entries."""

    def takes(self, slug_sql: str) -> str:
        """Return a SQL predicate for whether a slug matches this route.

        Labels are title-cased, so `word` is only matched at the start of a word in the slug.
        """
        return (
            rf"{slug_sql} RLIKE r'(?i)(?<!\p{{L}}){self.word}'" if self.word else "true"
        )

    @property
    def count(self) -> str:
        """SQL expression for the number of entries in a document that match this route."""
        slugs_sql = (
            f"coalesce(map_keys(body.latest_snapshot.data.{self.section}), array())"
        )
        return f"size(filter({slugs_sql}, slug -> {self.takes('slug')}))"


SKILL_ROUTE = Route("skills", SKILL, hours="entry.value.ehp")
BOSS_ROUTE = Route("bosses", BOSS, hours="entry.value.ehb")
GUARDIAN_ROUTE = Route("activities", BOSS, hours="0", word="Guardian")
CLUE_ROUTE = Route("activities", CLUE, hours="NULL", word="Clue")
# Listed in id assignment order. An activity may match both activity routes, or neither.
ROUTES = (SKILL_ROUTE, BOSS_ROUTE, GUARDIAN_ROUTE, CLUE_ROUTE)


def _entries(section: str, hours: str = "NULL", keep: str = "true") -> str:
    """Return SQL for a section's entries in payload order: section, slug, amount, hours and rank."""
    entries_sql = f"coalesce(map_entries(body.latest_snapshot.data.{section}), array())"
    return f"""transform(filter({entries_sql}, entry -> {keep}), entry -> struct(
        '{section}' AS section, entry.key AS slug, entry.value.{SECTIONS[section]} AS amount,
        double({hours}) AS hours, entry.value.rank AS rank))"""


def _normalize_metric_name(skill_names: Overrides = None) -> Column:
    is_skill = F.expr("section = 'skills'")
    return F.when(is_skill, enum_name("slug", skill_names)).otherwise(
        metric_label("slug")
    )


def _get_table_routes(table: Table) -> list[Route]:
    return [route for route in ROUTES if route.family.table is table]


def _explode_entries(
    documents: DataFrame,
    routes: Sequence[Route],
    *extra_cols: str,
    skill_names: Overrides = None,
) -> DataFrame:
    """Explode entries matching `routes` into rows with an `index`. With no routes, return the totals."""
    entry_arrays = [
        _entries(route.section, route.hours, route.takes("entry.key"))
        for route in routes
    ]
    readings_sql = (
        f"concat({', '.join(entry_arrays)})" if routes else f"array({TOTALS_EXPR})"
    )
    document_cols = [
        "doc_seq",
        "player_id",
        SNAPSHOT_DATE_EXPR,
        "created_date",
        *extra_cols,
    ]
    nested_df = documents.selectExpr(*document_cols, f"{readings_sql} AS readings")
    exploded_df = nested_df.selectExpr(
        "* EXCEPT (readings)", "posexplode(readings) AS (index, reading)"
    )
    exploded_df = exploded_df.selectExpr("* EXCEPT (reading)", "reading.*")
    if not routes:
        return exploded_df
    family = routes[0].family
    columns = {
        family.metric: _normalize_metric_name(skill_names),
        family.counter: F.col("amount"),
    }
    if family.hours:
        columns[family.hours] = F.col("hours")
    return exploded_df.withColumns(columns).drop("section", "slug", "amount", "hours")


def flatten_readings(documents: DataFrame, *routes: Route) -> DataFrame:
    """Flatten accepted documents to one row per entry matching a family's `routes`, without ids."""
    return _explode_entries(documents, routes).drop("index")


def extract_totals(documents: DataFrame) -> DataFrame:
    """Return one row per accepted document with its lifetime hours, without ids."""
    return _explode_entries(documents, routes=[]).drop("index")


def compute_row_offsets(documents: DataFrame) -> DataFrame:
    """Compute `<table>_before` per document: how many rows earlier documents add to each history table."""

    def row_count_sql(table: Table) -> str:
        count = (
            "1"
            if table is PLAYER_STATS
            else " + ".join(route.count for route in _get_table_routes(table))
        )
        return f"{count} AS {table.name}"

    counts_df = materialize_if_large(
        documents.selectExpr("doc_seq", *map(row_count_sql, HISTORY_TABLES))
    )
    return with_offsets(
        counts_df, ["doc_seq"], [table.name for table in HISTORY_TABLES]
    )


def build_history_rows(
    documents: DataFrame,
    offsets: DataFrame,
    table: Table,
    last_id: int,
    skill_names: Overrides = None,
) -> DataFrame:
    """Build a table's new rows from accepted documents, assigning ids by `doc_seq` and payload order."""
    first_ids = offsets.selectExpr(
        "doc_seq", f"{table.name}_before + {last_id + 1} AS first_id"
    )
    df = _explode_entries(
        documents.join(first_ids, "doc_seq"),
        _get_table_routes(table),
        "first_id",
        skill_names=skill_names,
    )
    return df.withColumn("id", F.expr("first_id + index")).drop("first_id", "index")


def append_documents(
    store: TableStore,
    documents: DataFrame,
    run_time: datetime,
    skill_names: Overrides = None,
) -> None:
    """Append readings from new player documents to the store's history tables.

    Unchanged snapshots are appended again to record that there was no gain. Any batches left
    incomplete by an earlier run are processed first.
    """
    store = store.for_one_run()
    record_new_documents(store, PLAYER, documents, run_time)
    _append_pending_batches(store, skill_names)


def replay_quarantine(store: TableStore, skill_names: Overrides = None) -> None:
    """Ingest quarantined documents whose player has since been added to the roster."""
    store = store.for_one_run()
    release_rostered_documents(store)
    _append_pending_batches(store, skill_names)


def _append_pending_batches(store: TableStore, skill_names: Overrides) -> None:
    for batch, tables in find_pending_batches(store, PLAYER, HISTORY_TABLES).items():
        _append_batch(store, batch, tables, skill_names)


def _append_batch(
    store: TableStore, batch: int, tables: Sequence[Table], skill_names: Overrides
) -> None:
    documents = read_accepted(store, PLAYER, batch)
    offsets = compute_row_offsets(documents)

    def append_to_table(table: Table) -> None:
        df = build_history_rows(
            documents, offsets, table, _get_max_id(store, table), skill_names
        )
        # Rebalance by day: late documents are spread across tasks, which would each write a small
        # file to every earlier day partition.
        rebalanced_df = df.withColumn("day", F.expr("date(created_date)")).hint(
            "rebalance", "day"
        )
        store.append(table, batch, rebalanced_df)

    run_concurrently(store.spark, append_to_table, tables)


def _get_max_id(store: TableStore, table: Table) -> int:
    """Return the largest id the table has ever held, or 0 if there is none.

    Ingest assigns ids above all stored ids, so older batches can be skipped if the latest ingested
    batch has rows.
    """
    df = store.read_with_layout(table)
    ingested_batches = (
        store.table(table).current().keys() & store.intake(PLAYER).batches()
    )
    if ingested_batches:
        recent_df = df.where(f"batch >= {max(ingested_batches)}")
        last_id, has_rows = recent_df.selectExpr(
            "max(id)", f"any(batch = {max(ingested_batches)})"
        ).first()
        if has_rows:
            return last_id
    return max(
        df.selectExpr("coalesce(max(id), 0)").first()[0], store.last_archived_id(table)
    )


def read_ingested_rows(store: TableStore, since: int = 0) -> DataFrame:
    """Union the rows ingested into the four tables from batch `since` onwards, including `doc_seq`."""
    family_by_table = {family.table: family for family in FAMILIES}

    def read_normalized(table: Table) -> DataFrame:
        df = (
            store.table(table).read().where(f"doc_seq IS NOT NULL AND batch >= {since}")
        )
        if family := family_by_table.get(table):
            df = df.withColumnsRenamed(
                {family.metric: "metric", family.counter: "amount"}
            )
        return df.withColumn("table_name", F.lit(table.name))

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, map(read_normalized, HISTORY_TABLES)).select(
        "table_name",
        "id",
        "doc_seq",
        "player_id",
        "metric",
        "amount",
        "ehp",
        "ehb",
        "rank",
        "snapshot_date",
        "created_date",
    )


def read_player_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per valid document in a landing folder, with its totals and section sizes."""
    return get_valid_documents(read_landed(spark, folder, PLAYER), PLAYER).selectExpr(
        "doc_seq",
        "rsn",
        "fetched_at",
        SNAPSHOT_DATE_EXPR,
        "nanvl(body.player.ehp, NULL) AS ehp",
        "nanvl(body.player.ehb, NULL) AS ehb",
        *(
            f"greatest(size(body.latest_snapshot.data.{name}), 0L) AS {name}"
            for name in SECTIONS
        ),
        "body.latest_snapshot.data.skills['overall'].experience AS overall_exp",
    )


def ingest_snapshots(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the landed player documents into a scratch store and return the new history rows."""
    store = create_scratch_store(spark, data_dir)
    append_documents(store, scan_table(spark, data_dir, PLAYER_DOCS), run_time)
    return read_ingested_rows(store).drop("doc_seq")


def replay_quarantined_snapshots(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest player documents before the roster sync, then return the rows a quarantine replay recovers."""
    store = create_scratch_store(spark, data_dir)
    append_documents(store, scan_table(spark, data_dir, PLAYER_DOCS), run_time)
    append_players(store, scan_table(spark, data_dir, COMPETITION_DOCS), run_time)
    replay_batch = store.next_batch()
    replay_quarantine(store)
    return read_ingested_rows(store, since=replay_batch)


def extract_metric_entries(documents: DataFrame) -> DataFrame:
    """Return `doc_seq`, `section`, `slug` and `amount` for each entry in valid documents, routed or not."""
    entries = documents.selectExpr(
        "doc_seq", f"inline(concat({', '.join(map(_entries, SECTIONS))}))"
    )
    return entries.drop("hours", "rank")


def list_metric_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every metric the service sends, with its stored name and target table.

    Use this to spot new activities that ingest drops or stores twice.
    """
    targets_sql = ", ".join(
        f"if(section = '{route.section}' AND {route.takes('slug')}, '{route.family.table.name}', NULL)"
        for route in ROUTES
    )
    return (
        extract_metric_entries(
            get_valid_documents(scan_table(spark, data_dir, PLAYER_DOCS), PLAYER)
        )
        .groupBy("section", "slug")
        .agg(F.expr("count(*) AS entries"), F.expr("count_if(amount < 0) AS unranked"))
        .withColumn("label", _normalize_metric_name())
        .selectExpr("*", f"explode_outer(array_compact(array({targets_sql}))) AS route")
        .selectExpr(
            "section",
            "slug",
            "coalesce(route, 'dropped') AS target",
            "label",
            "entries",
            "unranked",
        )
    )
