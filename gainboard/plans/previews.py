"""Previews of individual pipeline steps, for dry runs and for debugging reported values.

Each function applies one step to an entire data directory without modifying it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.defaults import RUN_TIME
from gainboard.functions.labels import enum_name, metric_label
from gainboard.functions.times import format_timestamp, parse_timestamp, seconds_between
from gainboard.functions.values import zero_if_missing
from gainboard.operators.players import (
    join_players,
    find_new_players,
    resolve_player_ids,
)
from gainboard.operators.ranking import number_rows
from gainboard.operators.reshape import (
    flatten_pivot,
    list_metrics,
    compute_metric_order,
    pivot_metrics,
)
from gainboard.operators.scoring import join_rates, filter_scored_metrics
from gainboard.operators.selection import include_metrics
from gainboard.operators.series import (
    UNIONED_SERIES_KEYS,
    latest_per_series,
    union_families,
    with_cumulative,
    with_deltas,
)
from gainboard.plans import ingest, roster
from gainboard.plans.efficiency import compute_family_scores, compute_scored_gains
from gainboard.plans.intake import with_ingest_time
from gainboard.plans.reports import TOTALS_MEASURES, get_progress_columns, report_order
from gainboard.plans.storage import create_scratch_store
from gainboard.schema import (
    BOSS,
    BOSSING,
    CLUE,
    CLUES,
    COMPETITION_DOCS,
    FOCUS_SKILLS,
    PLAYER_DOCS,
    PLAYER_STATS,
    PLAYERS,
    RATES,
    SKILL,
    SKILLING,
    TABLES_BY_NAME,
)
from gainboard.sources.documents import (
    COMPETITION,
    PLAYER,
    deduplicate_documents,
    parse_documents,
    split_failed,
    get_valid_documents,
)
from gainboard.sources.outputs import publish
from gainboard.sources.tables import scan_history, scan_table

# Tables


def get_table_rows(
    spark: SparkSession, data_dir: str, table: str = "players"
) -> DataFrame:
    """Return all rows and columns of a table."""
    return scan_table(spark, data_dir, TABLES_BY_NAME[table])


def select_table_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = "player_stats",
    columns: Sequence[str] = ("player_id", "ehb", "ehp", "ehc", "created_date"),
) -> DataFrame:
    """Select columns from a table in the given order. Other columns are pruned from the scan."""
    return get_table_rows(spark, data_dir, table).select(*columns)


def export_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fmt: str = "csv",
    table: str = "players",
) -> DataFrame:
    """Export a table with the report writer, then read back and return the output."""
    return publish(get_table_rows(spark, data_dir, table), output, fmt)


def get_roster_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored player count and the maximum id, after which new ids are assigned."""
    return roster.compute_roster_stats(scan_table(spark, data_dir, PLAYERS))


def list_roster_in_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's `position` by team and name. The first players determine report block order."""
    players = scan_table(spark, data_dir, PLAYERS).select("id", "rsn", "team")
    return number_rows(players, report_order("id"), "position")


# Syncing the roster


def _load_competition_documents(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    valid_docs = get_valid_documents(
        scan_table(spark, data_dir, COMPETITION_DOCS), COMPETITION
    )
    return with_ingest_time(valid_docs, run_time)


def list_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every participation in the valid competition documents."""
    return roster.flatten_roster(_load_competition_documents(spark, data_dir))


def build_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each build slug in the entrant lists with its entrant count and stored name."""
    slug_expr = "explode(body.participations.participation.player.build) AS slug"
    builds = (
        _load_competition_documents(spark, data_dir)
        .selectExpr(slug_expr)
        .dropna()
        .groupBy("slug")
    )
    return builds.agg(F.count("*").alias("entrants")).withColumn(
        "build", enum_name("slug")
    )


def get_first_listings(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the first participation per player name, which sets a new player's team and build."""
    return roster.get_first_entries(
        _load_competition_documents(spark, data_dir, run_time)
    )


def find_unseen_entrants(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the first participation for each player name that isn't on the roster."""
    return find_new_players(
        get_first_listings(spark, data_dir, run_time),
        scan_table(spark, data_dir, PLAYERS),
    )


def preview_new_players(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the roster rows that a sync would insert, including their ids."""
    players = scan_table(spark, data_dir, PLAYERS)
    return roster.build_new_player_rows(
        get_first_listings(spark, data_dir, run_time), players
    )


def preview_appended_players(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run a roster sync against a scratch store and read back the appended rows."""
    store = create_scratch_store(spark, data_dir)
    roster.append_players(
        store, scan_table(spark, data_dir, COMPETITION_DOCS), run_time
    )
    return store.table(PLAYERS).read().drop("batch")


# Ingesting snapshots


def _load_valid_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_documents(scan_table(spark, data_dir, PLAYER_DOCS), PLAYER)


def _load_accepted_polls(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    raw_docs = scan_table(spark, data_dir, PLAYER_DOCS)
    players = scan_table(spark, data_dir, PLAYERS)
    resolved_docs = resolve_player_ids(
        deduplicate_documents(raw_docs), players, spread_by=["doc_seq"]
    )
    valid_docs, _ = split_failed(
        parse_documents(resolved_docs.where("player_id IS NOT NULL"), PLAYER)
    )
    return with_ingest_time(valid_docs, run_time)


def list_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player documents that are invalid regardless of the roster, with the failure reason."""
    deduplicated_docs = deduplicate_documents(scan_table(spark, data_dir, PLAYER_DOCS))
    return split_failed(parse_documents(deduplicated_docs, PLAYER))[1]


def resolve_document_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's requested name to a player id, or null if it isn't on the roster."""
    requests = (
        scan_table(spark, data_dir, PLAYER_DOCS).select("rsn", "doc_seq").distinct()
    )
    return resolve_player_ids(
        requests, scan_table(spark, data_dir, PLAYERS), spread_by=["doc_seq"]
    )


def get_ingest_times(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each document's `created_date`, which orders its readings within their series."""
    fetches = (
        scan_table(spark, data_dir, PLAYER_DOCS)
        .select("doc_seq", "fetched_at")
        .distinct()
    )
    return with_ingest_time(fetches, run_time)


def compute_snapshot_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's age at fetch time. Unlike ingest, this fails on a malformed timestamp."""
    snapshot_date = parse_timestamp("body.latest_snapshot.created_at").alias(
        "snapshot_date"
    )
    polls = _load_valid_polls(spark, data_dir).select(
        "doc_seq", "rsn", "fetched_at", snapshot_date
    )
    return polls.withColumn(
        "seconds", seconds_between("snapshot_date", "fetched_at").cast("double")
    )


def list_metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct boss and activity slugs sent by the service, with their labels."""
    entries = ingest.extract_metric_entries(_load_valid_polls(spark, data_dir)).where(
        "section != 'skills'"
    )
    return entries.select("slug").distinct().withColumn("label", metric_label("slug"))


def get_pending_skills(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the skill readings in the landed documents."""
    return ingest.flatten_readings(
        _load_accepted_polls(spark, data_dir, run_time), ingest.SKILL_ROUTE
    )


def get_pending_bosses(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the boss readings in the landed documents, excluding guardian activities."""
    return ingest.flatten_readings(
        _load_accepted_polls(spark, data_dir, run_time), ingest.BOSS_ROUTE
    )


def get_pending_guardians(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the activities in the landed documents that are stored as bosses."""
    return ingest.flatten_readings(
        _load_accepted_polls(spark, data_dir, run_time), ingest.GUARDIAN_ROUTE
    )


def get_pending_bossing(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the boss and guardian readings that the landed documents would add to the boss history."""
    polls = _load_accepted_polls(spark, data_dir, run_time)
    return ingest.flatten_readings(polls, ingest.BOSS_ROUTE, ingest.GUARDIAN_ROUTE)


def get_pending_clues(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the activities in the landed documents that are stored as clue types."""
    return ingest.flatten_readings(
        _load_accepted_polls(spark, data_dir, run_time), ingest.CLUE_ROUTE
    )


def get_pending_totals(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the lifetime hours in the landed documents."""
    return ingest.extract_totals(_load_accepted_polls(spark, data_dir, run_time))


# Reports


def get_readings_with_players(
    spark: SparkSession, data_dir: str, table: str = "skilling"
) -> DataFrame:
    """Join player name and team onto a history table, dropping rows for unknown players."""
    players = scan_table(spark, data_dir, PLAYERS)
    return join_players(
        get_table_rows(spark, data_dir, table), players, spread_by=["id"]
    )


def get_focus_readings(
    spark: SparkSession, data_dir: str, skills: Iterable[str] = FOCUS_SKILLS
) -> DataFrame:
    """Return the source readings for the focus report."""
    return include_metrics(scan_table(spark, data_dir, SKILLING), SKILL.metric, skills)


def compute_boss_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in kills and hours for every boss reading."""
    deltas = with_deltas(
        scan_table(spark, data_dir, BOSSING), BOSS.series, BOSS.measures
    )
    return deltas.select("id", *BOSS.series, "created_date", "delta_kills", "delta_ehb")


def compute_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals report values as of each poll."""
    totals = with_cumulative(
        scan_table(spark, data_dir, PLAYER_STATS), ["player_id"], TOTALS_MEASURES
    )
    return totals.select(
        "id", "player_id", "created_date", *get_progress_columns(TOTALS_MEASURES)
    )


def compute_lifetime_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each poll's boss, skill and clue hours, treating missing values as 0."""
    ehb, ehp, ehc = map(zero_if_missing, TOTALS_MEASURES)
    polls = scan_table(spark, data_dir, PLAYER_STATS)
    return polls.select(
        "id", "player_id", "created_date", (ehb + ehp + ehc).alias("hours")
    )


def get_latest_clues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row of each clue series, which is the source of its clue report cell."""
    clues = scan_table(spark, data_dir, CLUES).where("clue_type IS NOT NULL")
    return latest_per_series(clues, CLUE.series)


def get_last_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest poll timestamp, formatted as in the reports."""
    polls = scan_table(spark, data_dir, PLAYER_STATS).groupBy("player_id")
    return polls.agg(format_timestamp(F.max("created_date")).alias("last_update"))


def get_block_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `position` of each metric's column block in its family's report."""
    series = (
        union_families(scan_history(spark, data_dir))
        .select(*UNIONED_SERIES_KEYS)
        .distinct()
    )
    series_with_players = join_players(series, scan_table(spark, data_dir, PLAYERS))
    return compute_metric_order(series_with_players, "metric", within=["family"])


def pivot_latest_skills(
    spark: SparkSession, data_dir: str, skills: Sequence[str] = ()
) -> DataFrame:
    """Pivot each player's latest experience and rank into the report layout. Empty `skills` selects all."""
    latest = latest_per_series(scan_table(spark, data_dir, SKILLING), SKILL.series)
    latest_with_players = join_players(latest, scan_table(spark, data_dir, PLAYERS))
    skills = skills or list_metrics(latest_with_players, SKILL.metric)
    index = ["player_id", "rsn", "team"]
    values = ["exp", "rank"]
    return flatten_pivot(
        pivot_metrics(latest_with_players, index, SKILL.metric, values, skills),
        index,
        values,
        skills,
    )


# Scores


def get_scored_boss_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for bosses that count toward efficiency hours."""
    return filter_scored_metrics(scan_table(spark, data_dir, BOSSING), BOSS)


def get_gains_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scored gain to its rate. A null or zero rate makes the resulting score null."""
    gains = compute_scored_gains(scan_history(spark, data_dir))
    return join_rates(gains, scan_table(spark, data_dir, RATES))


def compute_hours_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all scores in long format, including those of players who aren't on the roster."""
    gains = compute_scored_gains(scan_history(spark, data_dir))
    return compute_family_scores(gains, scan_table(spark, data_dir, RATES))
