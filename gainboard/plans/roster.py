"""Sync the roster with competition entrant lists."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.defaults import RUN_TIME
from gainboard.functions.labels import Overrides, enum_name
from gainboard.operators.players import find_new_players
from gainboard.operators.ranking import assign_ids
from gainboard.operators.selection import first_per_key, last_per_key
from gainboard.plans.intake import (
    read_accepted,
    with_ingest_time,
    record_new_documents,
    find_pending_batches,
)
from gainboard.plans.storage import create_scratch_store
from gainboard.schema import COMPETITION_DOCS, PLAYERS
from gainboard.sources.documents import COMPETITION, read_landed, get_valid_documents
from gainboard.sources.scratch import materialize
from gainboard.sources.store import TableStore
from gainboard.sources.tables import scan_table

logger = logging.getLogger(__name__)


def flatten_roster(
    documents: DataFrame, *extra_columns: str, build_names: Overrides = None
) -> DataFrame:
    """Explode participations into rows of `doc_seq`, 1-based `position`, `extra_columns`, `rsn`, `team`, `build`."""
    entries = F.expr("posexplode(body.participations.participation) AS (index, entry)")
    return documents.select("doc_seq", *extra_columns, entries).select(
        "doc_seq",
        F.expr("index + 1L AS position"),
        *extra_columns,
        F.expr("entry.player.display_name AS rsn"),
        F.expr("entry.data.team_name AS team"),
        enum_name("entry.player.build", build_names).alias("build"),
    )


def extract_named_entrants(
    documents: DataFrame, *extra_columns: str, build_names: Overrides = None
) -> DataFrame:
    """Apply `flatten_roster` and drop participations with a null player name."""
    return flatten_roster(documents, *extra_columns, build_names=build_names).where(
        "rsn IS NOT NULL"
    )


def get_first_entries(documents: DataFrame, build_names: Overrides = None) -> DataFrame:
    """Return the first participation per player name. `documents` must include `created_date`."""
    entrants = extract_named_entrants(
        documents, "created_date", build_names=build_names
    )
    return first_per_key(entrants, ["rsn"], ["doc_seq", "position"])


def get_current_entrants(documents: DataFrame) -> DataFrame:
    """Return the entrants in each competition's latest valid document, with `team`, `starts_at` and `ends_at`.

    Names are deduplicated within a competition, keeping the first entry.
    """
    latest_docs = last_per_key(
        get_valid_documents(documents, COMPETITION), ["competition_id"], ["doc_seq"]
    )
    docs_with_dates = latest_docs.withColumns(
        {
            name: F.col(f"body.{name}").try_cast("timestamp_ntz")
            for name in ("starts_at", "ends_at")
        }
    )
    entrants = extract_named_entrants(
        docs_with_dates, "competition_id", "starts_at", "ends_at"
    ).drop("build")
    return first_per_key(entrants, ["competition_id", "rsn"], ["position"])


def filter_by_competition(
    documents: DataFrame, competition_id: int | None
) -> DataFrame:
    """Filter documents by `competition_id`, if given, without parsing their payloads."""
    if competition_id is None:
        return documents
    return documents.where(F.col("competition_id") == competition_id)


def read_competitions(
    spark: SparkSession, folder: str, competition_id: int | None = None
) -> DataFrame:
    """Read entrants from all valid documents in a landing folder, optionally filtered by competition."""
    documents = filter_by_competition(
        read_landed(spark, folder, COMPETITION), competition_id
    )
    return flatten_roster(
        get_valid_documents(documents, COMPETITION), "competition_id", "fetched_at"
    )


def compute_roster_stats(players: DataFrame) -> DataFrame:
    """Return the roster's row count and maximum id (0 if the roster is empty)."""
    return players.selectExpr("count(*) AS players", "coalesce(max(id), 0) AS last_id")


def build_new_player_rows(
    entrants: DataFrame, players: DataFrame, last_archived_id: int = 0
) -> DataFrame:
    """Build roster rows for new entrants, assigning ids in arrival order. `entrants` must be unique by name."""
    last_id = max(compute_roster_stats(players).first().last_id, last_archived_id)
    new_players = assign_ids(
        find_new_players(entrants, players), ["doc_seq", "position"], last_id
    )
    return new_players.withColumn("modified_date", F.col("created_date")).select(
        *PLAYERS.columns
    )


def append_players(
    store: TableStore,
    documents: DataFrame,
    run_time: datetime,
    build_names: Overrides = None,
) -> None:
    """Append new entrants from competition documents to the stored roster.

    Players keep the team and build from their first entry. Names are matched exactly, so a renamed
    player is treated as new. Existing rows are never updated, and the call is idempotent.
    """
    store = store.for_one_run()
    record_new_documents(store, COMPETITION, documents, run_time)
    for batch in find_pending_batches(store, COMPETITION, [PLAYERS]):
        entrants = get_first_entries(
            read_accepted(store, COMPETITION, batch), build_names
        )
        new_players = build_new_player_rows(
            entrants, store.read(PLAYERS), store.last_archived_id(PLAYERS)
        )
        store.append(PLAYERS, batch, new_players)


def upsert_players(
    store: TableStore,
    documents: DataFrame,
    run_time: datetime,
    build_names: Overrides = None,
) -> DataFrame:
    """Update existing players with their latest team and build, and insert new entrants.

    A null team or build never overwrites a stored value. Returns the full roster, with the `action`
    taken for each player: inserted, updated or unchanged.
    """
    existing_players = store.read(PLAYERS)
    valid_docs = with_ingest_time(get_valid_documents(documents, COMPETITION), run_time)
    entrants = extract_named_entrants(
        valid_docs, "created_date", build_names=build_names
    )
    latest_entries = materialize(
        last_per_key(entrants, ["rsn"], ["doc_seq", -F.col("position")])
    )

    incoming = latest_entries.selectExpr(
        "rsn", "struct(team, build, created_date) AS seen"
    )
    change_condition = """
        seen.team IS NOT NULL AND seen.team IS DISTINCT FROM team
        OR seen.build IS NOT NULL AND seen.build IS DISTINCT FROM build"""
    updated_players = existing_players.join(incoming, "rsn", "left").selectExpr(
        "id",
        "rsn",
        "coalesce(seen.team, team) AS team",
        "coalesce(seen.build, build) AS build",
        "created_date",
        f"if({change_condition}, seen.created_date, modified_date) AS modified_date",
    )
    new_players = build_new_player_rows(
        latest_entries, existing_players, store.last_archived_id(PLAYERS)
    )
    store.replace(PLAYERS, updated_players.unionByName(new_players))

    action_expr = """
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN old = struct(team, build) THEN 'unchanged'
             ELSE 'updated' END AS action"""
    previous_values = existing_players.selectExpr("id", "struct(team, build) AS old")
    return (
        store.read(PLAYERS)
        .join(previous_values, "id", "left")
        .selectExpr(*PLAYERS.columns, action_expr)
    )


def sync_roster(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the roster after appending new entrants from the landed competition documents."""
    store = create_scratch_store(spark, data_dir)
    append_players(store, scan_table(spark, data_dir, COMPETITION_DOCS), run_time)
    roster = store.read(PLAYERS)
    logger.info("the roster has %d players", roster.count())
    return roster


def compute_upserted_roster(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the roster after upserting each entrant's latest team and build."""
    documents = scan_table(spark, data_dir, COMPETITION_DOCS)
    return upsert_players(create_scratch_store(spark, data_dir), documents, run_time)
