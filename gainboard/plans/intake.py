"""Validate landed documents and record each one exactly once as accepted or quarantined.

Validation results are written first, as a single batch. The roster and history tables are then derived
only from that stored batch, so if a run fails partway through, the next run completes it with the same
rows and ids.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.defaults import RUN_TIME
from gainboard.functions.times import timestamp_literal, truncate_to_second
from gainboard.operators.players import resolve_player_ids
from gainboard.plans.storage import create_scratch_store
from gainboard.schema import PLAYERS, Table
from gainboard.session import run_concurrently
from gainboard.sources.batches import BatchTable
from gainboard.sources.documents import (
    DOCUMENT_KINDS,
    PLAYER,
    DocumentKind,
    deduplicate_documents,
    parse_documents,
)
from gainboard.sources.scratch import materialize
from gainboard.sources.store import TableStore
from gainboard.sources.tables import scan_table


def with_ingest_time(documents: DataFrame, run_time: datetime) -> DataFrame:
    """Add `created_date` from `fetched_at`, falling back to `run_time`, truncated to the second."""
    ingest_time = F.coalesce("fetched_at", timestamp_literal(run_time))
    return documents.withColumn("created_date", truncate_to_second(ingest_time))


def record_new_documents(
    store: TableStore, kind: DocumentKind, documents: DataFrame, run_time: datetime
) -> None:
    """Validate and record documents not already in the store. Nothing is written if there are none."""
    intake = store.intake(kind)
    new_df = deduplicate_documents(documents)
    if intake.batches():
        new_df = materialize(
            new_df.join(
                _find_duplicate_candidates(intake, documents), "doc_seq", "left_anti"
            )
        )
        if new_df.isEmpty():
            return
    _validate_and_record(store, kind, with_ingest_time(new_df, run_time))


def _find_duplicate_candidates(intake: BatchTable, documents: DataFrame) -> DataFrame:
    """Return the recorded `doc_seq` values at or above the lowest non-negative one in `documents`.

    Batches that end below that value are pruned. Corrupt lines have unordered negative values, so
    those are only looked up if `documents` contains any.
    """
    stats_df = documents.selectExpr(
        "min(doc_seq) FILTER (WHERE doc_seq >= 0)", "any(doc_seq < 0)"
    )
    min_seq, has_corrupt_lines = stats_df.first()
    existing_df = intake.read(reaching=min_seq).where(
        F.col("doc_seq") >= F.lit(min_seq)
    )
    if has_corrupt_lines:
        existing_df = existing_df.union(intake.read().where("doc_seq < 0"))
    return existing_df.select("doc_seq")


def release_rostered_documents(store: TableStore) -> None:
    """Accept quarantined player documents whose player has since been added to the roster."""
    quarantined_df = read_quarantined(store, PLAYER).where("reason = 'unknown_player'")
    quarantined_df = quarantined_df.select(
        *PLAYER.envelope.columns, "deliveries", "created_date"
    )
    resolved_df = resolve_player_ids(
        quarantined_df, store.read(PLAYERS), spread_by=["doc_seq"]
    )
    matched_df = resolved_df.where("player_id IS NOT NULL").drop("player_id")
    if not matched_df.isEmpty():
        _validate_and_record(store, PLAYER, matched_df)


def _validate_and_record(
    store: TableStore, kind: DocumentKind, documents: DataFrame
) -> None:
    if kind is PLAYER:
        resolved_df = resolve_player_ids(
            documents, store.read(PLAYERS), spread_by=["doc_seq"]
        )
        reason_sql = (
            "coalesce(reason, CASE WHEN player_id IS NULL THEN 'unknown_player' END)"
        )
        validated_df = parse_documents(resolved_df, kind).withColumn(
            "reason", F.expr(reason_sql)
        )
    else:
        validated_df = parse_documents(documents, kind).withColumn(
            "player_id", F.lit(None)
        )
    result_cols = {
        "status": F.expr("if(reason IS NULL, 'accepted', 'quarantined')"),
        "body": F.expr("if(reason IS NULL, body, NULL)"),
        "payload": F.expr("if(reason IS NULL, NULL, payload)"),
    }
    store.intake(kind).append(store.next_batch(), validated_df.withColumns(result_cols))


def read_accepted(store: TableStore, kind: DocumentKind, batch: int) -> DataFrame:
    """Read the accepted documents in a batch, with their parsed `body`."""
    return store.intake(kind).read_batch(batch).where("status = 'accepted'")


def read_quarantined(store: TableStore, kind: DocumentKind) -> DataFrame:
    """Read the documents that are still quarantined, with their `reason` and raw `payload`."""
    intake = store.intake(kind)
    quarantined_df = intake.read().where("status = 'quarantined'")
    if len(intake.batches()) > 1:
        accepted_df = intake.read().where("status = 'accepted'").select("doc_seq")
        quarantined_df = quarantined_df.join(accepted_df, "doc_seq", "left_anti")
    return quarantined_df.drop("status", "body", "player_id")


def find_pending_batches(
    store: TableStore, kind: DocumentKind, tables: Iterable[Table]
) -> dict[int, list[Table]]:
    """Map each pending intake batch, oldest first, to the `tables` it has not been written to yet."""
    batches_by_table = {table: set(store.table(table).batches()) for table in tables}
    pending_by_batch = {
        batch: [
            table for table in batches_by_table if batch not in batches_by_table[table]
        ]
        for batch in store.intake(kind).batches()
    }
    return {
        batch: pending_tables
        for batch, pending_tables in pending_by_batch.items()
        if pending_tables
    }


def quarantine_documents(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run intake for both document kinds and return the quarantined documents with their reasons."""
    store = create_scratch_store(spark, data_dir)

    def record_and_read_quarantined(kind: DocumentKind) -> DataFrame:
        record_new_documents(
            store, kind, scan_table(spark, data_dir, kind.envelope), run_time
        )
        return read_quarantined(store, kind).select(
            F.lit(kind.name).alias("source"),
            "doc_seq",
            "reason",
            "deliveries",
            "fetched_at",
            "error",
            "payload",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, record_and_read_quarantined, DOCUMENT_KINDS),
    )
