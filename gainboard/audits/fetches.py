"""Audits of player data freshness and fetch failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.players import resolve_player_ids
from gainboard.schema import PLAYER_DOCS, PLAYER_STATS, PLAYERS
from gainboard.sources.documents import deduplicate_documents, validate_fetches
from gainboard.sources.scratch import materialize_if_large
from gainboard.sources.tables import scan_table


def stale_players(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Return rostered players with no new data within `days` days of the latest poll across all players.

    `never_read`: no readings exist. `not_polled`: polling stopped, e.g. after a rename.
    `not_refreshed`: still polled, but the service has no recent snapshot.
    """
    player_stats = scan_table(spark, data_dir, PLAYER_STATS)
    cutoff = player_stats.select(
        F.max("created_date") - F.make_dt_interval(F.lit(days))
    ).scalar()
    last_seen = player_stats.groupBy(F.col("player_id").alias("id")).agg(
        F.max("created_date").alias("last_polled"),
        F.max("snapshot_date").alias("last_snapshot"),
    )
    status_expr = """
        CASE WHEN last_polled IS NULL THEN 'never_read'
             WHEN last_polled < cutoff THEN 'not_polled'
             WHEN last_snapshot IS NULL OR last_snapshot < cutoff THEN 'not_refreshed'
        END AS status"""
    return (
        scan_table(spark, data_dir, PLAYERS)
        .join(last_seen, "id", "left")
        .withColumn("cutoff", cutoff)
        .selectExpr("rsn", "team", status_expr, "last_polled", "last_snapshot")
        .where("status IS NOT NULL")
    )


def fetch_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player names whose latest fetch failed, with consecutive failure counts, for targeted retries."""
    documents = scan_table(spark, data_dir, PLAYER_DOCS).where("rsn IS NOT NULL")
    # Deduplicate after parsing so that only validation results are shuffled, not payloads.
    fetches = materialize_if_large(deduplicate_documents(validate_fetches(documents)))
    consecutive_failures = (
        OrderedGroups.of(fetches, ["rsn"], ["doc_seq"])
        .totals(last_good_seq=(F.max, F.expr("if(reason IS NULL, doc_seq, NULL)")))
        .rows.where("last_good_seq IS NULL OR doc_seq > last_good_seq")
        .groupBy("rsn", "last_good_seq")
        .agg(
            F.expr("count(*) AS failures"),
            F.expr("min(doc_seq) AS first_failed_seq"),
            F.expr("max_by(error, doc_seq) AS last_error"),
        )
    )
    return resolve_player_ids(
        consecutive_failures, scan_table(spark, data_dir, PLAYERS)
    ).select(
        "rsn",
        "player_id",
        "failures",
        "first_failed_seq",
        "last_error",
        "last_good_seq",
    )
