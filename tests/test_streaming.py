"""Tests that incrementally maintained results match a full batch computation."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gainboard.analytics.teams import team_standings
from gainboard.defaults import RUN_TIME
from gainboard.operators.players import join_players, filter_players_with_team
from gainboard.operators.series import series_progress, with_deltas
from gainboard.plans.ingest import append_documents, read_ingested_rows
from gainboard.plans.plain_sql import INGESTED_WITH_SOURCE_SQL, SYNCED_ROSTER_SQL
from gainboard.plans.storage import create_scratch_store
from gainboard.schema import (
    BOSSING,
    CLUE,
    CLUES,
    COMPETITION_DOCS,
    PLAYER_DOCS,
    PLAYER_STATS,
    PLAYERS,
    RATES,
    SKILL,
    SKILLING,
)
from gainboard.sources import files
from gainboard.sources.batches import BatchTable, KeyedTable
from gainboard.sources.documents import validate_fetches, land_documents
from gainboard.sources.store import TableStore
from gainboard.sources.tables import scan_table
from gainboard.streaming.documents import FetchHealth, stream_ingest, stream_sync_roster
from gainboard.streaming.progress import ProgressTracker
from gainboard.streaming.runner import start_incremental_merge
from gainboard.streaming.snapshots import (
    DistinctSnapshots,
    SnapshotAlerts,
    polls_and_totals,
)
from gainboard.streaming.teams import TeamBossHours, TeamDailyClues
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.datasets import (
    generate_edge_case_tables,
    make_dataframe,
    march_datetime,
    make_player,
)


@pytest.fixture
def table(spark, awkward_dir):
    return lambda table_def: scan_table(spark, awkward_dir, table_def)


def merge_shuffled(sink, df, key: str = "id"):
    """Merge hash-partitioned batches so most rows arrive late, replay the last, and collect the result."""
    for batch_id in (0, 1, 2, 2):
        sink.merge(batch_id, df.where(F.pmod(F.hash(key), 3) == batch_id))
    return collect_rows(sink.read())


def make_skill_tracker(spark, state_dir) -> ProgressTracker:
    return ProgressTracker(
        spark, str(state_dir), SKILLING, SKILL.series, SKILL.measures
    )


def assert_tracker_matches_batch(tracker: ProgressTracker, skilling_df) -> None:
    expected_df = series_progress(skilling_df, SKILL.series, SKILL.measures).drop(
        "first_date"
    )
    assert_same_rows(
        collect_rows(tracker.read().drop("last_id")), collect_rows(expected_df)
    )


def test_progress_matches_batch_with_out_of_order_data(
    either_session, awkward_dir, tmp_path
):
    skilling_df = scan_table(either_session, awkward_dir, SKILLING)
    tracker = make_skill_tracker(either_session, tmp_path)
    merge_shuffled(tracker, skilling_df)
    assert_tracker_matches_batch(tracker, skilling_df)


def test_progress_matches_batch_after_corrections_and_compaction(
    spark, table, tmp_path
):
    tracker = make_skill_tracker(spark, tmp_path)
    for batch_id in range(10):
        is_redelivered = F.pmod(F.hash("id", F.lit(batch_id)), 20) == 0
        tracker.merge(
            batch_id,
            table(SKILLING).where(
                (F.pmod(F.hash("id"), 10) == batch_id) | is_redelivered
            ),
        )
    assert (tmp_path / "progress" / "generation=1").exists()
    assert_tracker_matches_batch(tracker, table(SKILLING))


def test_late_reading_updates_only_next_reading_and_duplicates_are_ignored(
    spark, tmp_path
):
    def make_reading(day: int, exp: int | None) -> dict:
        return dict(
            id=day,
            player_id=1,
            skill_name="Mining",
            exp=exp,
            created_date=march_datetime(day),
        )

    tracker = make_skill_tracker(spark, tmp_path)
    tracker.merge(
        0,
        make_dataframe(
            spark,
            SKILLING,
            [make_reading(1, 10), make_reading(3, 30), make_reading(4, 35)],
        ),
    )
    tracker.merge(
        1,
        make_dataframe(
            spark,
            SKILLING,
            [make_reading(2, None), make_reading(2, None), make_reading(4, 35)],
        ),
    )
    changes_df = tracker.changes(1).select("id", "is_new", "old_delta_exp", "delta_exp")
    assert_same_rows(collect_rows(changes_df), [(2, True, 0, 0), (3, False, 20, 0)])
    assert collect_rows(tracker.read().select("exp", "cumulative_exp", "readings")) == [
        (35, 5, 4)
    ]


def test_stream_recovers_from_mid_batch_failure_without_data_loss(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = create_scratch_store(spark, awkward_dir)
    start_incremental_merge(
        store.watch(SKILLING), make_skill_tracker(spark, tmp_path)
    ).awaitTermination()
    late_df = (
        store.read(SKILLING)
        .where("id % 5 = 0")
        .withColumns({"id": -F.col("id"), "exp": F.lit(7)})
    )
    store.append(SKILLING, 1, late_df)

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", raise_connection_error)
        start_incremental_merge(
            store.watch(SKILLING), make_skill_tracker(spark, tmp_path)
        ).awaitTermination()
    start_incremental_merge(
        store.watch(SKILLING), make_skill_tracker(spark, tmp_path)
    ).awaitTermination()
    assert_tracker_matches_batch(
        make_skill_tracker(spark, tmp_path), store.read(SKILLING)
    )


def test_team_boss_hours_match_batch_standings(spark, table, awkward_dir, tmp_path):
    boss_hours = TeamBossHours(
        spark, str(tmp_path), lambda: table(PLAYERS), lambda: table(RATES)
    )
    rows = merge_shuffled(boss_hours, table(BOSSING))
    standings = dict(
        collect_rows(team_standings(spark, awkward_dir).select("team", "ehb"))
    )
    assert {team: ehb for team, _, _, ehb in rows if ehb} == pytest.approx(
        {team: ehb for team, ehb in standings.items() if ehb}
    )
    assert sum(void_count for _, _, void_count, _ in rows) > 0


def test_late_readings_update_earlier_daily_aggregates(spark, table, tmp_path):
    deltas_df = with_deltas(
        table(CLUES).where("clue_type != 'Clue All'"), CLUE.series, [CLUE.counter]
    )
    expected_df = (
        join_players(deltas_df, filter_players_with_team(table(PLAYERS)))
        .groupBy("team", F.expr("date(created_date)"))
        .agg(
            F.count("*"),
            F.sum("delta_clue_completions"),
            F.expr(
                "count(DISTINCT player_id) FILTER (WHERE delta_clue_completions > 0)"
            ),
        )
    )
    daily_clues = TeamDailyClues(spark, str(tmp_path), lambda: table(PLAYERS))
    assert_same_rows(
        merge_shuffled(daily_clues, table(CLUES)), collect_rows(expected_df)
    )


def test_alerts_flag_polls_without_matching_totals(
    either_session, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()

    def matches_poll(total: dict, poll: dict) -> bool:
        snapshot_dates = {total["snapshot_date"], poll["snapshot_date"]} - {None}
        in_window = (
            timedelta(0)
            <= total["created_date"] - poll["created_date"]
            <= timedelta(seconds=60)
        )
        return (
            total["player_id"] == poll["player_id"]
            and in_window
            and len(snapshot_dates) <= 1
        )

    expected_ids = [
        poll_id
        for poll_id, poll in enumerate(tables["skilling"], start=1)
        if poll["skill_name"] == "Overall"
        and not any(matches_poll(t, poll) for t in tables["player_stats"])
    ]
    events_df = polls_and_totals(
        *(scan_table(either_session, awkward_dir, t) for t in (SKILLING, PLAYER_STATS))
    )
    alerts = merge_shuffled(SnapshotAlerts(either_session, str(tmp_path)), events_df)
    assert expected_ids and sorted(alert[0] for alert in alerts) == expected_ids


def test_snapshots_are_deduplicated_across_batches(spark, table, tmp_path):
    snapshots = DistinctSnapshots(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2):
        snapshots.merge(
            batch_id, table(PLAYER_STATS).where(f"least(id div 100, 2) = {batch_id}")
        )
    is_first_sql = "snapshot_date IS NULL OR id = min(id) OVER (PARTITION BY player_id, snapshot_date)"
    expected_df = (
        table(PLAYER_STATS)
        .withColumn("first", F.expr(is_first_sql))
        .where("first")
        .drop("first")
    )
    assert_same_rows(collect_rows(snapshots.read()), collect_rows(expected_df))


def test_fetch_health_counts_each_document_once(spark, table, tmp_path):
    health = FetchHealth(spark, str(tmp_path))
    health.merge(0, table(PLAYER_DOCS).where("doc_seq < 40"))
    health.merge(1, table(PLAYER_DOCS).where("doc_seq > 20"))

    fetches_df = validate_fetches(
        table(PLAYER_DOCS).dropna(subset="fetched_at")
    ).distinct()
    counts_by_hour: dict = {}
    for fetched_at, reason in collect_rows(fetches_df.select("fetched_at", "reason")):
        counts_by_hour.setdefault(
            fetched_at.replace(minute=0, second=0, microsecond=0), Counter()
        )[reason] += 1
    expected_rows = [
        (
            hour,
            c.total(),
            c["fetch_error"],
            c.total() - c[None] - c["fetch_error"],
            1 - c[None] / c.total(),
        )
        for hour, c in counts_by_hour.items()
    ]
    assert_same_rows(collect_rows(health.read()), expected_rows)


def test_streaming_ingest_and_roster_sync_match_batch_results(
    spark, table, awkward_dir, tmp_path
):
    store = create_scratch_store(spark, awkward_dir)
    for start_stream, docs_table in (
        (stream_ingest, PLAYER_DOCS),
        (stream_sync_roster, COMPETITION_DOCS),
    ):
        landing_dir = str(tmp_path / docs_table.name)
        for overlapping_filter in ("doc_seq < 40", "doc_seq > 20"):
            land_documents(table(docs_table).where(overlapping_filter), landing_dir)
            start_stream(store, landing_dir, run_time=RUN_TIME).awaitTermination()
    assert_matches_sql(read_ingested_rows(store), awkward_dir, INGESTED_WITH_SOURCE_SQL)
    assert_matches_sql(store.read(PLAYERS), awkward_dir, SYNCED_ROSTER_SQL)


def make_mining_df(spark, *readings: tuple[int, int, float, int]):
    """Build a DataFrame of Mining readings from (id, player_id, day, exp) tuples."""
    rows = [
        dict(
            id=n,
            player_id=p,
            skill_name="Mining",
            exp=e,
            created_date=march_datetime(d),
        )
        for n, p, d, e in readings
    ]
    return make_dataframe(spark, SKILLING, rows)


def corrupt_files(paths) -> None:
    """Corrupt data files so that any attempt to read them fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_text("not to be read")


def test_stream_ignores_uncommitted_batches(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store")).create()
    tracker = make_skill_tracker(spark, tmp_path / "live")
    store.append(SKILLING, 1, make_mining_df(spark, (1, 1, 1, 10), (2, 1, 2, 20)))
    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "_commit", lambda *_: None)
        store.append(SKILLING, 2, make_mining_df(spark, (3, 1, 3, 999)))
    start_incremental_merge(store.watch(SKILLING), tracker).awaitTermination()
    assert collect_rows(tracker.read().select("readings", "cumulative_exp")) == [
        (2, 10)
    ]

    store.append(SKILLING, 2, make_mining_df(spark, (3, 1, 3, 25)))
    start_incremental_merge(store.watch(SKILLING), tracker).awaitTermination()
    assert collect_rows(tracker.read().select("readings", "cumulative_exp")) == [
        (3, 15)
    ]


def test_replayed_batch_does_not_duplicate_snapshots_or_alerts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store")).create()
    snapshots = DistinctSnapshots(spark, f"{tmp_path}/distinct")
    alerts = SnapshotAlerts(spark, f"{tmp_path}/alerts")
    poll = dict(player_id=1, skill_name="Overall", created_date=march_datetime(2))
    for _ in range(2):
        store.append(SKILLING, 1, make_dataframe(spark, SKILLING, [poll]))
        store.append(
            PLAYER_STATS,
            1,
            make_dataframe(spark, PLAYER_STATS, [{**poll, "player_id": 2}]),
        )
        start_incremental_merge(store.watch(PLAYER_STATS), snapshots).awaitTermination()
        start_incremental_merge(
            store.watch(SKILLING, PLAYER_STATS, combine=polls_and_totals), alerts
        ).awaitTermination()
    assert (
        collect_rows(snapshots.read().select("id"))
        == collect_rows(alerts.read().select("id"))
        == [(1,)]
    )


def test_ledger_is_scanned_only_for_buckets_with_late_readings(spark, tmp_path):
    tracker = make_skill_tracker(spark, tmp_path)
    for batch_id in range(2):
        tracker.merge(
            batch_id,
            make_mining_df(
                spark,
                *(
                    (100 * batch_id + p, p, 1 + 2 * batch_id, 10 * batch_id)
                    for p in range(20)
                ),
            ),
        )
    player_bucket = f"bucket={tracker.changes(1).where('player_id = 1').first().bucket}"
    corrupt_files(tmp_path.glob("ledger/*/batch=0/**/part-*"))
    corrupt_files(
        path
        for path in tmp_path.glob("ledger/*/batch=1/**/part-*")
        if path.parent.name != player_bucket
    )
    tracker.merge(2, make_mining_df(spark, (200, 1, 2, 4)))
    corrupt_files(tmp_path.glob("ledger/**/part-*"))
    tracker.merge(3, make_mining_df(spark, (300, 1, 3, 15), (301, 2, 4, 12)))
    progress_df = (
        tracker.read()
        .where("player_id IN (1, 2)")
        .select("player_id", "readings", "cumulative_exp")
    )
    assert_same_rows(collect_rows(progress_df), [(1, 4, 15), (2, 3, 12)])


def test_ingest_lists_each_table_once_and_does_not_read_earlier_batches(
    spark, table, awkward_dir, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path)).create(awkward_dir)
    append_documents(store, table(PLAYER_DOCS).where("doc_seq < 40"), RUN_TIME)
    corrupt_files(tmp_path.glob("player_intake/**/part-*"))
    call_counts = Counter()
    real_listing = files.listing
    monkeypatch.setattr(
        files,
        "listing",
        lambda _, folder: call_counts.update([folder]) or real_listing(spark, folder),
    )
    append_documents(store, table(PLAYER_DOCS).where("doc_seq >= 40"), RUN_TIME)
    assert set(call_counts.values()) == {1}
    assert_matches_sql(read_ingested_rows(store), awkward_dir, INGESTED_WITH_SOURCE_SQL)


def test_rate_change_rescores_players_absent_from_batch(spark, tmp_path):
    rate_row = dict(family="boss", metric="Ogre", rate=0.0)
    players_df = make_dataframe(
        spark, PLAYERS, [make_player("Ada", "Red"), make_player("Bo", "Blue")]
    )
    boss_hours = TeamBossHours(
        spark,
        str(tmp_path),
        lambda: players_df,
        lambda: make_dataframe(spark, RATES, [rate_row]),
    )
    kill_rows = [
        dict(
            player_id=1 + n // 3,
            boss_name="Ogre",
            kills=4 * n,
            created_date=march_datetime(n),
        )
        for n in (1, 2, 3)
    ]
    boss_hours.merge(
        0, make_dataframe(spark, BOSSING, kill_rows).where("player_id = 1")
    )
    assert collect_rows(boss_hours.read()) == [("Red", 0, 1, 0.0)]
    rate_row["rate"] = 2.0
    boss_hours.merge(
        1, make_dataframe(spark, BOSSING, kill_rows).where("player_id = 2")
    )
    assert_same_rows(
        collect_rows(boss_hours.read()), [("Red", 1, 0, 2.0), ("Blue", 1, 0, 0.0)]
    )
