"""Recovery and idempotency tests for metric renames, player retirement and compaction, using synthetic data."""

from __future__ import annotations

from pathlib import Path

import pytest

from gainboard.cli import main
from gainboard.plans.ingest import append_documents
from gainboard.plans.roster import append_players
from gainboard.plans.upkeep import compact_small_files, rename_metrics, retire_players
from gainboard.schema import BOSSING, COMPETITION_DOCS, PLAYER_DOCS, PLAYERS, RATES
from gainboard.sources.batches import BatchTable
from gainboard.sources.store import TableStore
from gainboard.sources.tables import scan_table
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import (
    make_competition_payload,
    make_dataframe,
    march_datetime,
    make_player,
    make_player_payload,
)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store")).create()


def kills(spark, *readings: tuple[int, int, float]):
    """Build a single-partition DataFrame of boss kills from (id, player_id, day) tuples."""
    rows = [
        dict(
            id=n, player_id=p, boss_name="Ogre", kills=n, created_date=march_datetime(d)
        )
        for n, p, d in readings
    ]
    return make_dataframe(spark, BOSSING, rows).coalesce(1)


def ids(store: TableStore, table=BOSSING) -> list[int]:
    return sorted(row.id for row in store.read(table).collect())


def list_store_paths(store: TableStore) -> list[Path]:
    return sorted(Path(store.location).rglob("*"))


def stop(*_):
    raise ConnectionError


def test_rename_metrics_recovers_from_failure_and_is_idempotent(
    spark, store, monkeypatch
):
    store.append(BOSSING, 1, kills(spark, (1, 1, 2), (2, 1, 3)))
    Path(store.location, "rates.csv").write_text(
        "family,metric,rate\nboss,Ogre,4\nskill,Ogre,9\n"
    )
    argv = [
        "rename-metrics",
        "--store",
        store.location,
        "--renames",
        '{"boss": {"Ogre": "Troll"}}',
    ]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TableStore, "keep_rates", stop)
        main(argv)
    main(argv)
    paths_before_rerun = list_store_paths(store)
    main(argv)
    assert list_store_paths(store) == paths_before_rerun

    store.append(BOSSING, 1, kills(spark, (1, 1, 2), (2, 1, 3)))
    assert_same_rows(
        collect_rows(store.read(BOSSING).select("id", "boss_name")),
        [(1, "Troll"), (2, "Troll")],
    )
    rates_df = scan_table(spark, store.location, RATES)
    assert_same_rows(
        collect_rows(rates_df), [("boss", "Troll", 4.0), ("skill", "Ogre", 9.0)]
    )


def test_rename_metrics_rejects_chained_renames_and_unknown_families(store):
    with pytest.raises(ValueError, match="both an old and a new name"):
        rename_metrics(store, {"boss": {"Ogre": "Troll", "Troll": "Imp"}})
    with pytest.raises(ValueError, match="no family"):
        rename_metrics(store, {"bosses": {}})


def test_retired_rows_are_archived_once_and_ids_are_not_reused(
    spark, store, monkeypatch
):
    store.append(
        PLAYERS,
        0,
        make_dataframe(spark, PLAYERS, [make_player("Ada"), make_player("Bo")]),
    )
    store.append(BOSSING, 0, kills(spark, (1, 1, 2), (2, 2, 2), (3, 99, 2)))

    def make_competition_df(doc_seq: int, rsn: str):
        document = dict(
            doc_seq=doc_seq,
            competition_id=1,
            payload=make_competition_payload((rsn, None, None)),
        )
        return make_dataframe(spark, COMPETITION_DOCS, [document])

    competition_df = make_competition_df(1, "Bo").union(make_competition_df(2, "Ada"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TableStore, "replace", stop)
        retire_players(store, competition_df)
    retire_players(store, competition_df)
    paths_before_rerun = list_store_paths(store)
    retire_players(store, competition_df)
    assert list_store_paths(store) == paths_before_rerun
    assert (ids(store.archive), ids(store.archive, PLAYERS)) == ([2, 3], [2])

    append_players(store, make_competition_df(3, "Bo"), march_datetime(9))
    player_doc = dict(
        doc_seq=1,
        rsn="Bo",
        payload=make_player_payload(march_datetime(9), bosses={"ogre": 7}),
    )
    append_documents(
        store, make_dataframe(spark, PLAYER_DOCS, [player_doc]), march_datetime(9)
    )
    assert (ids(store), ids(store, PLAYERS)) == ([1, 4], [1, 3])


def test_compaction_does_not_lose_or_duplicate_rows_across_failures_and_retries(
    spark, store, monkeypatch
):
    for batch_id in (1, 2, 3):
        store.append(
            BOSSING,
            batch_id,
            kills(spark, *((10 * batch_id + day, 1, day) for day in (1, 2, 3))),
        )
    original_ids = ids(store)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(BatchTable, "_commit", stop)
        compact_small_files(store, march_datetime(2).date())
    assert ids(store) == original_ids

    file_counts_df = compact_small_files(store, march_datetime(2).date()).orderBy(
        "ingest_day"
    )
    assert collect_rows(file_counts_df.select("files_before", "files_after")) == [
        (3, 1),
        (3, 3),
        (3, 3),
    ]
    assert ids(store) == original_ids

    store.append(BOSSING, 1, kills(spark, (11, 1, 1), (14, 1, 2)))
    assert ids(store) == [11, 14, *original_ids[3:]]
    compact_small_files(store, march_datetime(3).date())
    paths_before_rerun = list_store_paths(store)
    compact_small_files(store, march_datetime(3).date())
    assert (
        list_store_paths(store) == paths_before_rerun
        and len(store.read(BOSSING).inputFiles()) == 4
    )

    store.append(BOSSING, 2, kills(spark, (21, 1, 1)))
    assert ids(store) == [11, 14, 21, 31, 32, 33]
