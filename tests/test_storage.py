from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from gainboard.plans.storage import (
    describe_days,
    load_rows,
    migrate,
    create_scratch_store,
)
from gainboard.schema import BOSS, BOSSING, PLAYER_STATS, PLAYERS
from gainboard.sources.batches import KeyedTable
from gainboard.sources.outputs import write_report
from gainboard.sources.scratch import materialize, scratch_path
from gainboard.sources.store import TableStore
from gainboard.sources.tables import scan_table
from gainboard.sources.text_dump import export_text, import_text
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.datasets import make_dataframe, march_datetime, make_player, write_tables


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store")).create()


def kills(spark, *ids: int, day: float = 3, **overrides):
    defaults = dict(
        player_id=1, boss_name="Ogre", kills=5, created_date=march_datetime(day)
    )
    return make_dataframe(
        spark, BOSSING, [{**defaults, "id": row_id, **overrides} for row_id in ids]
    )


def read_stored_ids(store: TableStore, table=BOSSING) -> list[int]:
    return sorted(row.id for row in store.read(table).collect())


def test_resubmitted_batch_overwrites_only_its_own_rows(spark, store):
    store.append(BOSSING, 1, kills(spark, 1, 2, day=3))
    store.append(BOSSING, 2, kills(spark, 3, day=3))
    store.append(BOSSING, 1, kills(spark, 1, 4, day=4))
    assert_same_rows(
        collect_rows(describe_days(store.create(), BOSS)),
        [
            (march_datetime(3).date(), 2, 1, 1, 3, 3, 5),
            (march_datetime(4).date(), 1, 2, 1, 1, 4, 10),
        ],
    )
    single_day_df = store.read_with_layout(BOSSING).where(
        "ingest_day = DATE '2025-03-04'"
    )
    assert "PartitionFilters: [isnotnull(ingest_day" in get_physical_plan(single_day_df)


@pytest.mark.parametrize("column", ["id", "player_id", "boss_name"])
def test_null_in_required_column_rejects_entire_batch(spark, store, column):
    df = kills(spark, 1).union(kills(spark, 2, **{column: None}))
    with pytest.raises(Exception, match=f"bossing.{column} must not be null"):
        load_rows(store, BOSSING, 1, df)
    assert read_stored_ids(store) == []


def test_load_rows_enforces_unique_ids(spark, store):
    load_rows(store, BOSSING, 1, kills(spark, -1, 63, 64))
    load_rows(store, BOSSING, 1, kills(spark, -1, 63, 64))
    for conflicting_ids in ([5, 63], [-1], [7, 7]):
        with pytest.raises(ValueError, match="twice"):
            load_rows(store, BOSSING, 2, kills(spark, *conflicting_ids))
    with pytest.raises(ValueError, match="already has batches after 0"):
        load_rows(store, BOSSING, 0, kills(spark, 900))
    assert read_stored_ids(store) == [-1, 63, 64]


def test_repeated_migration_modifies_no_files(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "old", players=[make_player("Ada"), make_player("Bo")]
    )

    def get_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns for path in Path(store.location).rglob("*")
        }

    migrate(store, data_dir)
    mtimes_before = get_mtimes()
    migrate(store, data_dir)
    assert get_mtimes() == mtimes_before
    assert read_stored_ids(store, PLAYERS) == [1, 2]


def test_store_rejects_schema_mismatch(spark, tmp_path):
    (tmp_path / "players").mkdir()
    (tmp_path / "players" / "_table.json").write_text(
        '{"schema": "id int", "base": null}'
    )
    with pytest.raises(ValueError, match="another schema"):
        TableStore(spark, str(tmp_path)).create()


def test_scratch_store_does_not_modify_base_store(spark, store):
    store.append(BOSSING, 1, kills(spark, 1))
    scratch_store = create_scratch_store(spark, store.location)
    scratch_store.append(BOSSING, 1, kills(spark, 2))
    assert read_stored_ids(scratch_store) == [1, 2]
    scratch_store.replace(BOSSING, scratch_store.read(BOSSING).where("id = 2"))
    scratch_store.append(BOSSING, scratch_store.next_batch(), kills(spark, 3))
    assert (read_stored_ids(scratch_store), read_stored_ids(store)) == ([2, 3], [1])


def test_keyed_table_preserves_totals_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"id": "bigint", "n": "bigint"}, ["id"], rewrite_every=2
    )
    for batch in (0, 1, 2, 2, 3):
        table.add(batch, spark.range(batch, 5).selectExpr("id", "1 AS n"))
    assert_same_rows(
        collect_rows(table.read()), [(0, 1), (1, 2), (2, 3), (3, 4), (4, 4)]
    )
    assert list(table.versions.current()) == [2, 3]
    assert_same_rows(
        collect_rows(table.read(before=1)), [(row_id, 1) for row_id in range(5)]
    )


def test_failed_write_preserves_previous_report(spark, tmp_path):
    path = str(tmp_path / "report")
    write_report(spark.range(2), path)
    with pytest.raises(Exception, match="halfway"):
        write_report(
            spark.range(9).selectExpr("if(id < 5, id, raise_error('halfway')) AS id"),
            path,
        )
    assert spark.read.parquet(path).count() == 2
    write_report(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=fake_context, conf={}), "step")


@pytest.mark.parametrize("table", [PLAYER_STATS, PLAYERS], ids=lambda table: table.name)
def test_text_dump_round_trips(spark, awkward_dir, tmp_path, table):
    df = scan_table(spark, awkward_dir, table)
    export_text(df, table, str(tmp_path))
    assert_same_rows(
        collect_rows(import_text(spark, str(tmp_path), table)), collect_rows(df)
    )


def test_export_writes_fractional_seconds_only_when_nonzero(spark, tmp_path):
    stats_row = dict(
        player_id=7,
        ehp=0.1 + 0.2,
        snapshot_date=march_datetime(2).replace(microsecond=120_000),
    )
    export_text(
        make_dataframe(
            spark, PLAYER_STATS, [{**stats_row, "created_date": march_datetime(2)}]
        ),
        PLAYER_STATS,
        str(tmp_path),
    )
    lines = [
        line
        for path in tmp_path.glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert (
        "1,7,,0.30000000000000004,,2025-03-02 00:00:00.120000,2025-03-02 00:00:00"
        in lines
    )


def test_import_rejects_malformed_timestamp(spark, tmp_path):
    # The last field is intentionally malformed.
    (tmp_path / "dump.csv").write_text(
        f"{','.join(PLAYER_STATS.columns)}\n1,7,,,,,2025-13-02 00:00:00\n"
    )
    with pytest.raises(Exception, match="malformed timestamp: 2025-13-02"):
        import_text(spark, str(tmp_path), PLAYER_STATS)


def test_import_accepts_crlf_line_endings(spark, tmp_path):
    lines = [",".join(PLAYER_STATS.columns), "1,7,0.5,,,,2025-03-02 00:00:00", ""]
    (tmp_path / "dump.csv").write_bytes("\r\n".join(lines).encode())
    imported_df = import_text(spark, str(tmp_path), PLAYER_STATS)
    assert collect_rows(imported_df) == [
        (1, 7, 0.5, None, None, None, march_datetime(2))
    ]


def test_import_rejects_reordered_columns(spark, tmp_path):
    header = ",".join(PLAYER_STATS.columns).replace("ehb,ehp", "ehp,ehb")
    (tmp_path / "dump.csv").write_text(f"{header}\n1,7,0.5,,,,2025-03-02 00:00:00\n")
    with pytest.raises(Exception, match="header does not conform"):
        import_text(spark, str(tmp_path), PLAYER_STATS)
