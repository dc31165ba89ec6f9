"""End-to-end refresh tests covering reruns, failures and restarts. All documents are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gainboard.cli import build_parser, main
from gainboard.operators.ordered import OrderedGroups
from gainboard.plans.ingest import (
    append_documents,
    read_ingested_rows,
    replay_quarantine,
)
from gainboard.plans.intake import read_quarantined
from gainboard.plans.kept_progress import kept_progress
from gainboard.plans.refresh import publish_all, refresh, summarize_run
from gainboard.plans.reports import compute_player_progress
from gainboard.plans.roster import append_players, upsert_players
from gainboard.schema import (
    BOSSING,
    CLUES,
    COMPETITION_DOCS,
    PLAYER_DOCS,
    PLAYERS,
    RATES,
    SKILL,
    SKILLING,
)
from gainboard.sources.documents import PLAYER
from gainboard.sources.store import TableStore
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import (
    make_competition_payload,
    make_dataframe,
    march_datetime,
    make_player,
    make_player_payload,
    write_tables,
)

RUN_TIME = march_datetime(20)


def make_poll_document(doc_seq: int, rsn: str, day: float, count: int) -> dict:
    activities = {"guardian_clue": count, "joust_points": 70}
    payload = make_player_payload(
        march_datetime(day), {"mining": 100 * count}, {"stone_giant": count}, activities
    )
    return dict(
        doc_seq=doc_seq, rsn=rsn, fetched_at=march_datetime(day), payload=payload
    )


def listing(doc_seq: int, *entrants: tuple) -> dict:
    return dict(
        doc_seq=doc_seq, competition_id=1, payload=make_competition_payload(*entrants)
    )


def write_landing_documents(landing_dir: Path, *documents: dict) -> str:
    landing_dir.mkdir(exist_ok=True)
    lines = (
        json.dumps(document, default=lambda timestamp: timestamp.isoformat())
        for document in documents
    )
    (landing_dir / f"{len(list(landing_dir.iterdir()))}.jsonl").write_text(
        "\n".join(lines)
    )
    return str(landing_dir)


class FailingStore(TableStore):
    def append(self, table, batch, rows):
        if table in (BOSSING, CLUES):
            raise ConnectionError
        super().append(table, batch, rows)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    base_dir = write_tables(
        tmp_path / "base", players=[make_player("Ada", "Red", id=5)]
    )
    return TableStore(spark, str(tmp_path / "store")).create(base_dir)


def test_failed_refresh_preserves_reports_and_resumes_on_restart(
    spark, store, tmp_path
):
    rates_df = make_dataframe(
        spark, RATES, [dict(family="skill", metric="Mining", rate=50.0)]
    )
    error_doc = dict(doc_seq=2, rsn="Ada", error="timeout")
    competitions_dir = write_landing_documents(
        tmp_path / "lists", listing(1, ("Ada", "Blue", "main"))
    )
    polls_dir = write_landing_documents(
        tmp_path / "polls", make_poll_document(1, "Ada", 2, count=1), error_doc
    )
    refresh(store, competitions_dir, polls_dir, rates_df, RUN_TIME)

    def read_ehp_scores() -> list[float]:
        return pq.read_table(f"{store.location}/reports/efficiency")["ehp"].to_pylist()

    write_landing_documents(tmp_path / "lists", listing(2, ("Bo", "Blue", None)))
    write_landing_documents(
        tmp_path / "polls",
        make_poll_document(4, "Ada", 3, count=4),
        make_poll_document(3, "Bo", 3, count=2),
        error_doc,
    )
    with pytest.raises(ConnectionError):
        refresh(
            FailingStore(spark, store.location),
            competitions_dir,
            polls_dir,
            rates_df,
            RUN_TIME,
        )
    assert read_ehp_scores() == [0.0]

    # The restart needs none of the failed run's files and also ingests a late-arriving document.
    late_polls_dir = write_landing_documents(
        tmp_path / "later", make_poll_document(5, "Ada", 2.5, count=2)
    )
    reports = refresh(
        TableStore(spark, store.location),
        competitions_dir,
        late_polls_dir,
        rates_df,
        march_datetime(21),
    )
    assert read_ehp_scores() == [6.0, 0.0]
    bossing_df = read_ingested_rows(store).where("table_name = 'bossing'").orderBy("id")
    assert collect_rows(
        bossing_df.select("id", "doc_seq", "metric", "ehb", "rank")
    ) == [
        (2 * i + offset, doc_seq, *boss)
        for i, doc_seq in enumerate([1, 3, 4, 5])
        for offset, boss in [
            (1, ("Stone Giant", 0.25, 22)),
            (2, ("Guardian Clue", 0.0, 33)),
        ]
    ]
    assert read_ingested_rows(store).count() == 4 * 5
    assert collect_rows(
        read_quarantined(store, PLAYER).select("doc_seq", "reason")
    ) == [(2, "fetch_error")]
    summary_df = summarize_run(store.read(PLAYERS), reports)
    assert_same_rows(
        collect_rows(
            summary_df.select(
                "player_id", "team", "bosses", "exp_gain", "kills_gain", "last_update"
            )
        ),
        [
            (5, "Red", 2, 300, 6, "2025-03-03 00:00:00"),
            (6, "Blue", 2, 0, 0, "2025-03-03 00:00:00"),
        ],
    )


def make_mining_readings(*readings: tuple) -> list[dict]:
    """Build Mining skill rows from (id, player_id, day, exp) tuples."""
    return [
        dict(
            id=row_id,
            player_id=player_id,
            skill_name="Mining",
            exp=exp,
            ehp=exp and exp / 4,
            created_date=day and march_datetime(day),
        )
        for row_id, player_id, day, exp in readings
    ]


def test_incremental_run_sorts_only_new_readings(spark, tmp_path, monkeypatch):
    history = make_mining_readings(*((n, 1, n, 10 * n) for n in range(1, 10)))
    base_dir = write_tables(
        tmp_path / "base", players=[make_player("Ada")], skilling=history
    )
    store = TableStore(spark, str(tmp_path / "store")).create(base_dir)
    publish_all(store, None)
    store.append(
        SKILLING,
        1,
        make_dataframe(spark, SKILLING, make_mining_readings((10, 1, 12, 125))),
    )
    sorted_row_counts = []
    original_of = OrderedGroups.of

    def record_row_count(rows, keys, order):
        if "skill_name" in keys:
            sorted_row_counts.append(rows.count())
        return original_of(rows, keys, order)

    monkeypatch.setattr(OrderedGroups, "of", record_row_count)
    skills_df = publish_all(TableStore(spark, store.location), None)["skills"]
    assert collect_rows(skills_df.select("exp", "delta_exp", "cumulative_exp")) == [
        (125, 35, 115)
    ]
    assert sorted_row_counts == [1]


def test_incremental_progress_matches_full_recompute(either_session, tmp_path):
    spark = either_session
    history = make_mining_readings(
        (11, 1, 2, 10),
        (12, 1, 4, 40),
        (13, 2, 4, None),
        (14, 3, 4, 7),
        (15, 4, None, 1),
        (16, 5, 4, 2),
    )
    roster = [
        *(make_player(f"P{n}", id=n) for n in (1, 2, 3, 4, 6)),
        make_player("Twin", id=1),
    ]
    base_dir = write_tables(tmp_path / "base", players=roster, skilling=history)
    store = TableStore(spark, str(tmp_path / "store")).create(base_dir)

    def assert_matches_full_recompute() -> None:
        expected_df = compute_player_progress(
            store.read(SKILLING), store.read(PLAYERS), SKILL
        )
        assert_same_rows(
            collect_rows(kept_progress(store, SKILL)), collect_rows(expected_df)
        )

    assert_matches_full_recompute()
    in_order_rows = make_mining_readings(
        *((20 + n, 1, 5 + n, 50 + n * n) for n in range(9)),
        (30, 2, 5, 8),
        (31, 4, 5, 9),
        (32, 6, 5, 3),
    )
    store.append(SKILLING, 1, make_dataframe(spark, SKILLING, in_order_rows))
    store.append(PLAYERS, 2, make_dataframe(spark, PLAYERS, [make_player("P5", id=5)]))
    assert_matches_full_recompute()
    late_tied_and_undated_rows = make_mining_readings(
        (40, 1, 3, None), (1, 3, 4, 2), (41, 6, None, 1), (42, 5, 9, 6)
    )
    store.append(
        SKILLING, 3, make_dataframe(spark, SKILLING, late_tied_and_undated_rows)
    )
    assert_matches_full_recompute()
    store.append(SKILLING, 1, make_dataframe(spark, SKILLING, in_order_rows[:1]))
    assert_matches_full_recompute()
    store.replace(SKILLING, make_dataframe(spark, SKILLING, history[:2]))
    assert_matches_full_recompute()


def test_run_summary_separates_players_with_duplicate_names(spark, tmp_path):
    readings = [
        dict(
            player_id=player_id,
            skill_name="Mining",
            exp=exp,
            ehp=exp / 10,
            created_date=march_datetime(1 + exp),
        )
        for player_id, exp in [(2, 0), (2, 20), (3, 0), (3, 40)]
    ]
    base_dir = write_tables(
        tmp_path / "base",
        players=[make_player("Ada")] * 3,
        skilling=readings,
        player_stats=readings,
    )
    store = TableStore(spark, str(tmp_path / "store")).create(base_dir)
    reports = publish_all(
        store,
        make_dataframe(
            spark, RATES, [dict(family="skill", metric="Mining", rate=20.0)]
        ),
    )
    summary_df = summarize_run(store.read(PLAYERS), reports).select(
        "player_id", "exp_gain", "cumulative_ehp", "ehp"
    )
    assert_same_rows(
        collect_rows(summary_df),
        [(1, None, None, None), (2, 20, 2.0, 1.0), (3, 40, 4.0, 2.0)],
    )


def test_track_filters_by_competition_and_applies_name_overrides(spark, tmp_path):
    other_competition = {**listing(1, ("Cy", "Blue", "main")), "competition_id": 2}
    competitions_dir = write_landing_documents(
        tmp_path / "lists",
        other_competition,
        listing(2, ("Ada", "Red", "tier2x"), ("Bo", None, "main")),
    )
    name_args = [
        "--skill-names",
        '{"mining": "Digging"}',
        "--build-names",
        '{"tier2x": "TierTwo"}',
    ]
    for documents in (
        [make_poll_document(1, "Ada", 3, 4), make_poll_document(2, "Cy", 3, 1)],
        [make_poll_document(1, "Ada", 3, 4), make_poll_document(3, "Ada", 2, 1)],
    ):
        input_args = [
            "--competitions",
            competitions_dir,
            "--players",
            write_landing_documents(tmp_path / "polls", *documents),
        ]
        main(
            [
                "track",
                "1",
                "--store",
                f"{tmp_path}/store",
                *input_args,
                *name_args,
                "--save",
                f"{tmp_path}/out",
            ]
        )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/out")),
        [
            (1, "Ada", "Red", "TierTwo", "Digging", 2, 400, 300),
            (2, "Bo", None, "Main", None, 0, None, None),
        ],
    )
    assert collect_rows(
        read_quarantined(TableStore(spark, f"{tmp_path}/store"), PLAYER).select("rsn")
    ) == [("Cy",)]
    assert pq.read_table(f"{tmp_path}/store/reports/skills")[
        "cumulative_exp_Digging"
    ].to_pylist() == [300]


def test_reingesting_same_documents_writes_no_files(spark, store):
    competitions_df = make_dataframe(
        spark, COMPETITION_DOCS, [listing(1, ("Bo", "Blue", None), ("ada", None, None))]
    )
    polls_df = make_dataframe(
        spark,
        PLAYER_DOCS,
        [make_poll_document(1, "Bo", 2, count=1), dict(doc_seq=2, error="")],
    )
    file_listings = []
    for _ in range(2):
        append_players(store, competitions_df, RUN_TIME)
        append_documents(store, polls_df, RUN_TIME)
        file_listings.append(sorted(Path(store.location).rglob("*")))
    assert file_listings[0] == file_listings[1]
    roster_df = store.read(PLAYERS).select("id", "rsn", "created_date")
    assert_same_rows(
        collect_rows(roster_df),
        [(5, "Ada", march_datetime(1)), (6, "Bo", RUN_TIME), (7, "ada", RUN_TIME)],
    )


def test_unknown_player_document_is_quarantined_until_replay(spark, store):
    early_polls_df = make_dataframe(
        spark,
        PLAYER_DOCS,
        [
            make_poll_document(1, "Bo", 2, count=1),
            make_poll_document(2, "Cy", 2, count=1),
        ],
    )
    append_documents(store, early_polls_df, RUN_TIME)
    append_players(
        store,
        make_dataframe(spark, COMPETITION_DOCS, [listing(1, ("Bo", None, None))]),
        RUN_TIME,
    )
    append_documents(store, early_polls_df, RUN_TIME)
    assert read_ingested_rows(store).count() == 0

    replay_quarantine(store)
    replay_quarantine(store)
    assert collect_rows(
        read_ingested_rows(store).groupBy("player_id", "created_date").count()
    ) == [(6, march_datetime(2), 5)]
    assert collect_rows(read_quarantined(store, PLAYER).select("rsn", "reason")) == [
        ("Cy", "unknown_player")
    ]


def test_upsert_players_is_idempotent(spark, store):
    competitions_df = make_dataframe(
        spark,
        COMPETITION_DOCS,
        [listing(1, ("Ada", None, "main"), ("Bo", "Blue", None))],
    )
    first_result = sorted(
        collect_rows(upsert_players(store, competitions_df, RUN_TIME))
    )
    assert first_result == [
        (5, "Ada", "Red", "Main", march_datetime(1), RUN_TIME, "updated"),
        (6, "Bo", "Blue", None, RUN_TIME, RUN_TIME, "inserted"),
    ]
    second_result = sorted(
        collect_rows(upsert_players(store, competitions_df, march_datetime(25)))
    )
    assert second_result == [(*row[:-1], "unchanged") for row in first_result]


def test_cli_processes_competition_end_to_end(spark, tmp_path, capsys):
    store_dir, rates_path, output_dir = (
        str(tmp_path / name) for name in ("store", "rates.csv", "top")
    )
    Path(rates_path).write_text("family,metric,rate\nskill,Mining,50\n")
    competitions_dir = write_landing_documents(
        tmp_path / "lists", listing(1, ("Ada", "Red", "main"))
    )
    polls_dir = write_landing_documents(
        tmp_path / "polls",
        make_poll_document(1, "Ada", 2, count=1),
        make_poll_document(2, "Ada", 3, count=3),
    )

    main(
        [
            "refresh",
            "--store",
            store_dir,
            "--competitions",
            competitions_dir,
            "--players",
            polls_dir,
            "--rates",
            rates_path,
        ]
    )
    assert pq.read_table(f"{store_dir}/reports/efficiency")["ehp"].to_pylist() == [4.0]

    main(
        [
            "run",
            "metric_leaderboards",
            "--data",
            store_dir,
            "--size",
            "1",
            "--save",
            output_dir,
        ]
    )
    assert sorted(pq.read_table(output_dir)["gain"].to_pylist()) == [2, 2, 2, 200]

    query = "SELECT exp + :bonus AS total FROM skilling WHERE created_date > :since"
    main(
        [
            "sql",
            query,
            "--data",
            store_dir,
            "--arg",
            "since=2025-03-02",
            "--arg",
            "bonus=1",
        ]
    )
    assert "|301  |" in capsys.readouterr().out


def test_job_option_types_are_inferred_from_defaults():
    args = build_parser().parse_args(
        ["run", "team_goal_race", "--data", "d", "--goal", "5", "--skills", "a"]
    )
    assert (args.goal, args.skills) == (5, ["a"])
    args = build_parser().parse_args(
        ["run", "dropout_risk", "--data", "d", "--cutoff", "2025-03-02"]
    )
    assert args.cutoff == march_datetime(2)
