"""Small synthetic cases with hand-computed expected results, independent of each job's reference SQL."""

from __future__ import annotations

from gainboard.analytics import boards
from gainboard.analytics.boards import build_tile_board
from gainboard.analytics.competitions import competition_gains, team_membership_history
from gainboard.analytics.teams import (
    daily_team_ranks,
    draft_teams,
    team_goal_race,
    team_skill_rollup,
)
from gainboard.audits.integrity import integrity_audit
from gainboard.plans.efficiency import publish_efficiency_by_position
from gainboard.plans.previews import pivot_latest_skills
from gainboard.plans.previews_sql import LATEST_SKILL_CELLS_SQL
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.datasets import (
    make_competition_payload,
    march_datetime,
    make_player,
    write_tables,
)

ROSTER = [
    make_player("Ada", "Red", "Main"),
    make_player("Bo", "Red"),
    make_player("Cy", "Blue"),
    make_player("Di"),
]


def series(
    player_id: int, metric: str | None, values_by_day: dict[float, int | None]
) -> list[dict]:
    """Build rows compatible with any history table from a counter's values by day."""
    metric_columns = dict.fromkeys(["skill_name", "boss_name", "clue_type"], metric)
    return [
        dict(
            metric_columns,
            player_id=player_id,
            created_date=march_datetime(day),
            exp=value,
            kills=value,
            clue_completions=value,
        )
        for day, value in values_by_day.items()
    ]


def listing(doc_seq: int, teams: list[tuple], **days_by_field: float) -> dict:
    dates = {
        name: march_datetime(day).isoformat() for name, day in days_by_field.items()
    }
    payload = make_competition_payload(
        *((rsn, team, None) for rsn, team in teams), **dates
    )
    return dict(
        doc_seq=doc_seq,
        competition_id=7,
        fetched_at=march_datetime(doc_seq),
        payload=payload,
    )


def test_goal_remains_reached_after_gain_decreases(spark, tmp_path):
    skilling = [
        *series(1, "Mining", {1: 0, 2: 200_000, 5: 100_000}),
        *series(2, "mining", {1: 10, 3: 50_010}),
        *series(3, "Mining", {1: 0, 2: 250_000}),
        *series(3, "Slayer", {1: 0, 2: None, 3: 900_000}),
        *series(3, "Brewing", {1: 0, 2: 900_000}),
        *series(4, "Mining", {1: 0, 1.5: 900_000}),
    ]
    assert_same_rows(
        collect_rows(
            team_goal_race(
                spark, write_tables(tmp_path, players=ROSTER, skilling=skilling)
            )
        ),
        [
            ("Blue", "mining", 250_000, march_datetime(2), "Cy", 1),
            ("Red", "mining", 150_000, march_datetime(3), "Bo", 2),
            ("Blue", "slayer", 0, None, None, None),
        ],
    )


def test_daily_ranks_include_days_without_readings(spark, tmp_path):
    bossing = [
        *series(1, "Ogre", {1: 5, 1.5: 8}),
        *series(3, "Ogre", {1: 0, 3: 4}),
        *series(4, "Ogre", {9: 1}),
    ]
    ranks = daily_team_ranks(
        spark, write_tables(tmp_path, players=ROSTER, bossing=bossing)
    )
    assert_same_rows(
        [(team, day.day, *metrics) for team, day, *metrics in collect_rows(ranks)],
        [
            ("Red", 1, 3, 3, 1, None),
            ("Red", 2, 0, 3, 1, 0),
            ("Red", 3, 0, 3, 2, -1),
            ("Blue", 1, 0, 0, 2, None),
            ("Blue", 2, 0, 0, 2, 0),
            ("Blue", 3, 4, 4, 1, 1),
        ],
    )


def test_assigns_teams_in_snake_draft_order(spark, tmp_path):
    gains = {9: 50, 8: 30, 7: 30, 1: -5}
    skilling = [
        row
        for n, gain in gains.items()
        for row in series(n, "Overall", {1: 100, 2: 100 + gain})
    ]
    data_dir = write_tables(
        tmp_path,
        players=[make_player(f"P{n}") for n in range(1, 10)],
        skilling=skilling,
    )
    assert collect_rows(draft_teams(spark, data_dir).orderBy("pick")) == [
        ("P9", 50, 1, 1, 45),
        ("P7", 30, 2, 2, 60),
        ("P8", 30, 3, 2, 60),
        ("P2", 0, 4, 1, 45),
        ("P3", 0, 5, 1, 45),
        ("P4", 0, 6, 2, 60),
        ("P5", 0, 7, 2, 60),
        ("P6", 0, 8, 1, 45),
        ("P1", -5, 9, 1, 45),
    ]


def test_rollup_distinguishes_subtotals_from_null_keys(spark, tmp_path):
    skilling = [*series(1, "Mining", {1: 0, 2: 7}), *series(2, "Mining", {1: 5, 2: 3})]
    skilling += [
        *series(1, "Overall", {1: 0, 2: 7}),
        *series(99, "Mining", {1: 0, 2: 50}),
    ]
    assert_same_rows(
        collect_rows(
            team_skill_rollup(
                spark, write_tables(tmp_path, players=ROSTER, skilling=skilling)
            )
        ),
        [
            (
                team_grouping_bit + build_grouping_bit + skill_grouping_bit,
                team,
                build,
                skill,
                *metrics,
            )
            for team_grouping_bit, team in [(0, "Red"), (4, None)]
            for build_grouping_bit, build, *metrics in [
                (0, "Main", 1, 7, 7),
                (0, None, 1, -2, -2),
                (2, None, 2, 5, 7),
            ]
            for skill_grouping_bit, skill in [(0, "Mining"), (1, None)]
        ],
    )


def test_competition_gains_use_date_range_of_latest_roster(spark, tmp_path):
    teams = [("Ada", "A"), ("Ada", "B"), ("Bo", None), ("Cy", "B"), ("New", "B")]
    docs = [
        listing(1, [("Di", "A")]),
        listing(2, teams, starts_at=3, ends_at=6),
        dict(listing(3, []), error=""),
    ]
    skilling = [
        *series(1, "Overall", {1: 10, 3: 20, 5: 35, 6: -1, 7: 90}),
        *series(2, "Overall", {4: 5, 6: 9}),
    ]
    skilling += series(3, "Overall", {8: 1})
    data_dir = write_tables(
        tmp_path, players=ROSTER, skilling=skilling, competition_docs=docs
    )
    assert_same_rows(
        collect_rows(competition_gains(spark, data_dir)),
        [
            (7, "Ada", "A", 20, 35, 15),
            (7, "Bo", None, 5, 9, 4),
            (7, "Cy", "B", None, None, None),
            (7, "New", "B", None, None, None),
        ],
    )


def test_empty_roster_closes_membership_interval_but_failed_fetch_does_not(
    spark, tmp_path
):
    red_team = [("Ada", "Red")]
    docs = [
        listing(1, red_team),
        listing(1, red_team),
        dict(listing(2, []), error="timeout"),
        listing(3, red_team),
    ]
    docs += [
        listing(4, []),
        listing(5, red_team),
        listing(6, [("Ada", None), *red_team]),
    ]
    assert_same_rows(
        collect_rows(
            team_membership_history(
                spark, write_tables(tmp_path, competition_docs=docs)
            )
        ),
        [
            (7, "Ada", 1, "Red", 2, march_datetime(1), 4, march_datetime(4)),
            (7, "Ada", 5, "Red", 1, march_datetime(5), 6, march_datetime(6)),
            (7, "Ada", 6, None, 1, march_datetime(6), None, None),
        ],
    )


def test_positional_rates_follow_the_first_team_and_name(spark, tmp_path):
    cells = [
        ("O", 3, 10.0),
        ("O", 4, 100.0),
        ("L", 3, 0.0),
        ("I", 3, 99.0),
        ("I", 4, 2.0),
    ]
    data_dir = write_tables(
        tmp_path,
        players=ROSTER,
        skilling=[
            *series(1, "Agility", {1: 0, 2: 300}),
            *series(1, "Slayer", {1: 0, 2: 20}),
            *series(3, "Slayer", {1: 0, 2: 40}),
            *series(3, "Overall", {1: 0, 2: 40}),
        ],
        bossing=series(1, "Ogre", {1: 0, 2: 4}),
        clues=series(3, "Gold", {1: 1, 2: 4}),
        rate_cells=[
            dict(sheet_column=column, sheet_row=row, rate=rate)
            for column, row, rate in cells
        ],
    )
    expected = [("Ada", "Red", None, 5.0, None), ("Cy", "Blue", None, 4.0, 1.5)]
    assert_same_rows(
        collect_rows(publish_efficiency_by_position(spark, data_dir)), expected
    )


def test_integrity_audit_counts_each_violation_separately(spark, tmp_path):
    readings = [*series(1, "Gold", {3: 1, 2: None}), *series(1, "Gold", {3: -1})]
    clues = [dict(row, snapshot_date=march_datetime(1)) for row in readings] + series(
        99, None, {1: 0}
    )
    assert_same_rows(
        collect_rows(
            integrity_audit(spark, write_tables(tmp_path, players=ROSTER, clues=clues))
        ),
        [
            ("clues", 4, 1, 1, 1, 1, 1, 1, 1, 2),
            *((t, *[0] * 9) for t in ("skilling", "bossing", "player_stats")),
        ],
    )


def test_small_board_reports_tile_progress_and_completed_lines(spark, tmp_path):
    board = [
        (1, 1, "skill", "Mining", 30),
        (1, 2, "skill", "Mining", 50),
        (2, 1, "boss", "Ogre", 0),
    ]
    board += [(2, 2, "boss", "Ogre", 2)] * 2
    columns = ["board_row", "board_column", "family", "metric", "goal"]
    data_dir = write_tables(
        tmp_path,
        players=ROSTER,
        competition_docs=[
            listing(
                1, [("Ada", "A"), ("Bo", "A"), ("Cy", None), ("New", "B")], starts_at=2
            )
        ],
        # The day 2 gain precedes the competition start; on day 4 an increase and a decrease share a timestamp.
        skilling=[
            *series(1, "Mining", {1: 0, 2: 100, 3: 130, 4: 160}),
            *series(2, "Mining", {3: 50, 4: 10}),
        ],
        bossing=series(2, "Ogre", {3: 5, 5: 7}),
        tiles=[
            dict(zip(columns, tile, strict=True), competition_id=7) for tile in board
        ],
    )
    outcomes = [
        (20, march_datetime(3)),
        (20, None),
        (2, march_datetime(3)),
        (2, march_datetime(5)),
    ]
    assert_same_rows(
        collect_rows(build_tile_board(spark, data_dir)),
        [
            (7, "A", *tile, *outcome, 1, 1, 1)
            for tile, outcome in zip(board[:4], outcomes, strict=True)
        ]
        + [(7, "B", *tile, 0, None, 0, 0, 0) for tile in board[:4]],
    )


def test_counts_board_lines_without_sorting_per_direction(spark, tmp_path):
    cells = [
        (row, column)
        for row in (1, 2, 3)
        for column in (1, 2, 3)
        if (row, column) != (3, 3)
    ]
    tile = dict(competition_id=7, family="skill", metric="Mining")
    data_dir = write_tables(
        tmp_path,
        players=ROSTER,
        competition_docs=[listing(1, [("Ada", "A")])],
        skilling=series(1, "Mining", {1: 0, 2: 0, 3: 10}),
        tiles=[
            dict(
                tile,
                board_row=r,
                board_column=c,
                goal=99 if (r, c) == (3, 2) else 5 * r - 5,
            )
            for r, c in cells
        ],
    )
    board = build_tile_board(spark, data_dir).select(
        "full_rows", "full_columns", "full_diagonals"
    )
    plan = board._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if "Sort [" in line and "board_" in line]
    assert collect_rows(board) == [(2, 1, 1)] * 8


def test_join_lookups_avoid_member_tile_cross_product(spark, tmp_path, monkeypatch):
    tile = dict(competition_id=7, board_row=1, family="skill", goal=5)
    data_dir = write_tables(
        tmp_path,
        players=ROSTER,
        competition_docs=[listing(1, [(member["rsn"], "A") for member in ROSTER])],
        skilling=series(1, "Skill 1", {1: 0, 2: 10}),
        tiles=[dict(tile, board_column=n, metric=f"Skill {n}") for n in range(1, 7)],
    )
    lookup_sizes, join_lookup = [], boards.join_lookup

    def join_lookup_spy(df, lookup, *args, **kwargs):
        lookup_sizes.append(lookup.count())
        return join_lookup(df, lookup, *args, **kwargs)

    monkeypatch.setattr(boards, "join_lookup", join_lookup_spy)
    assert sorted(collect_rows(build_tile_board(spark, data_dir).select("gain"))) == [
        (0,)
    ] * 5 + [(10,)]
    assert max(lookup_sizes) == 6


def test_pivot_includes_columns_for_every_skill(spark, either_dir):
    cells = run_duckdb_query(either_dir, LATEST_SKILL_CELLS_SQL)
    skills = list(dict.fromkeys(cell[3] for cell in cells))
    values = {cell[:4]: cell[4:] for cell in cells}
    expected = [
        (
            *player_key,
            *(
                value
                for skill in skills
                for value in values.get((*player_key, skill), (None, None))
            ),
        )
        for player_key in {cell[:3] for cell in cells}
    ]
    assert len(skills) > 5
    assert_same_rows(collect_rows(pivot_latest_skills(spark, either_dir)), expected)
