"""Tests for published report files, using a roster small enough to verify by hand."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from gainboard.operators.reshape import pivot_metrics
from gainboard.plans.efficiency import publish_skill_hours
from gainboard.plans.history import get_player_history, run_sql
from gainboard.plans.reports import publish_focus_skills_report, publish_skills_report
from gainboard.schema import SKILLING
from gainboard.sources.outputs import publish, write_report
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.datasets import (
    EDGE_CASE_STRINGS,
    make_dataframe,
    march_datetime,
    make_player,
    write_tables,
)

PLAYERS = [
    make_player("Ada", "Red"),
    make_player("Bo", "Blue"),
    make_player("Cy", "Blue"),
    make_player("Di"),
    make_player("Ed"),
]
SERIES = {
    (1, "Mining"): [100, 150, 400],
    (1, "Agility"): [10, None, 30, 35],
    (2, "Mining"): [500],
    (2, "Magic"): [200, 120],
    (3, "Mining"): [5, 8, 20],
    (3, "Slayer"): [-1, 7, 7],
    (4, "mining"): [40, 60, None],
    (99, "Mining"): [1],
}
READINGS = [
    dict(
        player_id=player_id, skill_name=skill, exp=exp, created_date=march_datetime(day)
    )
    for (player_id, skill), values in SERIES.items()
    for day, exp in enumerate(values, start=1)
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(tmp_path / "data", players=PLAYERS, skilling=READINGS)


def read_csv_parts(output_dir: Path) -> list[list[list[str]]]:
    return [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(output_dir.glob("part-*"))
    ]


def test_wide_report_orders_metrics_by_first_appearance_and_rows_by_name(
    spark, data_dir, tmp_path
):
    publish_focus_skills_report(
        spark, data_dir, str(tmp_path / "out"), "csv", skills=["MINING", "agility"]
    )
    [[header, *rows]] = read_csv_parts(tmp_path / "out")
    assert header == [
        "rsn",
        "team",
        "cumulative_exp_Mining",
        "created_date_Mining",
        "cumulative_exp_Agility",
        "created_date_Agility",
        "cumulative_exp_mining (2)",
        "created_date_mining (2)",
    ]
    assert rows == [
        [
            "Ada",
            "Red",
            "300",
            "2025-03-03 00:00:00",
            "5",
            "2025-03-04 00:00:00",
            "",
            "",
        ],
        ["Bo", "Blue", "0", "2025-03-01 00:00:00", "", "", "", ""],
        ["Cy", "Blue", "15", "2025-03-03 00:00:00", "", "", "", ""],
        ["Di", "", "", "", "", "", "20", "2025-03-03 00:00:00"],
    ]


def test_multi_file_report_matches_default_output(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    multi_file_df = publish_skills_report(session, awkward_dir, str(tmp_path), "csv")
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert_same_rows(
        collect_rows(multi_file_df),
        collect_rows(publish_skills_report(spark, awkward_dir)),
    )


def test_write_report_overwrites_previous_output_but_not_unrelated_files(
    spark, tmp_path
):
    output_dir = tmp_path / "report"
    write_report(spark.range(5000), str(output_dir))
    write_report(spark.range(1, numPartitions=1), str(output_dir), "csv")
    assert read_csv_parts(output_dir) == [[["id"], ["0"]]]

    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for protected_path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_report(spark.range(1), str(protected_path))
    assert notes_path.read_text() == "keep"


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text(' ,"\\\r\n\t#=aé', max_size=6), min_size=40, max_size=80
    )
)
def test_strings_round_trip_through_csv(spark, texts):
    texts += [*EDGE_CASE_STRINGS, None]
    table = pa.table({"first": texts, "number": range(len(texts)), "last": texts})
    df = spark.createDataFrame(table).coalesce(1)
    assert collect_rows(publish(df, fmt="csv")) == collect_rows(df)


def test_pivot_rejects_duplicate_keys(spark):
    pivoted_df = pivot_metrics(
        make_dataframe(spark, SKILLING, READINGS),
        ["player_id"],
        "skill_name",
        ["exp"],
        ["Magic"],
    )
    with pytest.raises(
        PySparkException, match='two rows for one cell at {"player_id":2}'
    ):
        pivoted_df.count()


@pytest.mark.parametrize(
    ("slayer_rate", "score"), [(4.0, 2.15), (0.0, None), (None, None)]
)
def test_invalid_rate_nulls_only_dependent_scores(spark, tmp_path, slayer_rate, score):
    rates_by_metric = {
        "Mining": 100.0,
        "mining": 100.0,
        "Agility": 10.0,
        "Slayer": slayer_rate,
    }
    rates = [
        dict(family="skill", metric=metric, rate=rate)
        for metric, rate in rates_by_metric.items()
    ]
    data_dir = write_tables(tmp_path, players=PLAYERS, skilling=READINGS, rates=rates)
    assert collect_rows(publish_skill_hours(spark, data_dir)) == [
        ("Ada", "Red", 3.5),
        ("Bo", "Blue", 0.0),
        ("Cy", "Blue", score),
        ("Di", None, 0.2),
    ]


def test_report_separates_players_with_duplicate_names(spark, tmp_path):
    same_name_players = [make_player("Ada", "Red"), make_player("Ada", "Red")]
    report_df = publish_focus_skills_report(
        spark, write_tables(tmp_path, players=same_name_players, skilling=READINGS)
    )
    cells = collect_rows(
        report_df.select("row_position", "skill_name", "cumulative_exp")
    )
    assert_same_rows(cells, [(1, "Mining", 300), (1, "Agility", 5), (2, "Mining", 0)])


def test_sql_parameter_binding_prevents_injection(spark, data_dir):
    query = "SELECT count(*) FROM players WHERE rsn = :name"
    assert run_sql(spark, data_dir, query, {"name": "Ada"}).first()[0] == 1
    # Simulated SQL injection attempt.
    assert run_sql(spark, data_dir, query, {"name": "' OR '' = '"}).first()[0] == 0


def test_player_history_filter_is_pushed_down(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    history_df = get_player_history(session, data_dir, player_id=99)
    assert "EqualTo(player_id,99)" in get_physical_plan(history_df)
    assert history_df.count() == 1
