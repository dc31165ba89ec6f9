from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gainboard.operators.components import connected_components
from gainboard.operators.series import series_progress, with_cumulative
from gainboard.operators.timeline import find_drops_with_recovery
from gainboard.schema import SKILL, SKILLING
from gainboard.sources.tables import scan_table
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.datasets import make_dataframe, march_datetime


def make_shuffled_readings(series: list[list[int | None]]) -> list[dict]:
    """Build shuffled readings with one player per series. Each pair of readings shares a timestamp."""
    rows = [
        dict(
            id=1000 * player_id + i,
            player_id=player_id,
            skill_name="Mining",
            exp=exp,
            created_date=march_datetime(1 + i // 2),
        )
        for player_id, values in enumerate(series)
        for i, exp in enumerate(values)
    ]
    random.Random(0).shuffle(rows)
    return rows


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([100, 150, 400], (400, 250, 300)),
        ([10, None, 30, 35], (35, 5, 5)),
        ([500], (500, 0, 0)),
        ([200, 120], (120, -80, -80)),
        ([-1, 7, 7], (7, 0, 8)),
        ([40, 60, None], (None, 0, 20)),
    ],
)
def test_progress_returns_latest_value_last_delta_and_gain(spark, values, expected):
    progress_df = series_progress(
        make_dataframe(spark, SKILLING, make_shuffled_readings([values])),
        SKILL.series,
        ["exp"],
    )
    assert collect_rows(progress_df.select("exp", "delta_exp", "cumulative_exp")) == [
        expected
    ]


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-1, 2**55), min_size=1, max_size=15),
        min_size=8,
        max_size=12,
    )
)
def test_gain_equals_last_minus_first_without_nulls(at_scale, series):
    progress_df = series_progress(
        make_dataframe(at_scale, SKILLING, make_shuffled_readings(series)),
        SKILL.series,
        ["exp"],
    )
    expected = [
        (player_id, values[-1] - values[0]) for player_id, values in enumerate(series)
    ]
    assert_same_rows(
        collect_rows(progress_df.select("player_id", "cumulative_exp")), expected
    )


@pytest.mark.parametrize("operator", [series_progress, with_cumulative])
def test_progress_shuffles_once_and_prunes_columns(spark, awkward_dir, operator):
    skilling_df = scan_table(spark, awkward_dir, SKILLING)
    plan = get_physical_plan(
        operator(skilling_df, SKILL.series, ["exp"]).select(
            "player_id", "cumulative_exp"
        )
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "rank" not in plan and "snapshot_date" not in plan


def test_recovery_in_fluctuating_series_matches_brute_force(either_session):
    rng = random.Random(3)
    series = [
        [rng.randint(0, 40) - i // 9 for i in range(length)]
        for length in (300, 33, 2, 1)
    ]
    expected = [
        (
            1000 * player_id + i,
            next(
                (
                    march_datetime(1 + j // 2)
                    for j in range(i, len(values))
                    if values[j] >= values[i - 1]
                ),
                None,
            ),
        )
        for player_id, values in enumerate(series)
        for i in range(1, len(values))
        if values[i] < values[i - 1]
    ]
    drops_df = find_drops_with_recovery(
        make_dataframe(either_session, SKILLING, make_shuffled_readings(series)),
        SKILL.series,
        "exp",
    )
    assert_same_rows(collect_rows(drops_df.select("id", "recovered_at")), expected)


def test_connected_components_handles_long_chain_and_large_group(spark):
    chain_df = spark.range(1500).selectExpr(
        "explode(array(id, id + 1)) AS node", "id AS team"
    )
    large_group_df = spark.range(5000, 8000).selectExpr("id AS node", "-1L AS team")
    isolated_df = spark.range(9000, 9010).selectExpr(
        "id AS node", "explode(array(id, id)) AS team"
    )
    components_df = connected_components(
        chain_df.union(large_group_df).union(isolated_df), "node", ["team"]
    )
    component_stats_df = (
        components_df.groupBy("root")
        .agg({"node": "min", "*": "count"})
        .select("min(node)", "count(1)")
    )
    assert_same_rows(collect_rows(component_stats_df), [(0, 1501), (5000, 3000)])
