"""Check that sketch-based estimates match exact results within their stated error bounds."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np

from gainboard.analytics.estimates import (
    approx_active_players,
    approx_gain_percentiles,
    approx_percentile_ranks,
)
from gainboard.operators.plain_sql import GAINS_CTES
from tests.compare import collect_rows, run_duckdb_query


def test_gain_percentiles_are_observed_values_within_rank_error(spark, either_dir):
    query = f"WITH {GAINS_CTES} SELECT family, metric, list(gain) FROM gains WHERE gain > 0 GROUP BY ALL"
    exact = {
        (family, metric): np.array(gains)
        for family, metric, gains in run_duckdb_query(either_dir, query)
    }
    rows = collect_rows(approx_gain_percentiles(spark, either_dir))
    assert {row[:3] for row in rows} == {
        (*key, len(gains)) for key, gains in exact.items()
    }
    for family, metric, _, *estimates in rows:
        gains = exact[family, metric]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in gains
            assert (
                (gains < estimate).mean() - 0.001
                <= quantile
                <= (gains <= estimate).mean() + 0.001
            )


def test_active_players_are_counted_within_five_percent(spark, either_dir):
    daily_active = defaultdict(set)
    query = """SELECT skill_name, created_date::DATE, player_id FROM skilling
               QUALIFY exp > lag(exp) OVER (PARTITION BY player_id, skill_name ORDER BY created_date, id)"""
    for skill, day, player_id in run_duckdb_query(either_dir, query):
        daily_active[skill, day].add(player_id)
    rows = collect_rows(approx_active_players(spark, either_dir))
    assert sorted(row[:2] for row in rows) == sorted(daily_active)
    for skill, day, *estimates in rows:
        weekly_active = set().union(
            *(daily_active[skill, day - timedelta(days=offset)] for offset in range(7))
        )
        for estimate, players in zip(
            estimates, (daily_active[skill, day], weekly_active), strict=True
        ):
            assert abs(estimate - len(players)) <= 0.05 * len(players)


def test_percentile_ranks_are_within_tolerance_and_monotonic_in_experience(
    spark, either_dir
):
    query = """
        SELECT rsn, skill_name, exp, cume_dist() OVER (PARTITION BY skill_name ORDER BY exp)
        FROM (SELECT rsn, skill_name, last(exp ORDER BY s.created_date, s.id) AS exp
              FROM skilling s JOIN players p ON p.id = player_id WHERE exp >= 0 GROUP BY ALL)"""
    exact = {row[:3]: row[3] for row in run_duckdb_query(either_dir, query)}
    rows = collect_rows(approx_percentile_ranks(spark, either_dir))
    assert sorted(row[:3] for row in rows) == sorted(exact)
    assert all(abs(row[3] - exact[row[:3]]) <= 0.005 for row in rows)
    distinct_ranks = sorted({row[1:] for row in rows})
    assert len(distinct_ranks) == len({row[:2] for row in distinct_ranks})
    assert distinct_ranks == sorted(
        distinct_ranks, key=lambda row: (row[0], row[2], row[1])
    )
