"""Validate models against brute-force solutions, synthetic ground truth and held-out weeks."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gainboard.defaults import LAST_WEEK
from gainboard.models.bosses import fit_boss_weights, estimate_player_strength
from gainboard.models.bots import score_bot_suspects
from gainboard.models.builds import predict_build
from gainboard.models.forecasts import dropout_risk, forecast_weekly_gain
from gainboard.models.neighbours import (
    DEFAULT_RECALL,
    find_nearest_neighbours,
    find_similar_players,
)
from gainboard.models.playstyles import cluster_playstyles
from gainboard.schema import ALL_TABLES
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.datasets import march_datetime, make_player, write_tables


def matrix(data_dir: str, sql: str) -> pd.DataFrame:
    """Pivot a query's (row, column, value) triples into a matrix, replacing missing or negative values with 0."""
    cells = pd.DataFrame(run_duckdb_query(data_dir, sql))
    return (
        cells.pivot(index=0, columns=1, values=2).astype(float).fillna(0).clip(lower=0)
    )


def read_tables(data_dir: str | Path) -> dict[str, list[dict]]:
    return {
        t.name: pq.read_table(f"{data_dir}/{t.name}.parquet").to_pylist()
        for t in ALL_TABLES
    }


def make_skill_reading(
    player_id: int, skill: str, exp: int, day: float = 3, **extra_fields
) -> dict:
    timestamps = dict(
        snapshot_date=march_datetime(day), created_date=march_datetime(day)
    )
    return dict(
        player_id=player_id, skill_name=skill, exp=exp, **timestamps, **extra_fields
    )


def test_player_strengths_match_regularized_least_squares_solution(spark, either_dir):
    observed = run_duckdb_query(
        either_dir,
        """SELECT rsn, boss_name, last(kills ORDER BY b.created_date, b.id)
                                  - first(kills ORDER BY b.created_date, b.id) AS gain
           FROM bossing b JOIN players p ON p.id = player_id WHERE kills >= 0
           GROUP BY ALL HAVING gain > 0""",
    )
    counts = Counter(
        key for rsn, boss, _ in observed for key in [("player", rsn), ("boss", boss)]
    )
    factor_keys = list(counts)
    design = [
        [key in [("player", rsn), ("boss", boss)] for key in factor_keys]
        for rsn, boss, _ in observed
    ]
    penalty = np.diag([float(kind == "player") for kind, _ in factor_keys])
    target = np.concatenate(
        [np.log([gain for *_, gain in observed]), np.zeros(len(factor_keys))]
    )
    factors = np.exp(np.linalg.lstsq(np.vstack([design, penalty]), target)[0])
    expected = [
        (*key, counts[key], float(factor))
        for key, factor in zip(factor_keys, factors, strict=True)
    ]
    assert_same_rows(
        collect_rows(estimate_player_strength(spark, either_dir)), expected
    )


def test_boss_weights_minimize_squared_error(spark, either_dir):
    samples_sql = """
        SELECT t.id, boss_name, kills, t.ehb
        FROM (FROM bossing QUALIFY id = max(id) OVER (PARTITION BY player_id, snapshot_date, boss_name))
        JOIN (FROM player_stats QUALIFY id = max(id) OVER (PARTITION BY player_id, snapshot_date)) t
            USING (player_id, snapshot_date)
        WHERE t.ehb IS NOT NULL QUALIFY bool_and(kills IS NOT NULL) OVER (PARTITION BY t.id)"""
    kills = matrix(either_dir, samples_sql)
    hours = matrix(either_dir, f"SELECT DISTINCT id, 0, ehb FROM ({samples_sql})")[0]
    fitted = pd.DataFrame(collect_rows(fit_boss_weights(spark, either_dir))).set_index(
        0
    )

    assert fitted[1].to_dict() == {
        boss: n for boss, n in (kills > 0).sum().items() if n
    }
    min_residual = np.linalg.norm(kills @ np.linalg.lstsq(kills, hours)[0] - hours)
    assert np.linalg.norm(kills[fitted.index] @ fitted[2] - hours) == pytest.approx(
        min_residual, abs=1e-6
    )


def compute_neighbour_recall(rows: list[tuple], profiles: pd.DataFrame) -> float:
    """Validate the result's structure and return recall@5 against the exact nearest neighbours."""
    profiles = profiles[profiles.any(axis=1)]
    unit_vectors = (profiles.T / np.linalg.norm(profiles, axis=1)).T.to_numpy()
    neighbours = pd.DataFrame(rows).sort_values(
        [0, 2, 1], ascending=[True, False, True]
    )
    assert list(neighbours[0]) == list(np.repeat(profiles.index, 5))
    assert list(neighbours[3]) == [1, 2, 3, 4, 5] * len(profiles)
    assert (
        not neighbours.duplicated([0, 1]).any()
        and (neighbours[0] != neighbours[1]).all()
    )

    query_vectors, neighbour_vectors = (
        unit_vectors[profiles.index.get_indexer(neighbours[col])] for col in (0, 1)
    )
    assert np.allclose(
        neighbours[2],
        (query_vectors * neighbour_vectors).sum(axis=1),
        rtol=0,
        atol=1e-12,
    )
    top5_thresholds = [
        np.partition(unit_vectors @ vector, -6)[-6] for vector in unit_vectors
    ]
    return (neighbours[2] >= np.repeat(top5_thresholds, 5) - 1e-12).mean()


@pytest.mark.parametrize("tables", ["awkward", "sf0.01", "sf0.1"])
def test_similar_players_meet_recall_target(spark, awkward_dir, sample_data, tables):
    data_dir = awkward_dir if tables == "awkward" else str(sample_data / tables)
    profiles = matrix(
        data_dir,
        """SELECT player_id, skill_name, max(exp) FROM skilling
           WHERE skill_name != 'Overall' AND player_id IN (SELECT id FROM players) GROUP BY ALL""",
    )
    assert (
        compute_neighbour_recall(
            collect_rows(find_similar_players(spark, data_dir)), profiles
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    ("recall", "least_share"), [(1.0, 1.0), (DEFAULT_RECALL, 0.95)]
)
def test_neighbour_search_probes_multiple_cells_and_handles_duplicate_profiles(
    spark, recall, least_share
):
    vectors = np.random.default_rng(1).lognormal(size=(3000, 12))
    vectors[::3] = vectors[0]
    vectors[1] = 0
    profiles = spark.createDataFrame(
        pa.table({"player_id": range(3000), "vector": list(vectors)})
    )
    rows = collect_rows(find_nearest_neighbours(profiles, 5, recall, min_cell_size=20))
    assert compute_neighbour_recall(rows, pd.DataFrame(vectors)) >= least_share


@pytest.mark.parametrize("dimensions", [3, 60])
def test_meets_recall_target_in_low_and_high_dimensions(spark, dimensions):
    vectors = np.random.default_rng(3).standard_normal((2500, dimensions))
    profiles = spark.createDataFrame(
        pa.table({"player_id": range(2500), "vector": list(vectors)})
    )
    rows = collect_rows(
        find_nearest_neighbours(profiles, 5, DEFAULT_RECALL, min_cell_size=20)
    )
    assert (
        compute_neighbour_recall(rows, pd.DataFrame(vectors)) >= DEFAULT_RECALL - 0.015
    )


def test_oversized_cells_are_split_without_losing_neighbours(at_scale):
    vectors = np.random.default_rng(2).lognormal(size=(90, 4))
    profiles = at_scale.createDataFrame(
        pa.table({"player_id": range(90), "vector": list(vectors)})
    )
    rows = collect_rows(
        find_nearest_neighbours(profiles, 5, recall=1.0, min_cell_size=30)
    )
    assert compute_neighbour_recall(rows, pd.DataFrame(vectors)) == 1


def test_playstyle_clusters_are_compact_and_match_stored_centroids(
    spark, either_dir, tmp_path
):
    hours = matrix(
        either_dir,
        """SELECT rsn, name, max(hours)
           FROM (SELECT player_id, 'skill:' || skill_name AS name, ehp AS hours
                 FROM skilling WHERE skill_name != 'Overall'
                 UNION ALL SELECT player_id, 'boss:' || boss_name, ehb FROM bossing)
           JOIN players ON id = player_id WHERE hours > 0 GROUP BY ALL""",
    )
    result = (
        cluster_playstyles(spark, either_dir, output=str(tmp_path))
        .toPandas()
        .set_index("rsn")
    )
    result = result.sort_index()
    assert list(result.index) == list(hours.index) and set(result.cluster) == set(
        range(6)
    )
    assert np.allclose(result.total_hours, hours.sum(axis=1))

    profiles = hours.div(hours.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.cluster).mean()
    stored_centroids = {
        row["cluster"]: dict(row["shares"])
        for row in pq.read_table(tmp_path).to_pylist()
    }
    assert np.allclose(
        pd.DataFrame(stored_centroids).T.loc[centroids.index, centroids.columns],
        centroids,
    )

    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(result.distance, distances[range(len(result)), result.cluster])
    assert (result.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("distinct", [3, 6])
def test_creates_one_cluster_per_profile_when_few_are_distinct(
    spark, tmp_path, distinct
):
    extra_hours = [0.0] * 60 + [100.0**-n for n in range(distinct - 1)]
    readings = [
        make_skill_reading(player_id, skill, 1, ehp=hours)
        for player_id, extra in enumerate(extra_hours, start=1)
        for skill, hours in [("Mining", 1.0), ("Slayer", extra**0.5)]
    ]
    players = [make_player(f"P{n}") for n in range(len(extra_hours))]
    result = cluster_playstyles(
        spark, write_tables(tmp_path, players=players, skilling=readings)
    )
    assert result.select("cluster").distinct().count() == distinct


@pytest.mark.parametrize(
    ("first_day", "most_error", "least_order"), [(1, 0.6, 0.85), (17, 0.8, 0.75)]
)
def test_forecasts_outperform_baselines_on_held_out_week(
    spark, sample_data, tmp_path, first_day, most_error, least_order
):
    players, player_stats = (
        pq.read_table(sample_data / f"sf0.1/{name}.parquet")
        for name in ("players", "player_stats")
    )
    recent_stats = [
        row
        for row in player_stats.to_pylist()
        if row["created_date"] >= march_datetime(first_day)
    ]
    data_dir = write_tables(
        tmp_path, players=players.to_pylist(), player_stats=recent_stats
    )
    gains = forecast_weekly_gain(spark, data_dir).toPandas()
    assert np.isfinite(gains.predicted_gain).all()
    mae = (gains.predicted_gain - gains.actual_gain).abs().mean()
    assert (
        mae
        <= most_error * (gains.actual_gain - gains.actual_gain.median()).abs().mean()
    )

    risks = dropout_risk(spark, data_dir).toPandas()
    assert risks.risk.between(0, 1).all()
    idle_risks, active_risks = (
        risks.risk[risks.went_idle == outcome].to_numpy() for outcome in (True, False)
    )
    assert (idle_risks[:, None] > active_risks).mean() >= least_order


def test_forecasts_report_actual_outcomes(spark, either_dir):
    outcomes = run_duckdb_query(
        either_dir,
        """SELECT rsn, last(ehp + ehb ORDER BY s.created_date, s.id) FILTER (s.created_date >= '2025-03-24')
                  - last(ehp + ehb ORDER BY s.created_date, s.id) FILTER (s.created_date < '2025-03-24')
           FROM player_stats s JOIN players p ON p.id = player_id
           WHERE ehp + ehb IS NOT NULL AND s.created_date < '2025-03-31'
           GROUP BY rsn HAVING min(s.created_date) < '2025-03-24'""",
    )
    assert_same_rows(
        collect_rows(forecast_weekly_gain(spark, either_dir).drop("predicted_gain")),
        outcomes,
    )
    went_idle = [(rsn, None if gain is None else gain <= 0) for rsn, gain in outcomes]
    assert_same_rows(
        collect_rows(dropout_risk(spark, either_dir).drop("risk")), went_idle
    )


@pytest.mark.parametrize("model", [forecast_weekly_gain, dropout_risk])
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, sample_data, tmp_path, model
):
    tables = read_tables(sample_data / "sf0.01")
    pre_cutoff_stats = [
        row for row in tables["player_stats"] if row["created_date"] < LAST_WEEK
    ]
    truncated_dir = write_tables(
        tmp_path, players=tables["players"], player_stats=pre_cutoff_stats
    )
    with_future, without_future = (
        collect_rows(model(spark, data_dir))
        for data_dir in (str(sample_data / "sf0.01"), truncated_dir)
    )
    assert_same_rows(
        [row[:2] for row in with_future], [row[:2] for row in without_future]
    )


def test_build_predictions_beat_baseline_without_label_leakage(
    spark, sample_data, tmp_path
):
    tables = read_tables(sample_data / "sf0.01")
    result = (
        predict_build(spark, str(sample_data / "sf0.01")).toPandas().set_index("rsn")
    )
    assert (
        result.confidence.between(0, 1).all() and result.predicted_build.notna().all()
    )
    labelled = result.dropna()
    baseline_error = 1 - labelled.build.value_counts(normalize=True).max()
    assert (labelled.build != labelled.predicted_build).mean() <= baseline_error / 2

    least_confident_rsn = result.confidence.idxmin()
    relabelled = [
        {**row, "build": "Unique"} if row["rsn"] == least_confident_rsn else row
        for row in tables["players"]
    ]
    refit_df = predict_build(
        spark, write_tables(tmp_path, players=relabelled, skilling=tables["skilling"])
    )
    refit_row = refit_df.toPandas().set_index("rsn").loc[least_confident_rsn]
    assert refit_row.predicted_build == result.predicted_build[least_confident_rsn]
    assert refit_row.confidence == pytest.approx(result.confidence[least_confident_rsn])


def test_flags_constant_daily_activity_as_bot_even_at_human_rate(spark, tmp_path):
    rng = random.Random(5)
    skills = ["Mining", "Slayer", "Agility", "Brewing"]
    skilling, player_stats = [], []
    for player_id in range(1, 62):
        hours = dict.fromkeys(skills, 0.0)
        for day in range(1, 21):
            if player_id == 1:
                hours["Mining"] += 4
            elif rng.random() < 0.7:
                hours[rng.choice(skills)] += rng.expovariate(1 / (1 + player_id % 6))
            skilling += [
                make_skill_reading(player_id, s, int(1000 * h), day)
                for s, h in hours.items()
            ]
            player_stats.append(
                {**skilling[-1], "ehp": sum(hours.values()), "ehb": 0.0}
            )
    data_dir = write_tables(
        tmp_path,
        players=[make_player(f"P{n}") for n in range(1, 62)],
        skilling=skilling,
        player_stats=player_stats,
        rates=[dict(family="skill", metric=skill, rate=1000.0) for skill in skills],
    )
    suspects = score_bot_suspects(spark, data_dir).where("is_suspect")
    assert collect_rows(suspects.select("rsn", "top_metric", "main_reason")) == [
        ("P1", "Mining", "steadiness")
    ]
