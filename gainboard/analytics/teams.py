"""Team standings and goal races. Team names are matched exactly."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.players import join_players, filter_players_with_team
from gainboard.operators.ranking import number_rows, with_global_rank, with_group_rank
from gainboard.operators.selection import include_metrics
from gainboard.operators.series import compute_series_gains, with_deltas
from gainboard.operators.timeline import fill_missing_days
from gainboard.plans.efficiency import compute_family_scores, compute_scored_gains
from gainboard.schema import (
    BOSS,
    BOSSING,
    FAMILIES,
    FOCUS_SKILLS,
    OVERALL,
    PLAYERS,
    RATES,
    READING_ORDER,
    SKILL,
    SKILLING,
)
from gainboard.sources.scratch import materialize, materialize_if_large
from gainboard.sources.tables import scan_history, scan_table


def _with_overall_gain(players: DataFrame, skilling: DataFrame) -> DataFrame:
    """Return each player's id, rsn, team and total experience `gain` (0 if they have no readings)."""
    overall_readings = skilling.where(F.col("skill_name") == OVERALL)
    gains = compute_series_gains(
        overall_readings, ["player_id"], "exp"
    ).withColumnRenamed("player_id", "id")
    return (
        players.select("id", "rsn", "team")
        .join(gains, "id", "left")
        .fillna(0, ["gain"])
    )


def rank_teams(gains: DataFrame, rates: DataFrame, players: DataFrame) -> DataFrame:
    """Return one row per team with its members' scores summed per family and overall, and its `place`.

    Scores that are null due to an invalid rate are excluded from the sums and counted in `void_scores`.
    """
    scores = compute_family_scores(gains, rates)
    player_scores = scores.groupBy(F.col("player_id").alias("id")).agg(
        *(
            F.expr(
                f"sum(hours) FILTER (WHERE family = '{family.name}') AS {family.score}"
            )
            for family in FAMILIES
        ),
        F.expr("count_if(hours IS NULL) AS void_scores"),
    )
    team_scores = (
        filter_players_with_team(players)
        .join(player_scores, "id", "left")
        .groupBy("team")
        .agg(
            F.expr("count(*) AS members"),
            *(
                F.expr(f"coalesce(sum({family.score}), 0) AS {family.score}")
                for family in FAMILIES
            ),
            F.expr("coalesce(sum(void_scores), 0) AS void_scores"),
        )
        .selectExpr("* EXCEPT (void_scores)", "ehp + ehb + ehc AS hours", "void_scores")
    )
    return with_global_rank(team_scores, -F.round("hours", 6), member="team")


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by the efficient hours that their members gained."""
    rates = scan_table(spark, data_dir, RATES)
    players = scan_table(spark, data_dir, PLAYERS)
    return rank_teams(
        compute_scored_gains(scan_history(spark, data_dir)), rates, players
    )


def team_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's share of their team's total experience gain and their rank within the team."""
    players = filter_players_with_team(scan_table(spark, data_dir, PLAYERS))
    member_gains = materialize_if_large(
        _with_overall_gain(players, scan_table(spark, data_dir, SKILLING))
    )
    gains_with_totals = (
        OrderedGroups.of(member_gains, ["team"], ["id"])
        .totals(team_gain=(F.sum, "gain"))
        .rows
    )
    return with_group_rank(
        gains_with_totals, ["team"], -F.col("gain"), member="id"
    ).selectExpr(
        "rsn",
        "team",
        "gain",
        "team_gain",
        "CASE WHEN team_gain > 0 THEN gain / team_gain END AS share",
        "place",
    )


def team_skill_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate experience gains by team, build and skill, including all subtotals.

    `level` is a grouping bitmask that distinguishes subtotals from null values: 4 is set when
    aggregating across teams, 2 across builds and 1 across skills.
    """
    skill_readings = scan_table(spark, data_dir, SKILLING).where(
        F.col("skill_name") != OVERALL
    )
    # Pre-aggregate skills per player so each player has one row per group, avoiding a distinct count.
    player_gains = (
        compute_series_gains(skill_readings, SKILL.series, "exp")
        .groupingSets([SKILL.series, ["player_id"]], *SKILL.series)
        .agg(
            F.expr("grouping(skill_name) AS all_skills"),
            F.expr("sum(gain) AS gain"),
            F.expr("max(gain) AS best_gain"),
        )
    )
    agg_exprs = [
        "sum(players) AS players",
        "sum(gain) AS gain",
        "max(best_gain) AS best_gain",
    ]
    skill_keys = ["skill_name", "all_skills"]
    grouping_sets = [["team", "build"], ["team"], ["build"], []]
    return (
        join_players(
            player_gains, scan_table(spark, data_dir, PLAYERS), ["team", "build"]
        )
        .withColumn("players", F.lit(1))
        .groupingSets(
            [[*keys, *skill_keys] for keys in grouping_sets],
            "team",
            "build",
            *skill_keys,
        )
        .agg(
            F.expr("4L * grouping(team) + 2 * grouping(build) AS pooled"),
            *map(F.expr, agg_exprs),
        )
        .selectExpr("pooled + all_skills AS level", "* EXCEPT (pooled, all_skills)")
    )


def team_goal_race(
    spark: SparkSession,
    data_dir: str,
    goal: int = 250_000,
    skills: Iterable[str] = FOCUS_SKILLS,
) -> DataFrame:
    """Find when each team's cumulative gain per skill first reached `goal`, and on which player's reading.

    A goal remains reached even if a counter later decreases.
    """
    skill_readings = include_metrics(
        scan_table(spark, data_dir, SKILLING), "skill_name", skills
    )
    # Zero deltas can't cross the threshold. Keep first readings so teams with no gain still appear.
    deltas = with_deltas(skill_readings, SKILL.series, ["exp"]).where(
        "delta_exp != 0 OR previous_exp IS NULL"
    )
    deltas = deltas.selectExpr(
        "player_id", "lower(skill_name) AS skill", *READING_ORDER, "delta_exp"
    )
    members = filter_players_with_team(scan_table(spark, data_dir, PLAYERS))
    member_deltas = join_players(
        materialize_if_large(deltas), members, spread_by=["id"]
    )
    race_results = (
        OrderedGroups.of(member_deltas, ["team", "skill"], READING_ORDER)
        .running(so_far=(F.sum, "delta_exp"))
        .rows.groupBy("team", "skill")
        .agg(
            F.expr("sum(delta_exp) AS total_gain"),
            F.min(
                F.when(F.col("so_far") >= goal, F.struct(*READING_ORDER, "rsn"))
            ).alias("finish"),
        )
        .selectExpr(
            "* EXCEPT (finish)",
            "finish.created_date AS reached_at",
            "finish.rsn AS finisher",
        )
    )
    reached_at_nulls_last = F.expr("struct(reached_at IS NULL, reached_at)")
    ranked_teams = with_group_rank(
        materialize_if_large(race_results),
        ["skill"],
        reached_at_nulls_last,
        member="team",
    )
    return ranked_teams.withColumn(
        "place", F.expr("if(reached_at IS NULL, NULL, place)")
    )


def daily_team_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's boss kills and rank for every competition day, including days without polls."""
    player_gains = (
        with_deltas(scan_table(spark, data_dir, BOSSING), BOSS.series, ["kills"])
        .groupBy("player_id", F.expr("date(created_date) AS day"))
        .agg(F.expr("sum(delta_kills) AS gain"))
    )
    members = filter_players_with_team(scan_table(spark, data_dir, PLAYERS))
    team_gains = materialize(
        join_players(player_gains, members, ["team"])
        .groupBy("team", "day")
        .agg(F.expr("sum(gain) AS gain"))
    )
    first_day, last_day = team_gains.selectExpr("min(day)", "max(day)").first()

    team_window = Window.partitionBy("team").orderBy("day")
    running_totals = (
        fill_missing_days(team_gains, ["team"], first_day, last_day)
        .selectExpr("team", "day", "if(observed, gain, 0) AS day_gain")
        .withColumn("total_gain", F.sum("day_gain").over(team_window))
    )
    ranked_teams = with_group_rank(
        materialize_if_large(running_totals),
        ["day"],
        -F.col("total_gain"),
        member="team",
    )
    return ranked_teams.withColumn(
        "places_gained", F.lag("place").over(team_window) - F.col("place")
    )


def draft_teams(spark: SparkSession, data_dir: str, team_size: int = 8) -> DataFrame:
    """Assign rostered players to balanced teams using a snake draft ordered by past gains."""
    players = scan_table(spark, data_dir, PLAYERS)
    num_teams = max(1, math.ceil(players.count() / team_size))
    gains = _with_overall_gain(players, scan_table(spark, data_dir, SKILLING)).drop(
        "team"
    )
    picks = number_rows(gains, [F.desc("gain"), "id"], "pick")
    cycle_offset_expr = f"(pick - 1) % {2 * num_teams}"
    assignments = picks.selectExpr(
        "rsn",
        "gain",
        "pick",
        f"least({cycle_offset_expr} + 1, {2 * num_teams} - {cycle_offset_expr}) AS new_team",
    )
    return assignments.withColumn(
        "team_gain", F.sum("gain").over(Window.partitionBy("new_team"))
    )
