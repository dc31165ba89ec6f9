"""Tile board scoring: a team completes a tile when its combined gain reaches the tile's goal."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.series import UNIONED_SERIES_KEYS, union_families, with_deltas
from gainboard.operators.skew import join_lookup
from gainboard.plans.roster import get_current_entrants
from gainboard.schema import COMPETITION_DOCS, PLAYERS, TILES, MetricFamily
from gainboard.session import run_concurrently
from gainboard.sources.scratch import materialize, materialize_if_large
from gainboard.sources.tables import scan_history, scan_table

_TEAM = ["competition_id", "team"]
_TEAM_METRIC = [*_TEAM, "family", "metric"]


def build_tile_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's gain and completion time per tile, with its completed line counts.

    Teams and dates come from each competition's latest entrant list. A tile is completed once the team's
    cumulative gain reaches the goal, even if the gain later decreases. The board is a square sized by its
    largest coordinate, so a row or column with a missing tile cannot be completed.
    """
    entrants = get_current_entrants(
        scan_table(spark, data_dir, COMPETITION_DOCS)
    ).where("team IS NOT NULL")
    entrants = materialize(entrants)
    tiles = scan_table(spark, data_dir, TILES).distinct()
    roster = scan_table(spark, data_dir, PLAYERS).selectExpr("id AS player_id", "rsn")
    members = join_lookup(entrants, roster, ["rsn"], spread_by=["competition_id"])
    progress = _team_progress(members, tiles, scan_history(spark, data_dir))

    team_tiles = join_lookup(
        entrants.select(*_TEAM).distinct(),
        tiles,
        ["competition_id"],
        spread_by=["team"],
    )
    scored_tiles = team_tiles.join(progress, _TEAM_METRIC, "left").selectExpr(
        *_TEAM,
        "board_row",
        "board_column",
        "family",
        "metric",
        "goal",
        "coalesce(gain, 0) AS gain",
        "try_element_at(completions, goal) AS completed_at",
    )
    return _with_completed_lines(scored_tiles)


def _compute_deltas(
    spark: SparkSession, history: Mapping[MetricFamily, DataFrame]
) -> DataFrame:
    """Compute `delta_amount` per reading, sorting each family separately before adding the `family` column."""

    def compute_family_deltas(family: MetricFamily) -> DataFrame:
        readings = union_families({family: history[family]})
        readings = readings.select(
            "player_id", "metric", "id", "created_date", "amount"
        )
        deltas = with_deltas(readings, ["player_id", "metric"], ["amount"]).withColumn(
            "family", F.lit(family.name)
        )
        return materialize_if_large(
            deltas.select(*UNIONED_SERIES_KEYS, "id", "created_date", "delta_amount")
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, compute_family_deltas, history)
    )


def _join_deltas_to_goals(
    deltas: DataFrame, members: DataFrame, goals: DataFrame
) -> DataFrame:
    """Join deltas that affect a tile to their metric's `goals`, returning one row per delta and team.

    Members and goals are joined separately: their product compresses so well that its size would be
    underestimated, and it would exhaust each task's memory. Most deltas are zero and can only complete
    the few non-positive goals.
    """
    nonzero_deltas = join_lookup(
        deltas.where("delta_amount != 0"), members, ["player_id"], spread_by=["id"]
    )
    nonzero_deltas = join_lookup(
        nonzero_deltas, goals, ["competition_id", "family", "metric"], spread_by=["id"]
    )
    nonpositive_goals = join_lookup(
        members,
        goals.where("get(goals, 0) <= 0"),
        ["competition_id"],
        spread_by=["player_id"],
    )
    zero_deltas = deltas.where("delta_amount = 0")
    return nonzero_deltas.unionByName(
        join_lookup(
            zero_deltas,
            materialize(nonpositive_goals),
            UNIONED_SERIES_KEYS,
            spread_by=["id"],
        )
    )


def _team_progress(
    members: DataFrame, tiles: DataFrame, history: Mapping[MetricFamily, DataFrame]
) -> DataFrame:
    """Return `gain` and `completions` (a map of goal to completion time) per team and board metric."""
    goals = tiles.groupBy("competition_id", "family", "metric")
    goals = goals.agg(F.expr("sort_array(collect_set(goal)) AS goals"))
    team_deltas = (
        _join_deltas_to_goals(
            _compute_deltas(members.sparkSession, history),
            materialize_if_large(members),
            materialize_if_large(goals),
        )
        .where(
            "nvl(created_date > starts_at, true) AND nvl(created_date <= ends_at, true)"
        )
        .groupBy(*_TEAM_METRIC, "goals", "created_date")
        .agg(F.sum("delta_amount").alias("step"))
    )
    ordered_deltas = OrderedGroups.of(
        materialize_if_large(team_deltas), _TEAM_METRIC, ["created_date"]
    )
    goal_progress = (
        ordered_deltas.running(total=(F.sum, "step"))
        .rows.withColumn("goal", F.explode_outer("goals"))
        .groupBy(*_TEAM_METRIC, "goal")
        .agg(
            F.expr("sum(step) AS gain"),
            F.expr("min(created_date) FILTER (WHERE total >= goal) AS reached"),
        )
    )
    completions_expr = "map_from_entries(collect_list(struct(goal, reached)) FILTER (WHERE goal IS NOT NULL))"
    return goal_progress.groupBy(*_TEAM_METRIC).agg(
        F.expr("max(gain) AS gain"), F.expr(f"{completions_expr} AS completions")
    )


def _with_completed_lines(tiles: DataFrame) -> DataFrame:
    """Count each team's completed lines in one pass. Collected arrays are bounded by the board size."""

    def build_completion_check(line_predicate: str) -> str:
        return f"size(filter(done, tile -> {line_predicate})) = side"

    def build_line_count_expr(line_col: str, position_col: str) -> str:
        return f"bigint(size(filter(done, head -> head.{position_col} = 1 AND {build_completion_check(f'tile.{line_col} <=> head.{line_col}')})))"

    diagonal_predicates = [
        "tile.board_row = tile.board_column",
        "tile.board_row - 1 = side - tile.board_column",
    ]
    boards = tiles.groupBy(*_TEAM).agg(
        F.collect_list(F.struct(*tiles.drop(*_TEAM).columns)).alias("tiles"),
        F.expr("max(greatest(board_row, board_column, 1)) AS side"),
    )
    completed_tiles_expr = "filter(tiles, tile -> tile.completed_at IS NOT NULL AND least(tile.board_row, tile.board_column) >= 1)"
    line_counts = boards.withColumn("done", F.expr(completed_tiles_expr)).selectExpr(
        *_TEAM,
        "tiles",
        f"{build_line_count_expr('board_row', 'board_column')} AS full_rows",
        f"{build_line_count_expr('board_column', 'board_row')} AS full_columns",
        f"{' + '.join(f'bigint({build_completion_check(predicate)})' for predicate in diagonal_predicates)} AS full_diagonals",
    )
    return line_counts.select(
        *_TEAM, F.inline("tiles"), "full_rows", "full_columns", "full_diagonals"
    )
