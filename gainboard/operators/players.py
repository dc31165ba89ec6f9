"""Joins with the player roster. It grows with the data, so it is broadcast only when small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainboard.operators.skew import join_lookup


def join_players(
    df: DataFrame,
    players: DataFrame,
    columns: Sequence[str] = ("rsn", "team"),
    *,
    spread_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join roster columns on `player_id`. Unmatched rows are dropped unless `how` is "left".

    If the row count per player is unbounded, as in raw history, pass columns that distinguish those
    rows as `spread_by` to salt hot keys. Data aggregated per player or series doesn't need this.
    """
    roster = players.selectExpr("id AS player_id", *columns)
    if spread_by:
        return join_lookup(df, roster, ["player_id"], how, spread_by=spread_by)
    return df.join(roster, "player_id", how)


def resolve_player_ids(
    df: DataFrame, players: DataFrame, *, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add `player_id` by exact match on `rsn`, or null if the name isn't on the roster.

    Duplicate roster names resolve to the lowest id, so the join never duplicates rows.
    """
    player_ids = players.groupBy("rsn").agg(F.expr("min(id) AS player_id"))
    if spread_by:
        return join_lookup(df, player_ids, ["rsn"], "left", spread_by=spread_by)
    return df.join(player_ids, "rsn", "left")


def find_new_players(entrants: DataFrame, players: DataFrame) -> DataFrame:
    """Return the entrants whose exact `rsn` isn't on the roster. Expects one row per name."""
    return entrants.join(players.select("rsn"), "rsn", "left_anti").select(
        *entrants.columns
    )


def filter_players_with_team(players: DataFrame) -> DataFrame:
    """Return the players who belong to a team."""
    return players.where("team IS NOT NULL")
