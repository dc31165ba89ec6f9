"""Per-competition analytics built from entrant lists, since the roster stores only one team per player."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.operators.components import connected_components
from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.players import resolve_player_ids
from gainboard.operators.ranking import with_group_rank
from gainboard.operators.selection import first_per_key
from gainboard.operators.timeline import join_as_of
from gainboard.plans.roster import get_current_entrants, extract_named_entrants
from gainboard.schema import COMPETITION_DOCS, OVERALL, PLAYERS, SKILLING
from gainboard.sources.documents import COMPETITION, get_valid_documents
from gainboard.sources.scratch import materialize, materialize_if_large
from gainboard.sources.tables import scan_table


def _read_competition_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_documents(
        scan_table(spark, data_dir, COMPETITION_DOCS), COMPETITION
    )


def competition_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's total experience gain between their competition's start and end.

    Uses each competition's latest entrant list. If an entrant's first reading is after the start,
    it is used as the baseline. The gain is null for entrants with no reading by the end.
    """
    entrants = materialize_if_large(
        get_current_entrants(scan_table(spark, data_dir, COMPETITION_DOCS))
    )
    players = scan_table(spark, data_dir, PLAYERS)
    boundaries = resolve_player_ids(
        entrants, players, spread_by=["competition_id"]
    ).selectExpr(
        "competition_id",
        "rsn",
        "team",
        "player_id",
        "starts_at",
        "stack(2, 'start', least(starts_at, ends_at), 'end', ends_at) AS (bound, moment)",
    )
    boundaries = boundaries.where("bound = 'end' OR starts_at IS NOT NULL")

    skilling = scan_table(spark, data_dir, SKILLING)
    readings = skilling.where((F.col("skill_name") == OVERALL) & (F.col("exp") >= 0))
    start_exp_expr = """coalesce(max(latest) FILTER (WHERE bound = 'start'),
                            max(earliest) FILTER (WHERE bound = 'end')) AS start_exp"""
    return (
        join_as_of(boundaries, readings, ["player_id"], "moment", "exp")
        .groupBy("competition_id", "rsn", "team")
        .agg(
            F.expr(start_exp_expr),
            F.expr("max(latest) FILTER (WHERE bound = 'end') AS end_exp"),
        )
        .selectExpr("*", "end_exp - start_exp AS gain")
    )


def competition_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams in each competition by the experience their entrants gained during it."""
    team_totals = (
        competition_gains(spark, data_dir)
        .where("team IS NOT NULL")
        .groupBy("competition_id", "team")
        .agg(
            F.expr("count(*) AS entrants"),
            F.expr("count(gain) AS measured"),
            F.expr("coalesce(sum(gain), 0) AS gain"),
        )
    )
    return with_group_rank(
        materialize_if_large(team_totals),
        ["competition_id"],
        -F.col("gain"),
        member="team",
    )


def team_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team membership history (SCD Type 2) of each competition.

    Each interval covers consecutive entrant lists in which a player has the same team. It closes at
    the first list without that membership, or stays open if there is none.
    """
    documents = materialize_if_large(_read_competition_documents(spark, data_dir))
    sequenced_documents = (
        OrderedGroups.of(documents, ["competition_id"], ["doc_seq"])
        .numbered("list_number")
        .neighbours(following={"next_seq": "doc_seq", "next_time": "fetched_at"})
        .rows
    )
    passthrough_cols = [
        "competition_id",
        "fetched_at",
        "list_number",
        "next_seq",
        "next_time",
    ]
    entrants = extract_named_entrants(sequenced_documents, *passthrough_cols).drop(
        "build"
    )
    deduplicated_entrants = materialize_if_large(
        first_per_key(entrants, ["doc_seq", "rsn"], ["position"])
    )

    # Gaps and islands: list_number - listing_number is constant within a membership interval.
    membership_keys = ["competition_id", "rsn", "team"]
    return (
        OrderedGroups.of(deduplicated_entrants, membership_keys, ["doc_seq"])
        .numbered("listing_number")
        .rows.groupBy(*membership_keys, F.expr("list_number - listing_number AS spell"))
        .agg(
            F.expr("min(doc_seq) AS from_seq"),
            F.expr("count(*) AS documents"),
            F.expr("min_by(fetched_at, doc_seq) AS from_time"),
            F.expr("max_by(next_seq, doc_seq) AS to_seq"),
            F.expr("max_by(next_time, doc_seq) AS to_time"),
        )
        .select(
            "competition_id",
            "rsn",
            "from_seq",
            "team",
            "documents",
            "from_time",
            "to_seq",
            "to_time",
        )
    )


def teammate_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of players who have shared a team, labelling each by its minimum `rsn`."""
    entrants = extract_named_entrants(
        _read_competition_documents(spark, data_dir), "competition_id"
    )
    memberships = materialize(
        entrants.select("rsn", "competition_id", "team").distinct()
    )
    components = connected_components(
        memberships.where("team != ''"), "rsn", ["competition_id", "team"]
    )
    player_components = (
        memberships.groupBy("rsn")
        .agg(F.count_distinct("competition_id").alias("competitions"))
        .join(components, "rsn", "left")
        .withColumn("root", F.coalesce("root", "rsn"))
    )
    communities = OrderedGroups.of(
        materialize_if_large(player_components), ["root"], ["rsn"]
    ).totals(community=(F.min, "rsn"), members=(F.sum, F.lit(1)))
    return communities.rows.select("rsn", "community", "members", "competitions")
