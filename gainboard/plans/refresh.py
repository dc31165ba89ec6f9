"""End-to-end pipeline: ingest landed documents, then publish five reports and the efficiency table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gainboard.functions.labels import Overrides
from gainboard.plans.efficiency import extract_scored_gains, publish_scores
from gainboard.plans.ingest import append_documents
from gainboard.plans.kept_progress import kept_progress
from gainboard.plans.reports import (
    publish_totals_report,
    publish_wide_report,
    get_wide_reports,
)
from gainboard.plans.roster import append_players, filter_by_competition
from gainboard.schema import FAMILIES, FOCUS_SKILLS, PLAYER_STATS, PLAYERS
from gainboard.session import run_concurrently
from gainboard.sources.documents import COMPETITION, PLAYER, read_landed
from gainboard.sources.store import TableStore


def refresh(
    store: TableStore,
    competitions_folder: str,
    players_folder: str,
    rates: DataFrame,
    run_time: datetime,
    *,
    competition_id: int | None = None,
    output: str | None = None,
    fmt: str | None = None,
    focus_skills: Iterable[str] = FOCUS_SKILLS,
    skill_names: Overrides = None,
    build_names: Overrides = None,
) -> dict[str, DataFrame]:
    """Ingest both landing folders, then publish all outputs; see `publish_all`.

    Previously ingested documents are skipped, so every run can use the same folders.
    Publishing starts only after all appends finish: an interrupted run leaves the previous
    reports in place, and a rerun completes it.
    """
    spark = store.spark
    store.create()
    competition_docs = read_landed(spark, competitions_folder, COMPETITION)
    append_players(
        store,
        filter_by_competition(competition_docs, competition_id),
        run_time,
        build_names,
    )
    append_documents(
        store, read_landed(spark, players_folder, PLAYER), run_time, skill_names
    )
    return publish_all(store, rates, output=output, fmt=fmt, focus_skills=focus_skills)


def publish_all(
    store: TableStore,
    rates: DataFrame | None,
    *,
    output: str | None = None,
    fmt: str | None = None,
    focus_skills: Iterable[str] = FOCUS_SKILLS,
) -> dict[str, DataFrame]:
    """Overwrite the skills, bosses, clues, focus, totals and efficiency outputs and read them back.

    Each is written to a folder of the same name under `output` (default: `reports` in the store), in
    its default format unless `fmt` is given. The outputs share one `kept_progress` per family, which
    is persisted to the store so that the next run shuffles only new readings.
    Efficiency is skipped if `rates` is None. The returned DataFrames also include `player_id`.
    """
    output = output or f"{store.location}/reports"
    players = store.read(PLAYERS)

    progress = dict(
        zip(
            FAMILIES,
            run_concurrently(store.spark, partial(kept_progress, store), FAMILIES),
            strict=True,
        )
    )
    writers, inputs = {}, {}
    for report in get_wide_reports(focus_skills):
        writers[report.name] = partial(
            publish_wide_report, progress[report.family], report
        )
        inputs[report.name] = report.choose(progress[report.family])
    inputs["totals"] = store.read(PLAYER_STATS)
    writers["totals"] = partial(publish_totals_report, inputs["totals"], players)
    if rates is not None:
        gains = inputs["efficiency"] = reduce(
            DataFrame.union, (extract_scored_gains(progress[f], f) for f in FAMILIES)
        )
        writers["efficiency"] = partial(
            publish_scores, gains, rates, players, position="row_position"
        )
    duplicate_names = players.groupBy("rsn").count().where("count > 1")
    has_duplicate_names = not duplicate_names.isEmpty()

    def write_report(name: str) -> DataFrame:
        written = writers[name](
            output=f"{output}/{name}", **({"fmt": fmt} if fmt else {})
        )
        roster = players.selectExpr("id AS player_id", "rsn", "team")
        if has_duplicate_names:
            return _restore_player_ids(
                written,
                roster.join(inputs[name].select("player_id").distinct(), "player_id"),
            )
        return written.join(roster.drop("team"), "rsn")

    return dict(
        zip(writers, run_concurrently(store.spark, write_report, writers), strict=True)
    )


def _restore_player_ids(written: DataFrame, players: DataFrame) -> DataFrame:
    """Add `player_id` to output rows, relying on `players` with the same name and team appearing in id order."""

    def build_join_key(order_by: str) -> Column:
        rank = F.dense_rank().over(Window.partitionBy("rsn", "team").orderBy(order_by))
        return F.struct("rsn", "team", rank.alias("turn")).alias("label")

    id_lookup = players.select("player_id", build_join_key("player_id"))
    return (
        written.select("*", build_join_key("row_position"))
        .join(id_lookup, "label")
        .drop("label")
    )


def summarize_run(players: DataFrame, published: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the published outputs in one row per rostered player."""
    agg_exprs = {
        "skills": ["count(*) AS skills", "sum(cumulative_exp) AS exp_gain"],
        "bosses": ["count(*) AS bosses", "sum(cumulative_kills) AS kills_gain"],
        "clues": [
            "count(*) AS clue_types",
            "sum(cumulative_clue_completions) AS clues_gain",
        ],
        "focus": ["sum(cumulative_exp) AS focus_gain"],
    }
    report_summaries = [
        published[name].groupBy("player_id").agg(*map(F.expr, agg_exprs[name]))
        for name in agg_exprs
    ]
    totals_columns = [
        "player_id",
        "cumulative_ehp",
        "cumulative_ehb",
        "created_date AS last_update",
    ]
    scores = published["efficiency"].select("player_id", "ehb", "ehp", "ehc")
    report_summaries += [published["totals"].selectExpr(*totals_columns), scores]

    summary = players.selectExpr("id AS player_id", "rsn", "team")
    for report_summary in report_summaries:
        summary = summary.join(report_summary, "player_id", "left")
    count_columns = ["skills", "bosses", "clue_types"]
    return summary.fillna(0, count_columns).select(
        "player_id",
        "rsn",
        "team",
        *count_columns,
        "exp_gain",
        "kills_gain",
        "clues_gain",
        "focus_gain",
        "cumulative_ehp",
        "cumulative_ehb",
        "last_update",
        "ehb",
        "ehp",
        "ehc",
    )
