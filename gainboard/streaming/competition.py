"""End-to-end pipeline for one competition, from landed documents to published reports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from gainboard.functions.labels import Overrides
from gainboard.operators.series import series_progress
from gainboard.plans.refresh import publish_all
from gainboard.schema import FOCUS_SKILLS, PLAYERS, SKILL, SKILLING
from gainboard.sources.store import TableStore
from gainboard.streaming.documents import stream_ingest, stream_sync_roster


def track_competition(
    store: TableStore,
    competitions_folder: str,
    players_folder: str,
    competition_id: int,
    *,
    skill_names: Overrides = None,
    build_names: Overrides = None,
    focus_skills: Iterable[str] = FOCUS_SKILLS,
    run_time: datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new files from both landing folders, publish the five reports, and return `get_entrant_skills`.

    The roster is synced first so that a new entrant's polls aren't quarantined. Both streams resume from
    their checkpoints in the store, so each scheduled run reads only the files added since the last one.
    """
    stream_options = {"run_time": run_time, "files_per_batch": files_per_batch}
    stream_sync_roster(
        store,
        competitions_folder,
        competition_id=competition_id,
        build_names=build_names,
        **stream_options,
    ).awaitTermination()
    stream_ingest(
        store, players_folder, skill_names=skill_names, **stream_options
    ).awaitTermination()
    publish_all(store, rates=None, focus_skills=focus_skills)
    return get_entrant_skills(store)


def get_entrant_skills(store: TableStore) -> DataFrame:
    """Return each rostered player's experience and gain per skill.

    A player without readings gets one row with a null skill. Readings from the same second are ordered
    by `doc_seq`, so the result doesn't depend on how they were batched.
    """
    readings = store.read_with_layout(SKILLING)
    progress = series_progress(
        readings, SKILL.series, ["exp"], order=["created_date", "doc_seq", "id"]
    )
    roster = store.read(PLAYERS).selectExpr("id AS player_id", "rsn", "team", "build")
    return roster.join(progress, "player_id", "left").selectExpr(
        *roster.columns,
        "skill_name",
        "coalesce(readings, 0) AS readings",
        "exp",
        "cumulative_exp",
    )
