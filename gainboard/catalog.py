"""Registry of jobs, keyed by name. Each job takes `(spark, data_dir)` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gainboard.analytics import (
    accounts,
    boards,
    competitions,
    estimates,
    players,
    teams,
)
from gainboard.audits import fetches, gains, integrity, rates
from gainboard.models import (
    bosses,
    bots,
    builds,
    forecasts,
    neighbours,
    playstyles,
    renames,
)
from gainboard.plans import (
    efficiency,
    history,
    ingest,
    intake,
    previews,
    progress,
    reports,
    roster,
    storage,
    upkeep,
)

Job = Callable[..., DataFrame]

_MODULES = (
    reports,
    efficiency,
    history,
    progress,
    teams,
    players,
    competitions,
    boards,
    accounts,
    estimates,
    fetches,
    integrity,
    gains,
    rates,
    bosses,
    neighbours,
    playstyles,
    forecasts,
    builds,
    bots,
    renames,
    storage,
    intake,
    roster,
    ingest,
    upkeep,
    previews,
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def _public_functions(module: ModuleType) -> list[Callable]:
    functions = filter(inspect.isfunction, vars(module).values())
    return [
        f for f in functions if f.__module__ == module.__name__ and f.__name__[0] != "_"
    ]


JOBS = {
    f.__name__: f
    for module in _MODULES
    for f in _public_functions(module)
    if _is_job(f)
}
