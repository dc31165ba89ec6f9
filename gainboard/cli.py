"""Track a competition's progress: update a store, publish its reports and query it."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gainboard.catalog import JOBS, Job
from gainboard.plans.history import run_sql
from gainboard.plans.ingest import append_documents, replay_quarantine
from gainboard.plans.refresh import refresh
from gainboard.plans.roster import append_players, filter_by_competition, upsert_players
from gainboard.plans.storage import load_rows, migrate
from gainboard.plans.upkeep import (
    TARGET_FILE_BYTES,
    compact_small_files,
    rename_metrics,
    retire_players,
)
from gainboard.schema import (
    BOSSING,
    CLUES,
    FAMILIES,
    FOCUS_SKILLS,
    PLAYER_STATS,
    PLAYERS,
    RATES,
    SKILLING,
    STORED_TABLES,
    TABLES_BY_NAME,
    Table,
)
from gainboard.session import get_spark
from gainboard.sources.documents import (
    COMPETITION,
    PLAYER,
    read_landed,
    read_landed_stream,
)
from gainboard.sources.outputs import FORMATS, write_report
from gainboard.sources.store import ChangeFeed, TableStore
from gainboard.sources.tables import read_file, scan_table
from gainboard.sources.text_dump import import_text
from gainboard.streaming.competition import track_competition
from gainboard.streaming.documents import FetchHealth, stream_ingest, stream_sync_roster
from gainboard.streaming.progress import ProgressTracker
from gainboard.streaming.runner import IncrementalResult, start_incremental_merge
from gainboard.streaming.snapshots import (
    DistinctSnapshots,
    SnapshotAlerts,
    polls_and_totals,
)
from gainboard.streaming.teams import TeamBossHours, TeamDailyClues

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_OPTIONS = {
    "store": dict(required=True, help="the store's folder"),
    "data": dict(required=True, help="a store, or a folder of <table>.parquet"),
    "documents": dict(required=True, help="a landing folder of JSON-lines documents"),
    "competitions": dict(
        required=True, help="the landing folder of competition documents"
    ),
    "players": dict(required=True, help="the landing folder of player documents"),
    "rates": dict(
        help="family, metric and rate, as Parquet or a .csv file; default: the store's"
    ),
    "skill-names": dict(
        type=json.loads,
        help='stored names by slug, such as {"star_lore": "Stargazing"}',
    ),
    "build-names": dict(
        type=json.loads, help='stored names by slug, such as {"tier2x": "TierTwo"}'
    ),
    "renames": dict(
        required=True,
        type=json.loads,
        help='by family, such as {"skill": {"mining": "Mining"}}',
    ),
    "before": dict(
        required=True,
        type=date.fromisoformat,
        help="merge the ingest days before this date",
    ),
    "target-mb": dict(
        type=int, default=TARGET_FILE_BYTES >> 20, help="the size of a merged file"
    ),
    "state": dict(required=True, help="the folder for the result and its checkpoint"),
    "dump": dict(required=True, help="a CSV file, or a folder of them"),
    "table": dict(required=True, choices=[table.name for table in STORED_TABLES]),
    "family": dict(default="skill", choices=[family.name for family in FAMILIES]),
    "copy-from": dict(help="a data folder whose tables are copied in"),
    "continue-from": dict(help="a data folder whose tables are read where they lie"),
    "competition-id": dict(type=int, help="take only this competition's entrants"),
    "update": dict(
        action="store_true", help="also give stored players their latest team and build"
    ),
    "run-time": dict(
        type=datetime.fromisoformat, help="for documents without a time; default now"
    ),
    "output": dict(help="the folder for the reports; default <store>/reports"),
    "format": dict(
        choices=FORMATS, help="default: CSV for totals, Parquet for the others"
    ),
    "focus": dict(
        nargs="+", default=FOCUS_SKILLS, help="the skills of the focus report"
    ),
    "every": dict(
        help='keep running at an interval such as "1 minute"; default: catch up and stop'
    ),
    "arg": dict(
        action="append", default=[], metavar="NAME=VALUE", help="the value of :NAME"
    ),
    "save": dict(
        help="write the result here, as CSV if it ends in .csv, instead of showing it"
    ),
    "rows": dict(type=int, default=20, help="how many rows to show"),
}


def create_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a store's tables if they do not exist."""
    store = TableStore(spark, args.store).create(base=args.continue_from)
    if args.copy_from:
        migrate(store, args.copy_from)


def import_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a CSV dump of one table to a store, preserving its ids."""
    store = TableStore(spark, args.store).create()
    table = TABLES_BY_NAME[args.table]
    load_rows(store, table, store.next_batch(), import_text(spark, args.dump, table))


def sync_roster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new entrants from landed competition documents to the roster."""
    store = TableStore(spark, args.store).create()
    documents = filter_by_competition(
        read_landed(spark, args.documents, COMPETITION), args.competition_id
    )
    (upsert_players if args.update else append_players)(
        store, documents, _resolve_run_time(args), args.build_names
    )
    print(f"The roster has {store.read(PLAYERS).count()} players.")


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append landed player documents to the history tables."""
    documents = read_landed(spark, args.documents, PLAYER)
    append_documents(
        TableStore(spark, args.store).create(),
        documents,
        _resolve_run_time(args),
        args.skill_names,
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess the quarantined documents of players who have since joined the roster."""
    replay_quarantine(TableStore(spark, args.store), args.skill_names)


def refresh_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the roster, ingest snapshots, then publish all reports and scores."""
    published = refresh(
        TableStore(spark, args.store),
        args.competitions,
        args.players,
        _rates(spark, args),
        _resolve_run_time(args),
        competition_id=args.competition_id,
        output=args.output,
        fmt=args.format,
        focus_skills=args.focus,
        skill_names=args.skill_names,
        build_names=args.build_names,
    )
    print(f"Published {', '.join(published)}.")


def track(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest a competition's documents that landed since the last run, and publish its reports."""
    return track_competition(
        TableStore(spark, args.store),
        args.competitions,
        args.players,
        args.competition_id,
        skill_names=args.skill_names,
        build_names=args.build_names,
        focus_skills=args.focus,
        run_time=args.run_time,
    )


def keep_rates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a store's rates table."""
    TableStore(spark, args.store).create().keep_rates(
        read_file(spark, args.file, RATES)
    )


def rename(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rename metrics in the stored history and rates."""
    rename_metrics(TableStore(spark, args.store), args.renames, _rates(spark, args))


def retire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive players who are not on any competition's latest entrant list, along with their history."""
    retire_players(
        TableStore(spark, args.store), read_landed(spark, args.documents, COMPETITION)
    )


def merge_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact small files in the history tables for ingest dates before the cutoff."""
    return compact_small_files(
        TableStore(spark, args.store), args.before, args.target_mb << 20
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the stored tables."""
    bindings = (argument.partition("=") for argument in args.arg)
    return run_sql(
        spark,
        args.data,
        args.text,
        {name: _parse_sql_value(text) for name, _, text in bindings},
    )


def roster_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add entrants to the roster as competition documents land."""
    options = {"competition_id": args.competition_id, "build_names": args.build_names}
    stream_sync_roster(
        TableStore(spark, args.store), args.documents, **options, every=args.every
    ).awaitTermination()


def ingest_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append player documents to the history tables as they land."""
    store = TableStore(spark, args.store)
    stream_ingest(
        store, args.documents, skill_names=args.skill_names, every=args.every
    ).awaitTermination()


def fetch_health_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count total and failed fetches per hour."""
    fetches = read_landed_stream(spark, args.documents, PLAYER)
    return _materialize_stream(fetches, FetchHealth(spark, args.state), args)


def progress_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update each series' latest value, last change and total gain."""
    family = next(family for family in FAMILIES if family.name == args.family)
    tracker = ProgressTracker(
        spark, args.state, family.table, family.series, family.measures
    )
    return _materialize_stream(_watch_table(spark, args, family.table), tracker, args)


def boss_hours_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a team scoreboard of efficient boss hours."""
    read_players = partial(TableStore(spark, args.store).read, PLAYERS)
    scoreboard = TeamBossHours(
        spark, args.state, read_players, partial(_rates, spark, args)
    )
    return _materialize_stream(_watch_table(spark, args, BOSSING), scoreboard, args)


def daily_clues_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update each team's daily clue completions."""
    daily_clues = TeamDailyClues(
        spark, args.state, partial(TableStore(spark, args.store).read, PLAYERS)
    )
    return _materialize_stream(_watch_table(spark, args, CLUES), daily_clues, args)


def alerts_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the polls that have stored skill rows but no matching player stats row."""
    events = TableStore(spark, args.store).watch(
        SKILLING, PLAYER_STATS, combine=polls_and_totals
    )
    return _materialize_stream(events, SnapshotAlerts(spark, args.state), args)


def distinct_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Deduplicate the player stats stream, emitting one row per snapshot."""
    return _materialize_stream(
        _watch_table(spark, args, PLAYER_STATS),
        DistinctSnapshots(spark, args.state),
        args,
    )


_COMMANDS = {
    "create-tables": (create_tables, "store copy-from continue-from"),
    "import-dump": (import_dump, "store table dump"),
    "sync-roster": (
        sync_roster,
        "store documents competition-id update run-time build-names",
    ),
    "ingest": (ingest, "store documents run-time skill-names"),
    "replay-quarantine": (replay, "store skill-names"),
    "refresh": (
        refresh_all,
        "store competitions players rates competition-id run-time output format focus skill-names build-names",
    ),
    "rename-metrics": (rename, "store renames rates"),
    "retire-players": (retire, "store documents"),
    "merge-files": (merge_files, "store before target-mb save rows"),
}
_STREAMS = {
    "roster": (roster_stream, "store documents competition-id build-names"),
    "ingest": (ingest_stream, "store documents skill-names"),
    "fetch-health": (fetch_health_stream, "documents state save rows"),
    "progress": (progress_stream, "store state family save rows"),
    "boss-hours": (boss_hours_stream, "store state rates save rows"),
    "daily-clues": (daily_clues_stream, "store state save rows"),
    "alerts": (alerts_stream, "store state save rows"),
    "distinct-snapshots": (distinct_stream, "store state save rows"),
}


def _watch_table(
    spark: SparkSession, args: argparse.Namespace, table: Table
) -> ChangeFeed:
    return TableStore(spark, args.store).watch(table)


def _materialize_stream(
    stream: DataFrame | ChangeFeed, result: IncrementalResult, args: argparse.Namespace
) -> DataFrame:
    start_incremental_merge(stream, result, args.every).awaitTermination()
    return result.read()


def _rates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_file(spark, args.rates, RATES)
        if args.rates
        else scan_table(spark, args.store, RATES)
    )


def _resolve_run_time(args: argparse.Namespace) -> datetime:
    return args.run_time or datetime.now(UTC)


def _parse_sql_value(text: str) -> object:
    """Parse a SQL parameter as a JSON value or an ISO timestamp, falling back to the raw string."""
    for parse in (json.loads, datetime.fromisoformat):
        with suppress(ValueError):
            return parse(text)
    return text


def _add_command(
    subparsers, name: str, command: Command, options: str
) -> argparse.ArgumentParser:
    doc = inspect.getdoc(command)
    parser = subparsers.add_parser(
        name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
    )
    for option in options.split():
        parser.add_argument(f"--{option}", **_OPTIONS[option])
    parser.set_defaults(command=command)
    return parser


def _add_job(subparsers, name: str, job: Job) -> None:
    """Register a job as a subcommand with one option per parameter, inferring types from the defaults."""
    parameters = list(inspect.signature(job).parameters.values())[2:]

    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        return job(
            spark, args.data, **{p.name: getattr(args, p.name) for p in parameters}
        )

    run.__doc__ = job.__doc__
    parser = _add_command(subparsers, name, run, "data save rows")
    for parameter in parameters:
        param_type = type(parameter.default)
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type={
                int: int,
                float: float,
                dict: json.loads,
                datetime: datetime.fromisoformat,
            }.get(param_type, str),
            nargs="*" if param_type is tuple else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed arguments hold the selected handler in `command`."""
    parser = argparse.ArgumentParser(prog="gainboard", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        _add_command(commands, name, command, options)
    _add_command(commands, "sql", sql, "data arg save rows").add_argument(
        "text", help="the query"
    )
    _add_command(commands, "keep-rates", keep_rates, "store").add_argument(
        "file", help="Parquet or .csv"
    )
    track_options = (
        "store competitions players skill-names build-names focus run-time save rows"
    )
    _add_command(commands, "track", track, track_options).add_argument(
        "competition_id", type=int
    )

    run_parser = commands.add_parser(
        "run", help="Run a report, analysis, audit, model or preview."
    )
    jobs = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        if job is not run_sql:
            _add_job(jobs, name, job)

    stream_parser = commands.add_parser(
        "stream", help="Keep a result current as its input arrives."
    )
    streams = stream_parser.add_subparsers(required=True, metavar="STREAM")
    for name, (command, options) in _STREAMS.items():
        _add_command(streams, name, command, f"{options} every")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result if it has one."""
    args = build_parser().parse_args(argv)
    result = args.command(get_spark(), args)
    if result is None:
        return
    if args.save:
        write_report(
            result, args.save, "csv" if args.save.endswith(".csv") else "parquet"
        )
    else:
        result.show(args.rows, truncate=False)
