"""Table schemas and the three metric families stored in the history tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and non-nullable columns."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def _history_table(name: str, columns: Mapping[str, str], *required: str) -> Table:
    return Table(
        name,
        {
            "id": "bigint",
            "player_id": "bigint",
            **columns,
            "snapshot_date": "timestamp_ntz",
            "created_date": "timestamp_ntz",
        },
        required=("id", "player_id", *required),
    )


def _document_table(name: str, entity_columns: Mapping[str, str]) -> Table:
    return Table(
        name,
        {
            "doc_seq": "bigint",
            **entity_columns,
            "fetched_at": "timestamp_ntz",
            "error": "string",
            "payload": "string",
        },
        required=("doc_seq",),
    )


PLAYERS = Table(
    "players",
    {
        "id": "bigint",
        "rsn": "string",
        "team": "string",
        "build": "string",
        "created_date": "timestamp_ntz",
        "modified_date": "timestamp_ntz",
    },
    required=("id", "rsn"),
)
SKILLING = _history_table(
    "skilling",
    {"skill_name": "string", "exp": "bigint", "ehp": "double", "rank": "bigint"},
    "skill_name",
)
BOSSING = _history_table(
    "bossing",
    {"boss_name": "string", "kills": "bigint", "ehb": "double", "rank": "bigint"},
    "boss_name",
)
CLUES = _history_table(
    "clues", {"clue_type": "string", "clue_completions": "bigint", "rank": "bigint"}
)
PLAYER_STATS = _history_table(
    "player_stats", {"ehb": "double", "ehp": "double", "ehc": "double"}
)

PLAYER_DOCS = _document_table("player_docs", {"rsn": "string"})
COMPETITION_DOCS = _document_table("competition_docs", {"competition_id": "bigint"})

RATES = Table("rates", {"family": "string", "metric": "string", "rate": "double"})
RATE_CELLS = Table(
    "rate_cells", {"sheet_column": "string", "sheet_row": "bigint", "rate": "double"}
)
TILES = Table(
    "tiles",
    {
        "competition_id": "bigint",
        "board_row": "bigint",
        "board_column": "bigint",
        "family": "string",
        "metric": "string",
        "goal": "bigint",
    },
)

HISTORY_TABLES = (SKILLING, BOSSING, CLUES, PLAYER_STATS)
STORED_TABLES = (PLAYERS, *HISTORY_TABLES)
ALL_TABLES = (*STORED_TABLES, PLAYER_DOCS, COMPETITION_DOCS, RATES, RATE_CELLS, TILES)
TABLES_BY_NAME = {table.name: table for table in ALL_TABLES}

# Readings are ordered by ingest time; id breaks ties within the same second.
READING_ORDER = ("created_date", "id")

# The skill that totals all the others.
OVERALL = "Overall"

# Default focus skills, used unless a competition specifies its own.
FOCUS_SKILLS = ("firemaking", "agility", "mining", "slayer")


@dataclass(frozen=True)
class MetricFamily:
    """Storage and scoring configuration for a group of related metrics."""

    name: str
    table: Table
    metric: str
    """The metric name column."""
    counter: str
    """The lifetime counter column."""
    hours: str | None
    """The column with the efficient hours reported by the upstream service, if any."""
    score: str
    """The name of the family's rate-weighted score."""
    unscored: tuple[str, ...]
    """Metrics whose names contain any of these substrings are excluded from scoring."""
    first_rate_cell: tuple[str, int]
    """The spreadsheet column and row at which the family's positional rate list starts."""

    @property
    def series(self) -> list[str]:
        """The key columns that identify a series of readings."""
        return ["player_id", self.metric]

    @property
    def measures(self) -> list[str]:
        return [self.counter, self.hours] if self.hours else [self.counter]


SKILL = MetricFamily(
    name="skill",
    table=SKILLING,
    metric="skill_name",
    counter="exp",
    hours="ehp",
    score="ehp",
    unscored=("Overall", "Hitpoints", "Magic"),
    first_rate_cell=("O", 3),
)
BOSS = MetricFamily(
    name="boss",
    table=BOSSING,
    metric="boss_name",
    counter="kills",
    hours="ehb",
    score="ehb",
    unscored=("Tempoross", "Wintertodt", "Zalcano", "Guardians Of The Rift"),
    first_rate_cell=("L", 3),
)
CLUE = MetricFamily(
    name="clue",
    table=CLUES,
    metric="clue_type",
    counter="clue_completions",
    hours=None,
    score="ehc",
    unscored=("All", "Beginner"),
    first_rate_cell=("I", 4),
)
FAMILIES = (SKILL, BOSS, CLUE)
