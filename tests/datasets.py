"""Builders for small test datasets. All names, documents and error messages are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gainboard.schema import ALL_TABLES, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_STRINGS = [
    "",
    " Red ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "=1+1",
    "#1",
    "Zoë 龍 🐉",
]


def march_datetime(day: float) -> datetime:
    """Convert a fractional day of March 2025 to a datetime, e.g. 2.5 is noon on March 2."""
    return datetime(2025, 3, 1) + timedelta(days=day - 1)


def make_arrow_table(table: Table, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table from rows. Missing columns are null, and `id` defaults to the 1-based row number."""
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [{"id": n, **row} for n, row in enumerate(rows, 1)], schema
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Write all tables to `data_dir` as Parquet and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def make_player(
    rsn: str, team: str | None = None, build: str | None = None, **extra_fields
) -> dict:
    joined_at = march_datetime(1)
    return dict(
        rsn=rsn,
        team=team,
        build=build,
        created_date=joined_at,
        modified_date=joined_at,
        **extra_fields,
    )


def make_competition_payload(*entrants: tuple, **timestamps: str | None) -> str:
    """Build a competition JSON payload from (name, team, build) tuples."""
    participations = [
        {
            "participation": {
                "player": {"display_name": name, "build": build},
                "data": {"team_name": team},
            }
        }
        for name, team, build in entrants
    ]
    return json.dumps({"title": "Cup", **timestamps, "participations": participations})


def make_player_payload(
    snapshot_time: datetime | None,
    skills: dict[str, int | None] | None = None,
    bosses: dict[str, int | None] | None = None,
    activities: dict[str, int | None] | None = None,
) -> str:
    """Build a player JSON payload from counters keyed by slug.

    Ranks are fixed at 11 for skills, 22 for bosses and 33 for activities.
    """

    def make_section(
        counters: dict | None, counter_name: str, **fixed_fields
    ) -> dict | None:
        if counters is None:
            return None
        return {
            slug: {"metric": slug, counter_name: value, **fixed_fields}
            for slug, value in counters.items()
        }

    data = {
        "activities": make_section(activities, "score", rank=33),
        "skills": make_section(skills, "experience", ehp=0.5, rank=11),
        "bosses": make_section(bosses, "kills", ehb=0.25, rank=22),
    }
    snapshot = {"created_at": snapshot_time and snapshot_time.isoformat(), "data": data}
    return json.dumps(
        {"player": {"ehb": 1.5, "ehp": 2.25}, "latest_snapshot": snapshot}
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with frequent edge cases, skewed so that player 1 has about a third of the rows."""
    rng = random.Random(seed)
    names = [
        "Ada",
        "ada",
        "Bo_b",
        "bo b ",
        "BO-B",
        "Çy",
        "龍",
        "🐉",
        "Ａ",
        "Di",
        "Ed",
        "#Flo",
    ]
    names += [f"Extra {n}" for n in range(8)]
    teams = [None, "Red", "Red", "Red", "red", *EDGE_CASE_STRINGS]
    builds = [None, "Main", "Pacifist"]
    players = [
        make_player(name, rng.choice(teams), rng.choice(builds), id=n + n // 10)
        for n, name in enumerate(names, 1)
    ]
    return {
        "players": players,
        **_generate_edge_case_history(
            rng, [row["id"] for row in players[:-2]] + [10, 99]
        ),
        **_generate_edge_case_documents(
            rng, [*names, "New", "new", "Newer", None], teams
        ),
        "rates": [
            dict(family=family, metric=metric, rate=rate)
            for family, metric, rate in [
                ("skill", "Mining", 500.0),
                ("skill", "Mining", 400.0),
                ("skill", "Mining", float("nan")),
                ("skill", "Agility", 90_000.0),
                ("skill", "mining", -3.0),
                ("skill", None, 1.0),
                ("boss", "Ka'Veth The Pale", 17.0),
                ("boss", "Ka'Veth The Pale", 17.0),
                ("boss", "St. `Ogre` ", 4.0),
                ("boss", "Rare Imp", 0.0),
                ("clue", "Clue Gold", 3.0),
                ("clue", "Rare Clue", None),
            ]
        ],
        "rate_cells": [
            dict(sheet_column=column, sheet_row=row, rate=rate)
            for column in "OLI"
            for row, rate in [(3, 500.0), (4, 3.0), (5, rng.choice([0.0, None, 2.0]))]
        ],
        "tiles": _generate_edge_case_tiles(rng),
    }


def _generate_edge_case_tiles(rng: random.Random) -> list[dict]:
    metrics = [
        ("skill", "Mining"),
        ("skill", "Overall"),
        ("boss", "Zalcano"),
        ("clue", "Clue Gold"),
    ] * 4
    metrics += [("drop", "Mining"), ("clue", None), ("skill", "mining ")]
    tiles = []
    for competition_id, row, column in product(
        [1, 2, 3, 4, 5, 6, 9], range(1, 4), range(1, 4)
    ):
        family, metric = rng.choice(metrics)
        cell = dict(competition_id=competition_id, board_row=row, board_column=column)
        tile = dict(
            cell,
            family=family,
            metric=metric,
            goal=rng.choice([None, 2**40, *[0, 1, 3, 20] * 4]),
        )
        tiles += [tile] * rng.choice([0, 2, *[1] * 14])
    return tiles


def _generate_edge_case_history(
    rng: random.Random, player_ids: list[int]
) -> dict[str, list[dict]]:
    def maybe_corrupt(value, *replacements):
        return rng.choice(replacements) if rng.random() < 0.12 else value

    metrics = {
        ("skilling", "skill_name", "exp", "ehp", 9000): (
            ["Overall", "Mining", "Agility", "WildMagic"],
            ["mining", "OVERALL", "Slayer "],
        ),
        ("bossing", "boss_name", "kills", "ehb", 5): (
            ["Ka'Veth The Pale", "St. `Ogre` ", "Zalcano"],
            ["Rare Imp"],
        ),
        ("clues", "clue_type", "clue_completions", "unused", 1): (
            ["Clue All", "Clue Gold", None],
            ["Rare Clue"],
        ),
    }
    tables = {"skilling": [], "bossing": [], "clues": [], "player_stats": []}
    polled_ids = [
        1 if rng.random() < 1 / 3 else rng.choice(player_ids) for _ in range(330)
    ]
    for poll_index, player_id in enumerate(polled_ids):
        # Half-day steps create timestamp ties; 02:30 on the 9th and 30th falls in a DST gap in some time zones.
        day = 3 + poll_index // 6 / 2 + 2.5 / 24
        created_at = march_datetime(maybe_corrupt(day, day - 1, day - 4)).replace(
            second=0, microsecond=0
        )
        snapshot_time = created_at - timedelta(milliseconds=1500)
        poll = dict(
            player_id=player_id,
            snapshot_date=maybe_corrupt(
                snapshot_time, None, snapshot_time - timedelta(days=1)
            ),
        )
        level = max(0, poll_index // 8 + rng.choice([0, 0, 0, 1, -3]))
        for (table, metric_col, counter_col, hours_col, scale), (
            common,
            rare,
        ) in metrics.items():
            for name in maybe_corrupt(
                common, [], common[1:], common + rare * (player_id % 4 == 0)
            ):
                values = {
                    metric_col: name,
                    counter_col: maybe_corrupt(level * scale + player_id, None, -1),
                    hours_col: maybe_corrupt(level * 0.1, None, float("nan")),
                    "rank": maybe_corrupt(100 - level, None, -1),
                }
                tables[table].append({**poll, **values, "created_date": created_at})
        totals = dict(
            ehb=maybe_corrupt(level * 0.3, None, float("nan")),
            ehp=maybe_corrupt(level * 0.7 + player_id // 4, None, 0.0),
            ehc=maybe_corrupt(None, 1.0, 2.5),
            created_date=created_at
            + timedelta(seconds=maybe_corrupt(0, -1, 1, 60, 61)),
        )
        tables["player_stats"] += [{**poll, **totals}] * maybe_corrupt(1, 0, 2)
    return tables


def _generate_edge_case_documents(
    rng: random.Random, names: list, teams: list
) -> dict[str, list[dict]]:
    def make_envelopes(doc_seq: int, payload: str, **key_fields) -> list[dict]:
        # These payloads are intentionally malformed.
        malformed = [
            None,
            "",
            " ",
            "<html>",
            "[]",
            "null",
            "7",
            '{"message": "busy"}',
            "{'a': 1}",
        ]
        malformed += [
            payload[:-1],
            payload[: len(payload) // 2],
            payload + "}",
            payload + payload,
        ]
        malformed += ['{"participations": {}, "latest_snapshot": {"data": 3}}']
        fetched_at = march_datetime(rng.choice([9.1, 20, 31.5, 32.25]) + doc_seq / 7e4)
        document = dict(
            doc_seq=doc_seq,
            fetched_at=None if rng.random() < 0.1 else fetched_at,
            error=rng.choice(["", "not\nfound"]) if rng.random() < 0.1 else None,
            payload=(
                malformed[doc_seq // 3 % len(malformed)]
                if doc_seq % 3 == 0
                else payload
            ),
            **key_fields,
        )
        return [document] * (25 if doc_seq == 5 else rng.choice([1, 1, 1, 2]))

    def random_counters(*slugs: str) -> dict | None:
        sampled_slugs = rng.sample(slugs, rng.randint(0, len(slugs)))
        return rng.choice(
            [None, *[{slug: rng.choice([None, -1, 500]) for slug in sampled_slugs}] * 5]
        )

    def random_timestamp() -> str | None:
        return rng.choice(
            [
                None,
                *(march_datetime(day + 2.5 / 24).isoformat() for day in (1, 8, 15, 25)),
            ]
        )

    tables = {"player_docs": [], "competition_docs": []}
    for doc_seq in range(1, 70):
        player_payload = make_player_payload(
            rng.choice([None, march_datetime(30.123456), march_datetime(31)]),
            random_counters("overall", "mining", "wild_magic", "agility"),
            random_counters("ka'veth_the_pale", "zalcano", "3rd_gate_warden"),
            random_counters(
                "clue_gold", "guardian_clue", "guardians_of_the_rift", "joust_points"
            ),
        )
        tables["player_docs"] += make_envelopes(
            doc_seq, player_payload, rsn=rng.choice(["Ada"] * 10 + names)
        )
        entrants = [
            (rng.choice(names[doc_seq % 4 :: 3]), rng.choice(teams[:6]), build)
            for build in rng.choices(
                [None, "main", "tier2x", "glass_cannon"], k=doc_seq % 7
            )
        ]
        competition_payload = make_competition_payload(
            *entrants, starts_at=random_timestamp(), ends_at=random_timestamp()
        )
        tables["competition_docs"] += make_envelopes(
            doc_seq, competition_payload, competition_id=doc_seq % 8 or 1
        )
    return tables
