"""Reference DuckDB queries that give the expected results of the previews in tests."""

from __future__ import annotations

from gainboard.operators.plain_sql import (
    ENTRANTS_CTES,
    ENTRIES_CTES,
    FOCUS_FILTER,
    GAINS_CTES,
    delta_sql,
    progress_sql,
)
from gainboard.plans.plain_sql import SYNCED_ROSTER_SQL

TABLE_ROWS_SQL = "SELECT * FROM players"

TABLE_COLUMNS_SQL = "SELECT player_id, ehb, ehp, ehc, created_date FROM player_stats"

ROSTER_SIZE_SQL = (
    "SELECT count(*) AS players, coalesce(max(id), 0) AS last_id FROM players"
)

REPORT_ORDER_SQL = """
SELECT id, rsn, team, row_number() OVER (ORDER BY team NULLS LAST, rsn) AS position FROM players
"""

LISTED_ENTRANTS_SQL = (
    f"WITH {ENTRANTS_CTES} SELECT doc_seq, position, rsn, team, build FROM entrants"
)

BUILD_NAMES_SQL = f"""
WITH {ENTRANTS_CTES}
SELECT slug, count(*) AS entrants, build FROM entrants WHERE slug IS NOT NULL GROUP BY ALL
"""

FIRST_LISTINGS_SQL = f"""
WITH {ENTRANTS_CTES}
SELECT doc_seq, position, created_date, rsn, team, build FROM entrants WHERE rsn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rsn ORDER BY doc_seq, position) = 1
"""

UNSEEN_ENTRANTS_SQL = (
    f"SELECT * FROM ({FIRST_LISTINGS_SQL}) ANTI JOIN players USING (rsn)"
)

ADDED_PLAYERS_SQL = f"SELECT * FROM ({SYNCED_ROSTER_SQL}) ANTI JOIN players USING (id)"

FAILED_FETCHES_SQL = f"""
WITH {ENTRIES_CTES}
SELECT doc_seq, rsn, fetched_at, error, payload, deliveries, reason FROM polls WHERE reason IS NOT NULL
"""

DOCUMENT_OWNERS_SQL = """
SELECT DISTINCT rsn, doc_seq, id AS player_id FROM player_docs LEFT JOIN players USING (rsn)
"""

INGEST_TIMES_SQL = (
    f"WITH {ENTRIES_CTES} SELECT doc_seq, fetched_at, created_date FROM polls"
)

SNAPSHOT_AGES_SQL = f"""
WITH {ENTRIES_CTES}
SELECT doc_seq, rsn, fetched_at, snapshot_date,
       (epoch_us(fetched_at) - epoch_us(snapshot_date)) / 1e6 AS seconds
FROM polls WHERE reason IS NULL
"""

METRIC_LABELS_SQL = f"WITH {ENTRIES_CTES} SELECT DISTINCT slug, label FROM entries WHERE section != 'skills'"


def _pending_readings_sql(columns: str, condition: str) -> str:
    return f"""
WITH {ENTRIES_CTES}
SELECT doc_seq, id AS player_id, snapshot_date, polls.created_date, rank, {columns}
FROM entries JOIN polls USING (doc_seq) JOIN players USING (rsn) WHERE {condition}
"""


PENDING_SKILLS_SQL = _pending_readings_sql(
    "replace(label, ' ', '') AS skill_name, amount AS exp, ehp", "section = 'skills'"
)
PENDING_BOSSES_SQL = _pending_readings_sql(
    "label AS boss_name, amount AS kills, ehb", "section = 'bosses'"
)
PENDING_GUARDIANS_SQL = _pending_readings_sql(
    "label AS boss_name, amount AS kills, 0::DOUBLE AS ehb",
    "section = 'activities' AND contains(label, 'Guardian')",
)
PENDING_CLUES_SQL = _pending_readings_sql(
    "label AS clue_type, amount AS clue_completions",
    "section = 'activities' AND contains(label, 'Clue')",
)
PENDING_BOSSING_SQL = (
    f"SELECT * FROM ({PENDING_BOSSES_SQL}) UNION ALL ({PENDING_GUARDIANS_SQL})"
)

PENDING_TOTALS_SQL = f"""
WITH {ENTRIES_CTES}
SELECT doc_seq, id AS player_id, snapshot_date, polls.created_date,
       (body ->> '$.player.ehb')::DOUBLE AS ehb, (body ->> '$.player.ehp')::DOUBLE AS ehp,
       NULL::DOUBLE AS ehc
FROM polls JOIN players USING (rsn) WHERE reason IS NULL
"""

READINGS_WITH_PLAYERS_SQL = """
SELECT player_id, s.* EXCLUDE (player_id), rsn, team FROM skilling s JOIN players p ON p.id = player_id
"""

FOCUS_READINGS_SQL = f"SELECT * FROM skilling WHERE {FOCUS_FILTER}"

BOSS_DELTAS_SQL = f"""
SELECT id, player_id, boss_name, created_date,
       {delta_sql("kills")} AS delta_kills, {delta_sql("ehb")} AS delta_ehb
FROM bossing WINDOW series AS (PARTITION BY player_id, boss_name ORDER BY created_date, id)
"""

RUNNING_TOTALS_SQL = f"""
SELECT id, player_id, created_date,
       ehb, delta_ehb, sum(delta_ehb) OVER so_far AS cumulative_ehb,
       ehp, delta_ehp, sum(delta_ehp) OVER so_far AS cumulative_ehp,
       ehc, delta_ehc, sum(delta_ehc) OVER so_far AS cumulative_ehc
FROM (SELECT *, {delta_sql("ehb")} AS delta_ehb, {delta_sql("ehp")} AS delta_ehp, {delta_sql("ehc")} AS delta_ehc
      FROM player_stats WINDOW series AS (PARTITION BY player_id ORDER BY created_date, id))
WINDOW so_far AS (PARTITION BY player_id ORDER BY created_date, id)
"""

LIFETIME_HOURS_SQL = """
SELECT id, player_id, created_date, coalesce(ehb, 0) + coalesce(ehp, 0) + coalesce(ehc, 0) AS hours
FROM player_stats
"""

LATEST_CLUES_SQL = """
SELECT * FROM clues WHERE clue_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, clue_type ORDER BY created_date DESC, id DESC) = 1
"""

LAST_UPDATES_SQL = """
SELECT player_id, strftime(max(created_date), '%Y-%m-%d %H:%M:%S') AS last_update
FROM player_stats GROUP BY player_id
"""

BLOCK_ORDER_SQL = f"""
WITH {GAINS_CTES}
SELECT family, metric, row_number() OVER (PARTITION BY family ORDER BY min(line)) AS position
FROM (SELECT *, row_number() OVER (ORDER BY team NULLS LAST, rsn, metric) AS line
      FROM gains JOIN players ON id = player_id)
GROUP BY family, metric
"""

# The pivoted schema depends on the data, so this returns the expected cells in long format.
LATEST_SKILL_CELLS_SQL = f"""
SELECT player_id, rsn, team, skill_name, exp, rank
FROM ({progress_sql("skilling", "player_id, skill_name", "exp")}) JOIN players p ON p.id = player_id
ORDER BY team NULLS LAST, rsn, skill_name
"""

SCORED_BOSS_READINGS_SQL = f"""
WITH {GAINS_CTES} SELECT * FROM bossing WHERE id IN (SELECT id FROM readings WHERE family = 'boss' AND scored)
"""

GAINS_WITH_RATES_SQL = f"""
WITH {GAINS_CTES}
SELECT family, metric, player_id, gain, rate
FROM gains LEFT JOIN kept_rates USING (family, metric) WHERE scored
"""

HOURS_BY_FAMILY_SQL = f"WITH {GAINS_CTES} SELECT * FROM scores"
