"""Reference DuckDB queries that give the expected results of the batch jobs in tests."""

from __future__ import annotations

from gainboard.operators.plain_sql import (
    ENTRANTS_CTES,
    ENTRIES_CTES,
    FOCUS_FILTER,
    GAINS_CTES,
    delta_sql,
    progress_sql,
)
from gainboard.schema import STORED_TABLES

STORED_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name,
               {position}::BIGINT AS column_position, '{sql_type}' AS data_type,
               count(*) AS row_count, count(*) - count({name}) AS null_count FROM {table.name}"""
    for table in STORED_TABLES
    for position, (name, sql_type) in enumerate(table.columns.items(), start=1)
)

QUARANTINE_SQL = f"""
WITH {ENTRANTS_CTES}, {ENTRIES_CTES}
SELECT * FROM (
    SELECT 'competition' AS source, doc_seq, reason, deliveries, fetched_at, error, payload FROM lists
    UNION ALL
    SELECT 'player', doc_seq,
           coalesce(reason, CASE WHEN NOT EXISTS (FROM players p WHERE p.rsn = polls.rsn)
                                 THEN 'unknown_player' END),
           deliveries, fetched_at, error, payload
    FROM polls
) WHERE reason IS NOT NULL
"""

SYNCED_ROSTER_SQL = f"""
WITH {ENTRANTS_CTES}, unseen AS (
    SELECT * FROM entrants WHERE rsn IS NOT NULL AND rsn NOT IN (SELECT rsn FROM players)
    QUALIFY row_number() OVER (PARTITION BY rsn ORDER BY doc_seq, position) = 1
)
SELECT * FROM players
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM players) + row_number() OVER (ORDER BY doc_seq, position),
       rsn, team, build, created_date, created_date
FROM unseen
"""

UPSERTED_ROSTER_SQL = f"""
WITH {ENTRANTS_CTES}, latest AS (
    SELECT * FROM entrants WHERE rsn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rsn ORDER BY doc_seq DESC, position) = 1
), merged AS (
    SELECT p.*, coalesce(l.team, p.team) AS new_team, coalesce(l.build, p.build) AS new_build,
           l.created_date AS seen,
           (new_team IS DISTINCT FROM p.team) OR (new_build IS DISTINCT FROM p.build) AS changed
    FROM players p LEFT JOIN latest l USING (rsn)
)
SELECT id, rsn, new_team AS team, new_build AS build, created_date,
       if(changed, seen, modified_date) AS modified_date, if(changed, 'updated', 'unchanged') AS action
FROM merged
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM players) + row_number() OVER (ORDER BY doc_seq, position),
       rsn, team, build, created_date, created_date, 'inserted'
FROM latest WHERE rsn NOT IN (SELECT rsn FROM players)
"""

INGESTED_WITH_SOURCE_SQL = f"""
WITH {ENTRIES_CTES}, routed AS (
    SELECT 'skilling' AS table_name, doc_seq, 0 AS part, position, replace(label, ' ', '') AS metric,
           amount, ehp, NULL::DOUBLE AS ehb, rank
    FROM entries WHERE section = 'skills'
    UNION ALL
    SELECT 'bossing', doc_seq, 0, position, label, amount, NULL, ehb, rank
    FROM entries WHERE section = 'bosses'
    UNION ALL
    SELECT 'bossing', doc_seq, 1, position, label, amount, NULL, 0, rank
    FROM entries WHERE section = 'activities' AND contains(label, 'Guardian')
    UNION ALL
    SELECT 'clues', doc_seq, 0, position, label, amount, NULL, NULL, rank
    FROM entries WHERE section = 'activities' AND contains(label, 'Clue')
    UNION ALL
    SELECT 'player_stats', doc_seq, 0, 1, NULL, NULL,
           (body ->> '$.player.ehp')::DOUBLE, (body ->> '$.player.ehb')::DOUBLE, NULL
    FROM polls WHERE reason IS NULL
), last_ids AS (
    SELECT 'skilling' AS table_name, max(id) AS last_id FROM skilling
    UNION ALL SELECT 'bossing', max(id) FROM bossing
    UNION ALL SELECT 'clues', max(id) FROM clues
    UNION ALL SELECT 'player_stats', max(id) FROM player_stats
)
SELECT table_name, coalesce(last_id, 0)
           + row_number() OVER (PARTITION BY table_name ORDER BY doc_seq, part, position) AS id,
       doc_seq, players.id AS player_id, metric, amount, ehp, ehb, rank, snapshot_date,
       polls.created_date
FROM routed JOIN polls USING (doc_seq) JOIN players USING (rsn) JOIN last_ids USING (table_name)
"""

INGESTED_ROWS_SQL = f"SELECT * EXCLUDE (doc_seq) FROM ({INGESTED_WITH_SOURCE_SQL})"

REPLAYED_ROWS_SQL = f"""
WITH ingested AS (SELECT table_name, count(*) AS earlier FROM ({INGESTED_ROWS_SQL}) GROUP BY ALL)
SELECT * EXCLUDE (earlier) REPLACE (id + coalesce(earlier, 0) AS id)
FROM (WITH players AS (FROM ({SYNCED_ROSTER_SQL}) ANTI JOIN players USING (id))
      FROM ({INGESTED_WITH_SOURCE_SQL}))
LEFT JOIN ingested USING (table_name)
"""

METRIC_ROUTES_SQL = f"""
WITH {ENTRIES_CTES}, routed AS (
    SELECT *, 'skilling' AS target FROM entries WHERE section = 'skills'
    UNION ALL SELECT *, 'bossing' FROM entries WHERE section = 'bosses'
    UNION ALL SELECT *, 'bossing' FROM entries WHERE section = 'activities' AND label LIKE '%Guardian%'
    UNION ALL SELECT *, 'clues' FROM entries WHERE section = 'activities' AND label LIKE '%Clue%'
    UNION ALL SELECT *, 'dropped' FROM entries
              WHERE section = 'activities' AND NOT regexp_matches(label, 'Guardian|Clue')
)
SELECT section, slug, target, if(section = 'skills', replace(label, ' ', ''), label) AS label,
       count(*) AS entries, count(*) FILTER (amount < 0) AS unranked
FROM routed GROUP BY ALL
"""


def _wide_report_sql(
    table: str, metric: str, measures: list[str], values: str, keep: str
) -> str:
    return f"""
WITH cells AS (
    SELECT s.*, rsn, team
    FROM ({progress_sql(table, f"player_id, {metric}", *measures)}) s JOIN players p ON p.id = player_id
    WHERE {keep}
), blocks AS (
    SELECT {metric}, row_number() OVER (ORDER BY min(line)) AS block_position
    FROM (SELECT *, row_number() OVER (ORDER BY team NULLS LAST, rsn, {metric}) AS line FROM cells)
    GROUP BY {metric}
)
SELECT rsn, team, dense_rank() OVER (ORDER BY rsn) AS row_position, {metric}, block_position,
       {values}, strftime(created_date, '%Y-%m-%d %H:%M:%S') AS created_date
FROM cells JOIN blocks USING ({metric})
"""


SKILLS_REPORT_SQL = _wide_report_sql(
    table="skilling",
    metric="skill_name",
    measures=["exp", "ehp"],
    values="exp, delta_exp, cumulative_exp, ehp, delta_ehp, cumulative_ehp",
    keep="true",
)
BOSSES_REPORT_SQL = _wide_report_sql(
    table="bossing",
    metric="boss_name",
    measures=["kills", "ehb"],
    values="kills, delta_kills, cumulative_kills, ehb, delta_ehb, cumulative_ehb",
    keep="true",
)
CLUES_REPORT_SQL = _wide_report_sql(
    table="clues",
    metric="clue_type",
    measures=["clue_completions"],
    values="clue_completions, delta_clue_completions, cumulative_clue_completions",
    keep="clue_type IS NOT NULL",
)
FOCUS_REPORT_SQL = _wide_report_sql(
    table="skilling",
    metric="skill_name",
    measures=["exp"],
    values="cumulative_exp",
    keep=FOCUS_FILTER,
)

TOTALS_REPORT_SQL = f"""
SELECT rsn, team, ehb, delta_ehb, cumulative_ehb, ehp, delta_ehp, cumulative_ehp,
       ehc, delta_ehc, cumulative_ehc, strftime(s.created_date, '%Y-%m-%d %H:%M:%S') AS created_date,
       row_number() OVER (ORDER BY team NULLS LAST, rsn) AS row_position
FROM ({progress_sql("player_stats", "player_id", "ehb", "ehp", "ehc")}) s
JOIN players p ON p.id = player_id
"""

REPORT_HEADERS_SQL = rf"""
WITH layouts(report, block) AS (VALUES
    ('skills', ['exp', 'delta_exp', 'cumulative_exp', 'ehp', 'delta_ehp', 'cumulative_ehp']),
    ('bosses', ['kills', 'delta_kills', 'cumulative_kills', 'ehb', 'delta_ehb', 'cumulative_ehb']),
    ('clues', ['clue_completions', 'delta_clue_completions', 'cumulative_clue_completions']),
    ('focus', ['cumulative_exp'])
), shown AS (
    SELECT 'skills' AS report, player_id, skill_name AS metric FROM skilling
    UNION SELECT 'bosses', player_id, boss_name FROM bossing
    UNION SELECT 'clues', player_id, clue_type FROM clues WHERE clue_type IS NOT NULL
    UNION SELECT 'focus', player_id, skill_name FROM skilling WHERE {FOCUS_FILTER}
), blocks AS (
    SELECT report, metric, min(line) AS line
    FROM (SELECT *, row_number() OVER (ORDER BY team NULLS LAST, rsn, metric) AS line
          FROM shown JOIN players ON id = player_id)
    GROUP BY ALL
), cells AS (
    SELECT *, unnest(block || ['created_date']) AS value,
           generate_subscripts(block || ['created_date'], 1) AS within
    FROM blocks JOIN layouts USING (report)
)
SELECT report, 2 + row_number() OVER (PARTITION BY report ORDER BY line, within) AS column_position,
       regexp_replace(value || '_' || metric, '[\s\pZ]+$', '') AS column_name, metric
FROM cells
UNION ALL SELECT report, unnest([1, 2]), unnest(['rsn', 'team']), NULL FROM layouts
"""


def _hours(family: str, score_column: str) -> str:
    return f"""
WITH {GAINS_CTES}
SELECT rsn, team, hours AS {score_column} FROM scores JOIN players ON id = player_id WHERE family = '{family}'
"""


SKILL_HOURS_SQL = _hours("skill", "ehp")
BOSS_HOURS_SQL = _hours("boss", "ehb")
CLUE_HOURS_SQL = _hours("clue", "ehc")

_PIVOT_SCORES_SELECT = """
SELECT rsn, team, max(hours) FILTER (family = 'boss') AS ehb,
       max(hours) FILTER (family = 'skill') AS ehp, max(hours) FILTER (family = 'clue') AS ehc"""

EFFICIENCY_TABLE_SQL = f"""
WITH {GAINS_CTES} {_PIVOT_SCORES_SELECT} FROM scores JOIN players ON id = player_id GROUP BY id, rsn, team
"""

_POSITIONAL_CTES = f"""{GAINS_CTES}, positions AS (
    SELECT family, metric, row_number() OVER (PARTITION BY family ORDER BY min(line)) AS position
    FROM (SELECT *, row_number() OVER (ORDER BY team NULLS LAST, rsn, metric) AS line
          FROM gains JOIN players ON id = player_id WHERE scored)
    GROUP BY family, metric
), by_position AS (
    SELECT p.*, rate
    FROM (SELECT *, CASE family WHEN 'skill' THEN 'O' || position + 2 WHEN 'boss' THEN 'L' || position + 2
                                ELSE 'I' || position + 3 END AS cell FROM positions) p
    LEFT JOIN rate_cells ON cell = sheet_column || sheet_row
)"""

EFFICIENCY_BY_POSITION_SQL = f"""
WITH {_POSITIONAL_CTES}, sheet_scores AS (
    SELECT player_id, family,
           CASE WHEN count(nullif(rate, 0)) = count(*) THEN sum(gain / rate) END AS hours
    FROM gains JOIN by_position USING (family, metric) GROUP BY ALL
) {_PIVOT_SCORES_SELECT} FROM sheet_scores JOIN players ON id = player_id GROUP BY id, rsn, team
"""

POSITIONAL_RATES_SQL = f"""
WITH {_POSITIONAL_CTES}
SELECT p.*, k.rate AS named_rate, coalesce(p.rate = k.rate, false) AS agrees
FROM by_position p LEFT JOIN kept_rates k USING (family, metric)
"""

PLAYER_HISTORY_SQL = "SELECT * FROM skilling WHERE player_id = 1"

EXPERIENCED_KILLERS_SQL = """
SELECT team, boss_name, count(DISTINCT player_id) AS players, count(*) AS readings,
       max(kills) AS top_kills
FROM bossing b JOIN players p ON p.id = player_id
WHERE b.created_date >= '2025-03-17' AND kills >= 100 AND boss_name <> 'Ka''Veth The Pale'
GROUP BY ALL
"""

SNAPSHOT_SKILLS = ("Overall", "Firemaking", "Agility", "Mining", "Slayer")
SNAPSHOT_PIVOT_COLUMNS = ", ".join(
    f"max({value}) FILTER (skill_name = '{skill}') AS {value}_{skill}"
    for skill in SNAPSHOT_SKILLS
    for value in ("exp", "rank")
)
SKILLS_BY_SNAPSHOT_SQL = f"""
SELECT player_id, snapshot_date, {SNAPSHOT_PIVOT_COLUMNS}
FROM (SELECT * FROM skilling WHERE snapshot_date IS NOT NULL AND skill_name IN {SNAPSHOT_SKILLS}
      QUALIFY id = max(id) OVER (PARTITION BY player_id, snapshot_date, skill_name))
GROUP BY ALL
"""

SORTED_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY team NULLS LAST, rsn, boss_name, b.created_date, b.id) AS position,
       b.id, team, rsn, boss_name, kills, b.created_date
FROM bossing b JOIN players p ON p.id = player_id
"""

NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY team NULLS FIRST, rsn, s.created_date DESC, s.id DESC) AS position,
       s.id, team, rsn, ehb, ehp, ehc, s.created_date
FROM player_stats s JOIN players p ON p.id = player_id
"""

COMPACT_HISTORY_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id, boss_name ORDER BY created_date, id) AS n,
           row_number() OVER (PARTITION BY player_id, boss_name, kills ORDER BY created_date, id) AS m
    FROM bossing
)
SELECT arg_min(id, n) AS first_id, player_id, boss_name, kills, min(created_date) AS valid_from,
       max(created_date) AS last_seen,
       lead(min(created_date)) OVER (PARTITION BY player_id, boss_name ORDER BY min(n)) AS valid_to,
       count(*) AS readings
FROM numbered GROUP BY player_id, boss_name, kills, n - m
"""

HISTORY_DELTAS_SQL = f"""
SELECT id, player_id, skill_name, created_date, exp,
       delta_exp, sum(delta_exp) OVER so_far::BIGINT AS cumulative_exp,
       delta_ehp, sum(delta_ehp) OVER so_far AS cumulative_ehp,
       lead(id) OVER so_far IS NULL AS is_latest
FROM (SELECT *, {delta_sql("exp")} AS delta_exp, {delta_sql("ehp")} AS delta_ehp FROM skilling
      WINDOW series AS (PARTITION BY player_id, skill_name ORDER BY created_date, id))
WINDOW so_far AS (PARTITION BY player_id, skill_name ORDER BY created_date, id)
"""

ALL_PROGRESS_SQL = f"""
WITH {GAINS_CTES}, firsts AS (
    SELECT player_id, family, metric, min(created_date) AS first_date FROM readings GROUP BY ALL
)
SELECT family, rsn, metric, team, amount, delta_amount AS delta, cumulative_amount AS cumulative,
       readings, first_date, s.created_date AS last_date
FROM ({progress_sql("readings", "player_id, family, metric", "amount")}) s
JOIN firsts USING (player_id, family, metric) JOIN players p ON p.id = player_id
"""

# Deduplicate ranked skill snapshots and add the previous snapshot's experience and date.
DEDUPLICATED_SNAPSHOTS_SQL = """
SELECT *, lag(exp) OVER series AS previous_exp, lag(snapshot_date) OVER series AS previous_date
FROM (SELECT * FROM skilling WHERE snapshot_date IS NOT NULL AND exp >= 0
      QUALIFY id = max(id) OVER (PARTITION BY player_id, skill_name, snapshot_date))
WINDOW series AS (PARTITION BY player_id, skill_name ORDER BY snapshot_date)
"""

PROGRESS_BY_SNAPSHOT_SQL = f"""
SELECT rsn, team, skill_name, count(*) AS snapshots, arg_max(s.exp, s.snapshot_date) AS exp,
       max(s.snapshot_date) AS snapshot_date,
       arg_max(coalesce(s.exp - previous_exp, 0), s.snapshot_date) AS delta_exp,
       arg_max(s.exp, s.snapshot_date) - arg_min(s.exp, s.snapshot_date) AS cumulative_exp
FROM ({DEDUPLICATED_SNAPSHOTS_SQL}) s JOIN players p ON p.id = player_id
GROUP BY p.id, rsn, team, skill_name
"""

REPORT_CHANGES_SQL = f"""
WITH earlier AS (SELECT * FROM clues WHERE created_date < '2025-03-24')
SELECT rsn, clue_type, if(o.id IS NULL, 'added', 'updated') AS change,
       o.clue_completions AS old_completions, n.clue_completions AS new_completions,
       o.cumulative_clue_completions AS old_gain, n.cumulative_clue_completions AS new_gain
FROM ({progress_sql("clues", "player_id, clue_type", "clue_completions")}) n
LEFT JOIN ({progress_sql("earlier", "player_id, clue_type", "clue_completions")}) o
    USING (player_id, clue_type)
JOIN players p ON p.id = player_id
WHERE clue_type IS NOT NULL
  AND (o.id IS NULL OR old_completions IS DISTINCT FROM new_completions OR old_gain != new_gain)
"""

RENAMED_SERIES_SQL = f"""
WITH {GAINS_CTES}, renames(family, metric, new_name) AS (
    VALUES ('skill', 'mining', 'Mining'), ('skill', 'AGILITY', 'Agility'), ('skill', 'StarLore', 'Stargazing'),
           ('boss', 'Vault Of Murmurs', 'Murmur Vault'), ('clue', 'Guardian Clue', 'Warden Clue')
), steps AS (
    SELECT family, player_id, name AS metric, new_name,
           {delta_sql("amount")} AS step, {delta_sql("amount", "former")} AS former_step
    FROM (SELECT * RENAME (metric AS old_name), coalesce(new_name, metric) AS name
          FROM readings LEFT JOIN renames USING (family, metric))
    WINDOW series AS (PARTITION BY player_id, family, name ORDER BY created_date, id),
           former AS (PARTITION BY player_id, family, old_name ORDER BY created_date, id)
), new_rates(family, metric, rate) AS (
    SELECT family, coalesce(new_name, metric), max(rate)
    FROM rates LEFT JOIN renames USING (family, metric) GROUP BY ALL
)
SELECT family, player_id, metric, count(*) AS readings, count(new_name) AS renamed,
       sum(step)::BIGINT AS gain, sum(former_step)::BIGINT AS gain_before, rate
FROM steps LEFT JOIN new_rates USING (family, metric) GROUP BY ALL
"""

ARCHIVAL_PREVIEW_SQL = f"""
WITH {ENTRANTS_CTES}, listed AS (
    SELECT id FROM players JOIN entrants USING (rsn)
    WHERE doc_seq IN (SELECT max(doc_seq) FROM lists WHERE reason IS NULL GROUP BY competition_id)
), stored_rows(table_name, id, player_id, amount) AS (
    SELECT 'skilling', id, player_id, exp FROM skilling
    UNION ALL SELECT 'bossing', id, player_id, kills FROM bossing
    UNION ALL SELECT 'clues', id, player_id, clue_completions FROM clues
    UNION ALL SELECT 'player_stats', id, player_id, NULL FROM player_stats
    UNION ALL SELECT 'players', id, id, NULL FROM players
)
SELECT table_name, player_id, if(player_id IN (FROM listed), 'live', 'archive') AS place,
       count(*) AS row_count, max(id) AS max_id, sum(amount)::BIGINT AS amount_sum
FROM stored_rows GROUP BY table_name, player_id
"""
