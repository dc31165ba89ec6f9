"""DuckDB reference queries that produce the expected results for the analytics tests."""

from __future__ import annotations

from gainboard.operators.plain_sql import (
    ENTRANTS_CTES,
    FOCUS_FILTER,
    GAINS_CTES,
    delta_sql,
    progress_sql,
)

TEAM_STANDINGS_SQL = f"""
WITH {GAINS_CTES}, teams AS (
    SELECT team, count(DISTINCT id) AS members,
           coalesce(sum(s.hours) FILTER (family = 'skill'), 0) AS ehp,
           coalesce(sum(s.hours) FILTER (family = 'boss'), 0) AS ehb,
           coalesce(sum(s.hours) FILTER (family = 'clue'), 0) AS ehc,
           ehp + ehb + ehc AS hours, count(family) - count(s.hours) AS void_scores
    FROM players LEFT JOIN scores s ON id = player_id WHERE team IS NOT NULL GROUP BY team
)
SELECT *, rank() OVER (ORDER BY round(hours, 6) DESC) AS place FROM teams
"""

_OVERALL_GAINS = f"""{GAINS_CTES}, overall AS (
    SELECT id, rsn, team, coalesce(gain, 0) AS gain
    FROM players LEFT JOIN gains ON id = player_id AND family = 'skill' AND metric = 'Overall'
)"""

TEAM_CONTRIBUTIONS_SQL = f"""
WITH {_OVERALL_GAINS}
SELECT rsn, team, gain, sum(gain) OVER (PARTITION BY team)::BIGINT AS team_gain,
       CASE WHEN team_gain > 0 THEN gain / team_gain END AS share,
       rank() OVER (PARTITION BY team ORDER BY gain DESC) AS place
FROM overall WHERE team IS NOT NULL
"""

DRAFT_SQL = f"""
WITH {_OVERALL_GAINS}, picks AS (
    SELECT *, row_number() OVER (ORDER BY gain DESC, id) AS pick, (count(*) OVER () + 7) // 8 AS teams
    FROM overall
)
SELECT rsn, gain, pick,
       if((pick - 1) // teams % 2 = 0, (pick - 1) % teams + 1, teams - (pick - 1) % teams) AS new_team,
       sum(gain) OVER (PARTITION BY new_team)::BIGINT AS team_gain
FROM picks
"""

TEAM_SKILL_ROLLUP_SQL = f"""
WITH {GAINS_CTES}
SELECT grouping(team, build, metric) AS level, team, build, metric AS skill_name,
       count(DISTINCT id) AS players, sum(gain)::BIGINT AS gain, max(gain) AS best_gain
FROM gains JOIN players ON id = player_id WHERE family = 'skill' AND metric != 'Overall'
GROUP BY CUBE (team, build, metric) HAVING count(*) > 0
"""

TEAM_GOAL_RACE_SQL = f"""
WITH steps AS (
    SELECT team, lower(skill_name) AS skill, rsn, s.id, s.created_date, {delta_sql("exp")} AS step
    FROM skilling s JOIN players p ON p.id = player_id WHERE team IS NOT NULL AND {FOCUS_FILTER}
    WINDOW series AS (PARTITION BY player_id, skill_name ORDER BY s.created_date, s.id)
), races AS (
    SELECT team, skill, sum(step)::BIGINT AS total_gain,
           min(created_date) FILTER (so_far >= 250000) AS reached_at,
           first(rsn ORDER BY created_date, id) FILTER (so_far >= 250000) AS finisher
    FROM (SELECT *, sum(step) OVER (PARTITION BY team, skill ORDER BY created_date, id) AS so_far
          FROM steps)
    GROUP BY ALL
)
SELECT *, CASE WHEN reached_at IS NOT NULL
               THEN rank() OVER (PARTITION BY skill ORDER BY reached_at NULLS LAST) END AS place
FROM races
"""

DAILY_TEAM_RANKS_SQL = f"""
WITH steps AS (
    SELECT team, b.created_date::DATE AS day, {delta_sql("kills")} AS step
    FROM bossing b JOIN players p ON p.id = player_id WHERE team IS NOT NULL
    WINDOW series AS (PARTITION BY player_id, boss_name ORDER BY b.created_date, b.id)
), calendar AS (
    SELECT team, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM steps))::DATE
           AS day
    FROM (SELECT DISTINCT team FROM steps)
), totals AS (
    SELECT team, day, coalesce(sum(step), 0)::BIGINT AS day_gain,
           sum(day_gain) OVER (PARTITION BY team ORDER BY day)::BIGINT AS total_gain
    FROM calendar LEFT JOIN steps USING (team, day) GROUP BY team, day
)
SELECT *, lag(place) OVER (PARTITION BY team ORDER BY day) - place AS places_gained
FROM (SELECT *, rank() OVER (PARTITION BY day ORDER BY total_gain DESC) AS place FROM totals)
"""

LEADERBOARDS_SQL = f"""
WITH {GAINS_CTES}
SELECT family, metric, row_number() OVER board AS place, rsn, team, gain,
       first_value(gain) OVER board - gain AS behind_leader
FROM gains JOIN players ON id = player_id WHERE gain > 0
WINDOW board AS (PARTITION BY family, metric ORDER BY gain DESC, rsn) QUALIFY place <= 10
"""

DAILY_TOTALS_SQL = """
WITH polled AS (
    SELECT player_id, created_date::DATE AS day, count(*) AS readings,
           last(ehp ORDER BY created_date, id) AS ehp
    FROM player_stats WHERE ehp IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT player_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM polled GROUP BY player_id
), filled AS (
    SELECT player_id, day, coalesce(readings, 0) AS readings,
           last_value(ehp IGNORE NULLS) OVER (PARTITION BY player_id ORDER BY day) AS ehp
    FROM calendar LEFT JOIN polled USING (player_id, day)
)
SELECT *, ehp - lag(ehp) OVER days AS day_gain, ehp - lag(ehp, 7) OVER days AS week_gain
FROM filled WINDOW days AS (PARTITION BY player_id ORDER BY day)
"""

ACTIVITY_STREAKS_SQL = f"""
WITH active AS (
    SELECT player_id, day, sum(step) AS gain,
           day - row_number() OVER (PARTITION BY player_id ORDER BY day)::INT AS streak
    FROM (SELECT player_id, created_date::DATE AS day, {delta_sql("exp")} AS step
          FROM skilling WHERE skill_name = 'Overall'
          WINDOW series AS (PARTITION BY player_id ORDER BY created_date, id))
    GROUP BY player_id, day HAVING sum(step) > 0
)
SELECT player_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       sum(gain)::BIGINT AS gain,
       row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, min(day)) = 1 AS is_longest
FROM active GROUP BY player_id, streak
"""

RANK_MOVEMENT_SQL = """
SELECT rsn, skill_name, first(rank ORDER BY s.created_date, s.id) AS first_rank,
       last(rank ORDER BY s.created_date, s.id) AS last_rank, min(rank) AS best_rank,
       first(s.created_date ORDER BY rank, s.created_date) AS best_at, first_rank - last_rank AS climbed
FROM skilling s JOIN players p ON p.id = player_id WHERE rank >= 1 GROUP BY p.id, rsn, skill_name
"""

COMPETITION_GAINS_SQL = f"""
WITH {ENTRANTS_CTES}, latest AS (
    SELECT doc_seq, (body ->> 'starts_at')::TIMESTAMP AS starts_at,
           coalesce((body ->> 'ends_at')::TIMESTAMP, 'infinity') AS ends_at
    FROM lists WHERE reason IS NULL QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY competition_id)
), entered AS (
    SELECT * FROM entrants JOIN latest USING (doc_seq) WHERE rsn IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY doc_seq, rsn)
)
SELECT competition_id, rsn, e.team,
       coalesce(last(exp ORDER BY s.created_date, s.id) FILTER (s.created_date <= starts_at),
                first(exp ORDER BY s.created_date, s.id)) AS start_exp,
       last(exp ORDER BY s.created_date, s.id) AS end_exp, end_exp - start_exp AS gain
FROM entered e LEFT JOIN players p USING (rsn)
LEFT JOIN skilling s
    ON player_id = p.id AND skill_name = 'Overall' AND exp >= 0 AND s.created_date <= ends_at
GROUP BY competition_id, rsn, e.team
"""

COMPETITION_STANDINGS_SQL = f"""
SELECT competition_id, team, count(*) AS entrants, count(g.gain) AS measured,
       coalesce(sum(g.gain), 0)::BIGINT AS gain,
       rank() OVER (PARTITION BY competition_id ORDER BY coalesce(sum(g.gain), 0) DESC) AS place
FROM ({COMPETITION_GAINS_SQL}) g WHERE team IS NOT NULL GROUP BY competition_id, team
"""

MEMBERSHIP_HISTORY_SQL = f"""
WITH {ENTRANTS_CTES}, sequenced AS (
    SELECT doc_seq, lag(doc_seq) OVER fetches AS previous_seq, lead(doc_seq) OVER fetches AS next_seq,
           lead(fetched_at) OVER fetches AS next_time
    FROM lists WHERE reason IS NULL WINDOW fetches AS (PARTITION BY competition_id ORDER BY doc_seq)
), listed AS (
    SELECT * FROM entrants JOIN sequenced USING (doc_seq) WHERE rsn IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY doc_seq, rsn)
), spells AS (
    SELECT *, max(if(continues, NULL, doc_seq))
                  OVER (PARTITION BY competition_id, rsn ORDER BY doc_seq) AS from_seq
    FROM (SELECT *, EXISTS (FROM listed b WHERE b.doc_seq = a.previous_seq AND b.rsn = a.rsn
                                            AND b.team IS NOT DISTINCT FROM a.team) AS continues
          FROM listed a)
)
SELECT competition_id, rsn, from_seq, team, count(*) AS documents,
       first(fetched_at ORDER BY doc_seq) AS from_time, last(next_seq ORDER BY doc_seq) AS to_seq,
       last(next_time ORDER BY doc_seq) AS to_time
FROM spells GROUP BY ALL
"""

# Connected components: given `members(node, grp)` and `nodes(node)`, map each node to its smallest reachable node.
_COMPONENTS = """
links AS (
    SELECT DISTINCT unnest([node, hub]) AS a, unnest([hub, node]) AS b
    FROM (SELECT node, min(node) OVER (PARTITION BY grp) AS hub FROM members)
), reach(node, origin) AS (
    SELECT node, node FROM nodes WHERE node NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT b, origin FROM reach JOIN links ON a = node AND b > origin
), components AS (SELECT node, min(origin) AS root FROM reach GROUP BY node)"""

COMMUNITIES_SQL = f"""
WITH RECURSIVE {ENTRANTS_CTES}, nodes AS (
    SELECT rsn AS node, count(DISTINCT competition_id) AS competitions
    FROM entrants WHERE rsn IS NOT NULL GROUP BY rsn
), members AS (
    SELECT rsn AS node, (competition_id, team) AS grp FROM entrants WHERE rsn IS NOT NULL AND team != ''
), {_COMPONENTS}
SELECT node AS rsn, root AS community, count(*) OVER (PARTITION BY root) AS members, competitions
FROM components JOIN nodes USING (node)
"""

LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT id AS node, rsn FROM players), members AS (
    SELECT node, (snapshot_date, ehp, ehb) AS grp FROM player_stats JOIN nodes ON node = player_id
    WHERE snapshot_date IS NOT NULL AND ehp > 0 AND ehb IS NOT NULL
), {_COMPONENTS}
SELECT node AS player_id, rsn, root AS account_id, count(*) OVER (PARTITION BY root) AS names,
       arg_max(rsn, node) OVER (PARTITION BY root) AS current_rsn
FROM components JOIN nodes USING (node)
"""

ACCOUNT_PROGRESS_SQL = f"""
WITH pooled AS (
    SELECT s.*, account_id,
           count(DISTINCT player_id) OVER (PARTITION BY account_id, skill_name) AS names
    FROM skilling s JOIN ({LINKED_ACCOUNTS_SQL}) USING (player_id)
)
SELECT account_id, skill_name, names, exp, cumulative_exp
FROM ({progress_sql("pooled", "account_id, skill_name", "exp")})
"""

NAME_COLLISIONS_SQL = r"""
SELECT id, rsn, name_key, count(*) OVER (PARTITION BY name_key) AS spellings,
       first_value(id) OVER same AS first_id,
       team IS NOT DISTINCT FROM first_value(team) OVER same AS same_team
FROM (SELECT *, trim(regexp_replace(lower(rsn), '[ \x{A0}_-]+', ' ', 'g'), ' ') AS name_key FROM players)
WINDOW same AS (PARTITION BY name_key ORDER BY id) QUALIFY spellings > 1
"""

HEAVILY_POLLED_SQL = """
SELECT day, player_id, count(*) AS polls, sum(count(*)) OVER (PARTITION BY day)::BIGINT AS day_polls
FROM (SELECT created_date::DATE AS day, player_id FROM player_stats)
GROUP BY day, player_id QUALIFY polls * 50 >= day_polls
"""

TILE_BOARD_SQL = f"""
WITH {GAINS_CTES}, {ENTRANTS_CTES}, latest AS (
    SELECT doc_seq, coalesce((body ->> 'starts_at')::TIMESTAMP, '-infinity') AS starts_at,
           coalesce((body ->> 'ends_at')::TIMESTAMP, 'infinity') AS ends_at
    FROM lists WHERE reason IS NULL QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY competition_id)
), members AS (
    SELECT competition_id, rsn, team, starts_at, ends_at FROM entrants JOIN latest USING (doc_seq)
    WHERE rsn IS NOT NULL QUALIFY position = min(position) OVER (PARTITION BY doc_seq, rsn) AND team IS NOT NULL
), steps AS (
    SELECT *, {delta_sql("amount")} AS step FROM readings
    WINDOW series AS (PARTITION BY player_id, family, metric ORDER BY created_date, id)
), running AS (
    SELECT t.*, m.team, step, s.created_date,
           sum(step) OVER (PARTITION BY competition_id, m.team, board_row, board_column
                           ORDER BY s.created_date) AS total
    FROM (SELECT DISTINCT * FROM tiles) t JOIN members m USING (competition_id) LEFT JOIN players p USING (rsn)
    LEFT JOIN steps s ON player_id = p.id AND s.family = t.family AND s.metric = t.metric
                     AND s.created_date > starts_at AND s.created_date <= ends_at
), scored AS (
    SELECT competition_id, team, board_row, board_column, family, metric, goal,
           coalesce(sum(step), 0)::BIGINT AS gain, min(created_date) FILTER (total >= goal) AS completed_at
    FROM running GROUP BY ALL
), sides AS (
    SELECT competition_id, max(greatest(board_row, board_column)) AS side FROM tiles GROUP BY ALL
), full_lines AS (
    SELECT competition_id, team, kind
    FROM (SELECT *, unnest(['row', 'column', 'diagonal', 'diagonal']) AS kind,
                 unnest([board_row, board_column, if(board_row = board_column, 1, NULL),
                         if(board_row + board_column = side + 1, 2, NULL)]) AS line
          FROM scored JOIN sides USING (competition_id)
          WHERE completed_at IS NOT NULL AND least(board_row, board_column) >= 1)
    WHERE line IS NOT NULL GROUP BY competition_id, team, kind, line, side HAVING count(*) = side
)
SELECT scored.*, count(*) FILTER (kind = 'row') AS full_rows, count(*) FILTER (kind = 'column') AS full_columns,
       count(*) FILTER (kind = 'diagonal') AS full_diagonals
FROM scored LEFT JOIN full_lines USING (competition_id, team) GROUP BY ALL
"""
