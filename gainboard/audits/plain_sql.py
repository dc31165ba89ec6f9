"""Reference DuckDB queries that the tests use to verify the audit results."""

from __future__ import annotations

from gainboard.analytics.plain_sql import TEAM_STANDINGS_SQL
from gainboard.operators.plain_sql import ENTRIES_CTES, GAINS_CTES, delta_sql
from gainboard.plans.plain_sql import DEDUPLICATED_SNAPSHOTS_SQL

_HISTORY = """
history AS (
    SELECT 'skilling' AS table_name, id, player_id, skill_name AS metric, exp AS amount,
           exp::DOUBLE AS counter, snapshot_date, created_date FROM skilling
    UNION ALL SELECT 'bossing', id, player_id, boss_name, kills, kills, snapshot_date, created_date
              FROM bossing
    UNION ALL SELECT 'clues', id, player_id, clue_type, clue_completions, clue_completions,
                     snapshot_date, created_date FROM clues
    UNION ALL SELECT 'player_stats', id, player_id, '', NULL, ehp, snapshot_date, created_date
              FROM player_stats
)"""

STALE_PLAYERS_SQL = """
SELECT * FROM (
    SELECT rsn, team, CASE WHEN last_polled IS NULL THEN 'never_read'
                           WHEN last_polled < cutoff THEN 'not_polled'
                           WHEN coalesce(last_snapshot < cutoff, true) THEN 'not_refreshed'
                      END AS status, last_polled, last_snapshot
    FROM (SELECT rsn, team, max(s.created_date) AS last_polled, max(snapshot_date) AS last_snapshot,
                 (SELECT max(created_date) - INTERVAL 72 HOURS FROM player_stats) AS cutoff
          FROM players p LEFT JOIN player_stats s ON p.id = player_id GROUP BY p.id, rsn, team)
) WHERE status IS NOT NULL
"""

RETRY_LIST_SQL = f"""
WITH {ENTRIES_CTES}, fetches AS (
    SELECT *, max(doc_seq) FILTER (reason IS NULL) OVER (PARTITION BY rsn) AS last_good_seq
    FROM polls WHERE rsn IS NOT NULL
)
SELECT rsn, id AS player_id, count(*) AS failures, min(doc_seq) AS first_failed_seq,
       last(error ORDER BY doc_seq) AS last_error, last_good_seq
FROM fetches LEFT JOIN players USING (rsn) WHERE coalesce(doc_seq > last_good_seq, true) GROUP BY ALL
"""

INTEGRITY_SQL = f"""
WITH {_HISTORY}, flagged AS (
    SELECT *, player_id NOT IN (SELECT id FROM players) AS is_unknown,
           id > min(id) OVER (PARTITION BY table_name, player_id, metric, created_date) AS is_tied,
           id > min(id) OVER (PARTITION BY table_name, player_id, metric, snapshot_date) AS is_repeat,
           created_date < max(created_date)
               OVER (PARTITION BY table_name, player_id, metric ORDER BY id) AS is_late
    FROM history
)
SELECT table_name, count(id) AS row_count, count(id) FILTER (is_unknown) AS unknown_player,
       count(id) - count(metric) AS null_metric, count(id) - count(counter) AS null_counter,
       count(id) FILTER (counter < 0) AS negative_counter,
       count(id) - count(snapshot_date) AS null_snapshot_date, count(id) FILTER (is_tied) AS tied,
       count(id) FILTER (is_late) AS late, count(snapshot_date) FILTER (is_repeat) AS repeated_snapshot
FROM (SELECT unnest(['skilling', 'bossing', 'clues', 'player_stats']) AS table_name)
LEFT JOIN flagged USING (table_name) GROUP BY ALL
"""

HISTORY_CHECKSUMS_SQL = f"""
WITH {_HISTORY}
SELECT table_name, player_id, rsn, count(*) AS row_count, max(h.id) AS max_id,
       max(h.created_date) AS last_created, sum(amount)::BIGINT AS amount_sum
FROM history h LEFT JOIN players p ON p.id = player_id GROUP BY ALL
"""

INCOMPLETE_SNAPSHOTS_SQL = f"""
WITH {_HISTORY}
SELECT player_id, snapshot_date, count(*) FILTER (table_name = 'skilling') AS skill_rows,
       count(*) FILTER (table_name = 'bossing') AS boss_rows,
       count(*) FILTER (table_name = 'clues') AS clue_rows,
       count(*) FILTER (table_name = 'player_stats') AS stats_rows, min(created_date) AS first_created
FROM history WHERE snapshot_date IS NOT NULL GROUP BY ALL HAVING count(DISTINCT table_name) < 4
"""

OVERALL_MISMATCHES_SQL = """
WITH kept AS (
    SELECT *, lower(skill_name) = 'overall' AS is_total FROM skilling WHERE snapshot_date IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY player_id, snapshot_date, lower(skill_name))
)
SELECT player_id, snapshot_date, max(exp) FILTER (is_total) AS overall_exp,
       coalesce(sum(exp) FILTER (NOT is_total AND exp >= 0), 0)::BIGINT AS skills_exp,
       overall_exp - skills_exp AS difference, count(*) FILTER (NOT is_total) AS skills,
       count(*) FILTER (NOT is_total AND (exp IS NULL OR exp < 0)) AS unusable
FROM kept GROUP BY player_id, snapshot_date HAVING overall_exp >= 0 AND difference != 0
"""

COUNTER_REGRESSIONS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER series AS n, lag(exp) OVER series AS previous_exp,
           lag(snapshot_date) OVER series AS previous_date
    FROM skilling WHERE exp >= 0
    WINDOW series AS (PARTITION BY player_id, skill_name ORDER BY created_date, id)
)
SELECT id, player_id, skill_name, created_date, exp, previous_exp,
       CASE WHEN snapshot_date IS NULL OR previous_date IS NULL THEN 'unknown'
            WHEN snapshot_date < previous_date THEN 'older_snapshot' ELSE 'rollback' END AS cause,
       (SELECT min(r.created_date) FROM ranked r
        WHERE r.player_id = f.player_id AND r.skill_name = f.skill_name
          AND r.n > f.n AND r.exp >= f.previous_exp) AS recovered_at
FROM ranked f WHERE exp < previous_exp
"""

GAIN_RECONCILIATION_SQL = f"""
WITH steps AS (
    SELECT *, row_number() OVER series AS n, {delta_sql("kills")} AS step FROM bossing
    WINDOW series AS (PARTITION BY player_id, boss_name ORDER BY created_date, id)
)
SELECT rsn, boss_name, sum(step)::BIGINT AS reported_gain,
       coalesce(arg_max(kills, n) FILTER (kills >= 0) - arg_min(kills, n) FILTER (kills >= 0), 0)
           AS ranked_gain,
       coalesce(arg_max(kills, n) - arg_min(kills, n) - reported_gain, 0) AS lost_in_gaps,
       reported_gain + lost_in_gaps - ranked_gain AS from_unranked
FROM steps JOIN players p ON p.id = player_id
GROUP BY p.id, rsn, boss_name HAVING lost_in_gaps != 0 OR from_unranked != 0
"""

IMPLIED_RATES_SQL = f"""
WITH {GAINS_CTES}, moves AS (
    SELECT family, metric, {delta_sql("amount")} AS rise, {delta_sql("hours")} AS time_rise,
           rise > 0 AND time_rise > 0 AND lag(amount) OVER series >= 0 AS is_step
    FROM readings WHERE family != 'clue'
    WINDOW series AS (PARTITION BY player_id, family, metric ORDER BY created_date, id)
)
SELECT family, metric, count(*) FILTER (is_step) AS steps,
       sum(rise) FILTER (is_step) / sum(time_rise) FILTER (is_step) AS implied_rate, rate AS kept_rate,
       CASE WHEN rate IS NULL OR rate = 0 THEN 'no_rate' WHEN steps = 0 THEN 'no_evidence'
            WHEN abs(rate - implied_rate) > 0.1 * implied_rate THEN 'outdated' ELSE 'ok' END AS status
FROM moves LEFT JOIN kept_rates USING (family, metric) GROUP BY family, metric, rate
"""

MISSING_RATES_SQL = f"""
WITH {GAINS_CTES}, terms AS (
    SELECT *, gain / nullif(rate, 0) AS hours FROM gains LEFT JOIN kept_rates USING (family, metric)
    WHERE scored AND player_id IN (SELECT id FROM players)
), restorable AS (
    SELECT player_id, family, coalesce(sum(hours), 0) AS other_hours FROM terms
    GROUP BY ALL HAVING count(*) - count(hours) = 1
)
SELECT family, metric, count(*) AS void_scores, count(other_hours) AS restorable_scores,
       coalesce(sum(other_hours), 0) AS restorable_hours
FROM terms LEFT JOIN restorable USING (player_id, family) WHERE hours IS NULL GROUP BY ALL
"""

STANDINGS_AT_IMPLIED_RATES_SQL = f"""
WITH implied AS (SELECT family, metric, implied_rate AS rate FROM ({IMPLIED_RATES_SQL}) WHERE steps > 0)
SELECT team, a.hours, a.place, b.hours AS implied_hours, b.place AS implied_place,
       a.place - b.place AS places_gained
FROM ({TEAM_STANDINGS_SQL}) a
JOIN (WITH rates AS (FROM implied UNION ALL FROM rates ANTI JOIN implied USING (family, metric))
      FROM ({TEAM_STANDINGS_SQL})) b USING (team)
"""

IMPLAUSIBLE_GAINS_SQL = f"""
WITH {GAINS_CTES}
SELECT rsn, team, skill_name, previous_date AS from_time, snapshot_date AS to_time,
       exp - previous_exp AS gain,
       (epoch_us(snapshot_date) - epoch_us(previous_date)) / 3.6e9 AS elapsed_hours,
       gain / rate AS efficient_hours
FROM ({DEDUPLICATED_SNAPSHOTS_SQL}) JOIN players p ON p.id = player_id
JOIN kept_rates ON family = 'skill' AND metric = skill_name AND rate > 0
WHERE efficient_hours > 2 * elapsed_hours
"""
