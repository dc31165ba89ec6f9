"""Shared DuckDB SQL fragments for the reference queries in each package's `plain_sql` module.

The reference queries define the expected results that the Spark jobs are tested against. They run
over views named after the tables, with NaN read as null. No job uses them.
"""

from __future__ import annotations


def delta_sql(value: str, window: str = "series") -> str:
    """Return SQL for the difference from the previous value in a named window, defaulting to 0."""
    return f"coalesce({value} - lag({value}) OVER {window}, 0)"


def title_case_sql(slug: str) -> str:
    """Return SQL that uppercases each letter not preceded by a letter and lowercases the rest."""
    return rf"""array_to_string(list_transform(range(1, length({slug}) + 1), lambda i:
        CASE WHEN i > 1 AND regexp_matches({slug}[i - 1], '\pL')
             THEN lower({slug}[i]) ELSE upper({slug}[i]) END), '')"""


def progress_sql(table: str, keys: str, *measures: str) -> str:
    """Return SQL for the latest row per series, with `delta_` and `cumulative_` columns per measure."""
    deltas = ", ".join(
        f"{delta_sql(measure)} AS delta_{measure}" for measure in measures
    )
    sums = ", ".join(
        f"sum(delta_{m}) OVER (PARTITION BY {keys})::{'DOUBLE' if m.startswith('eh') else 'BIGINT'}"
        f" AS cumulative_{m}"
        for m in measures
    )
    return f"""
        SELECT *, {sums}, count(*) OVER (PARTITION BY {keys}) AS readings
        FROM (SELECT *, {deltas} FROM {table}
              WINDOW series AS (PARTITION BY {keys} ORDER BY created_date, id))
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY created_date DESC, id DESC) = 1"""


FOCUS_FILTER = "lower(skill_name) IN ('firemaking', 'agility', 'mining', 'slayer')"

# Common table expressions: readings, gains, kept_rates and scores.
GAINS_CTES = f"""
readings AS (
    SELECT 'skill' AS family, id, player_id, skill_name AS metric, exp AS amount, ehp AS hours,
           created_date, NOT regexp_matches(skill_name, 'Overall|Hitpoints|Magic') AS scored
    FROM skilling
    UNION ALL
    SELECT 'boss', id, player_id, boss_name, kills, ehb, created_date,
           NOT regexp_matches(boss_name, 'Tempoross|Wintertodt|Zalcano|Guardians Of The Rift')
    FROM bossing
    UNION ALL
    SELECT 'clue', id, player_id, clue_type, clue_completions, NULL, created_date,
           NOT regexp_matches(clue_type, 'All|Beginner')
    FROM clues WHERE clue_type IS NOT NULL
), gains AS (
    SELECT player_id, family, metric, scored, sum(step)::BIGINT AS gain
    FROM (SELECT *, {delta_sql("amount")} AS step FROM readings
          WINDOW series AS (PARTITION BY player_id, family, metric ORDER BY created_date, id))
    GROUP BY ALL
), kept_rates AS (
    SELECT family, metric, max(rate) AS rate FROM rates GROUP BY ALL
), scores AS (
    SELECT player_id, family,
           CASE WHEN count(nullif(rate, 0)) = count(*) THEN sum(gain / rate) END AS hours
    FROM gains LEFT JOIN kept_rates USING (family, metric) WHERE scored GROUP BY ALL
)"""


def _validation_sql(table: str, content_path: str, json_type: str) -> str:
    return f"""
    SELECT *, CASE WHEN error IS NOT NULL THEN 'fetch_error'
                   WHEN payload IS NULL OR payload = '' THEN 'no_payload'
                   WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                   WHEN json_type(body, '{content_path}') IS DISTINCT FROM '{json_type}' THEN 'no_content'
              END AS reason,
           date_trunc('second', coalesce(fetched_at, TIMESTAMP '2025-04-02')) AS created_date
    FROM (SELECT *, try_cast(payload AS JSON) AS body
          FROM (SELECT *, count(*) AS deliveries FROM {table} GROUP BY ALL))"""


# Common table expressions: lists (deduplicated competition documents) and entrants.
ENTRANTS_CTES = f"""
lists AS ({_validation_sql("competition_docs", "$.participations", "ARRAY")}
), entrants AS (
    SELECT * EXCLUDE (entry), replace({title_case_sql("slug")}, '_', '') AS build
    FROM (SELECT *, entry ->> '$.participation.player.display_name' AS rsn,
                 entry ->> '$.participation.data.team_name' AS team,
                 entry ->> '$.participation.player.build' AS slug
          FROM (SELECT doc_seq, generate_subscripts(body -> '$.participations[*]', 1) AS position,
                       competition_id, fetched_at, created_date,
                       unnest(body -> '$.participations[*]') AS entry
                FROM lists WHERE reason IS NULL))
)"""

# Common table expressions: polls (deduplicated player documents) and the entries of their sections.
ENTRIES_CTES = f"""
polls AS (
    SELECT *, try_cast(body ->> '$.latest_snapshot.created_at' AS TIMESTAMP) AS snapshot_date
    FROM ({_validation_sql("player_docs", "$.latest_snapshot.data", "OBJECT")})
), entries AS (
    SELECT doc_seq, section, position, slug, replace({title_case_sql("slug")}, '_', ' ') AS label,
           (entry ->> counter)::BIGINT AS amount, (entry ->> 'ehp')::DOUBLE AS ehp,
           (entry ->> 'ehb')::DOUBLE AS ehb, (entry ->> 'rank')::BIGINT AS rank
    FROM (SELECT doc_seq, section, counter, unnest(json_keys(part)) AS slug,
                 generate_subscripts(json_keys(part), 1) AS position, unnest(part -> '$.*') AS entry
          FROM (SELECT *, json_extract(body, '$.latest_snapshot.data.' || section) AS part
                FROM (SELECT *, unnest(['skills', 'bosses', 'activities']) AS section,
                             unnest(['experience', 'kills', 'score']) AS counter
                      FROM polls WHERE reason IS NULL)))
)"""
