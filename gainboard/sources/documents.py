"""Read, parse and validate landed responses from the statistics service.

A document is an envelope (`doc_seq`, request parameters, `fetched_at`, `error`) around the response
text in `payload`. Rows with the same `doc_seq` are duplicate deliveries of one document.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.functions.times import EXACT_JSON_TIMES
from gainboard.schema import COMPETITION_DOCS, PLAYER_DOCS, Table

# The `error` value for a landed line that can't be parsed as an envelope.
UNREADABLE_LINE = "unreadable_line"

_STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "rejected"}


@dataclass(frozen=True)
class DocumentKind:
    """The envelope and payload schemas for one response type."""

    name: str
    envelope: Table
    body: str
    """The SQL type of the payload. Timestamps stay strings so that a malformed one doesn't affect other fields."""
    content: str
    """The path of the payload field that must be non-null for the document to be valid."""


COMPETITION = DocumentKind(
    "competition",
    COMPETITION_DOCS,
    body="""STRUCT<
        title: STRING, starts_at: STRING, ends_at: STRING,
        participations: ARRAY<STRUCT<participation: STRUCT<
            player: STRUCT<display_name: STRING, build: STRING>,
            data: STRUCT<team_name: STRING>>>>>""",
    content="participations",
)
PLAYER = DocumentKind(
    "player",
    PLAYER_DOCS,
    body="""STRUCT<
        player: STRUCT<ehb: DOUBLE, ehp: DOUBLE>,
        latest_snapshot: STRUCT<created_at: STRING, data: STRUCT<
            skills: MAP<STRING, STRUCT<experience: BIGINT, ehp: DOUBLE, rank: BIGINT>>,
            bosses: MAP<STRING, STRUCT<kills: BIGINT, ehb: DOUBLE, rank: BIGINT>>,
            activities: MAP<STRING, STRUCT<score: BIGINT, rank: BIGINT>>>>>""",
    content="latest_snapshot.data",
)
DOCUMENT_KINDS = (COMPETITION, PLAYER)


def land_documents(documents_df: DataFrame, folder: str) -> None:
    """Append documents to a landing folder as JSON Lines."""
    documents_df.write.mode("append").options(**EXACT_JSON_TIMES).json(folder)


def read_landed(spark: SparkSession, folder: str, kind: DocumentKind) -> DataFrame:
    """Read envelopes from the JSON Lines files in a folder and its subfolders."""
    return _parse_envelopes(spark.read.text(folder, recursiveFileLookup=True), kind)


def read_landed_stream(
    spark: SparkSession,
    folder: str,
    kind: DocumentKind,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream envelopes from the JSON Lines files in a folder and its subfolders."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _parse_envelopes(reader.text(folder), kind)


def _parse_envelopes(lines_df: DataFrame, kind: DocumentKind) -> DataFrame:
    """Parse each line with the envelope schema. The payload may be a JSON object or a JSON-encoded string.

    A malformed line is kept as the payload of a failed document. Its `doc_seq` is a negative
    hash of its text, so it is quarantined only once, even if it is read again.
    """
    parsed = F.from_json("value", f"{kind.envelope.ddl}, rejected STRING", _STRICT_JSON)
    fallback_exprs = {
        "doc_seq": "xxhash64(value) | shiftleft(1L, 63)",
        "error": f"'{UNREADABLE_LINE}'",
        "payload": "value",
    }
    is_valid = "line.rejected IS NULL AND line.doc_seq IS NOT NULL"
    return (
        lines_df.where("trim(value) != ''")
        .select("value", F.explode(F.array(parsed)).alias("line"))
        .selectExpr(
            *(
                f"if({is_valid}, line.{name}, {fallback_exprs.get(name, 'NULL')}) AS {name}"
                for name in kind.envelope.columns
            )
        )
    )


def deduplicate_documents(documents_df: DataFrame) -> DataFrame:
    """Deduplicate by `doc_seq` and count `deliveries`. Duplicates are partially aggregated before the shuffle."""
    first_exprs = [
        f"first(`{name}`) AS `{name}`"
        for name in documents_df.columns
        if name != "doc_seq"
    ]
    return documents_df.groupBy("doc_seq").agg(
        *map(F.expr, [*first_exprs, "count(*) AS deliveries"])
    )


def parse_documents(documents_df: DataFrame, kind: DocumentKind) -> DataFrame:
    """Add the parsed `body` and a rejection `reason`, which is null for valid documents.

    The reasons, in order of precedence, are `unreadable_line`, `fetch_error`,
    `no_payload`, `bad_json` (not exactly one valid JSON object) and `no_content`.
    """
    # Spark's parser stops after the first value and returns partial results for malformed JSON. Wrap the payload
    # in an array followed by a random sentinel, which is the second element only after one complete value.
    sentinel = f"end_{uuid.uuid4().hex}"
    json_array = (
        f"""concat('[', if(error IS NULL, payload, NULL), ',{{"{sentinel}":true}}]')"""
    )
    wrapped_json = F.expr(f"""concat('{{"{sentinel}":', {json_array}, '}}')""")
    schema = f"{sentinel} ARRAY<{kind.body.replace('<', f'<{sentinel}: BOOLEAN,', 1)}>, rejected STRING"
    body = f"get(parsed.{sentinel}, 0)"
    # A corrupt record may be valid JSON with a type mismatch, so reparse only those records.
    is_object = f"""
        if(parsed.rejected IS NULL,
           get(parsed.{sentinel}, 1).{sentinel} AND {body} IS NOT NULL,
           try_variant_get(try_parse_json({json_array}), '$[1].{sentinel}', 'boolean')
               AND json_object_keys(payload) IS NOT NULL)"""
    reason = f"""
        CASE WHEN error = '{UNREADABLE_LINE}' AND doc_seq < 0 THEN '{UNREADABLE_LINE}'
             WHEN error IS NOT NULL THEN 'fetch_error'
             WHEN coalesce(payload, '') = '' THEN 'no_payload'
             WHEN {is_object} IS NOT TRUE THEN 'bad_json'
             WHEN {body}.{kind.content} IS NULL THEN 'no_content'
        END"""
    # The generator blocks predicate pushdown, which would otherwise reparse the payload for each filter.
    parsed = F.explode(F.array(F.from_json(wrapped_json, schema, _STRICT_JSON)))
    return documents_df.select("*", parsed.alias("parsed")).select(
        *documents_df.columns,
        F.expr(body).dropFields(sentinel).alias("body"),
        F.expr(reason).alias("reason"),
    )


def validate_fetches(documents_df: DataFrame) -> DataFrame:
    """Validate player documents, adding the rejection `reason` and dropping the payload.

    This only validates the JSON, which is over twice as fast as parsing the full body.
    """
    minimal_kind = replace(
        PLAYER, body="STRUCT<latest_snapshot: STRUCT<data: STRUCT<>>>"
    )
    return parse_documents(documents_df, minimal_kind).drop("payload", "body")


def split_failed(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed documents into valid and failed DataFrames. Failed documents keep their raw payload."""
    valid_df = parsed_df.where("reason IS NULL").drop("reason", "error", "payload")
    return valid_df, parsed_df.where("reason IS NOT NULL").drop("body")


def get_valid_documents(documents_df: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return the deduplicated valid documents with their parsed `body`."""
    return split_failed(parse_documents(deduplicate_documents(documents_df), kind))[0]
