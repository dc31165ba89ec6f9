"""Tests for reading landed files and validating payloads. All documents are synthetic; many are malformed."""

from __future__ import annotations

import json

import pytest

from gainboard.plans.ingest import SECTIONS, build_history_rows, read_player_documents
from gainboard.plans.roster import read_competitions
from gainboard.schema import COMPETITION_DOCS, HISTORY_TABLES, PLAYER_DOCS
from gainboard.sources.documents import (
    COMPETITION,
    PLAYER,
    validate_fetches,
    land_documents,
    parse_documents,
    read_landed,
)
from gainboard.sources.scratch import materialize
from gainboard.sources.tables import scan_table
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.datasets import (
    make_competition_payload,
    make_dataframe,
    march_datetime,
    make_player_payload,
)

VALID_PAYLOAD = make_player_payload(march_datetime(2), skills={"overall": 150})
EXPECTED_REJECTION_REASONS = {
    VALID_PAYLOAD: None,
    f" \t{VALID_PAYLOAD}\n": None,
    '{"latest_snapshot": {"data": {}}}': None,
    '{"whole": false, "latest_snapshot": {"created_at": "soon", "data": {"skills": null}}}': None,
    VALID_PAYLOAD.replace("2.25", '"many"'): None,
    "": "no_payload",
    " ": "bad_json",
    "null": "bad_json",
    f"[{VALID_PAYLOAD}]": "bad_json",
    VALID_PAYLOAD[:-1]: "bad_json",
    VALID_PAYLOAD + "}": "bad_json",
    VALID_PAYLOAD + " and more": "bad_json",
    VALID_PAYLOAD.replace('"', "'"): "bad_json",
    VALID_PAYLOAD.replace("150", "15 0"): "bad_json",
    VALID_PAYLOAD.replace("11}", "11,}"): "bad_json",
    "<html></html>": "bad_json",
    "{}": "no_content",
    '{"latest_snapshot": {"data": null}}': "no_content",
    '{"latest_snapshot": {"data": []}}': "no_content",
    '{"latest_snapshot": "none"}': "no_content",
}


def test_parsing_and_validation_return_same_rejection_reasons(spark):
    documents = make_dataframe(
        spark,
        PLAYER_DOCS,
        [dict(doc_seq=n, payload=p) for n, p in enumerate(EXPECTED_REJECTION_REASONS)],
    )
    for validated_df in (
        parse_documents(documents, PLAYER),
        validate_fetches(documents),
    ):
        reasons = [row.reason for row in validated_df.orderBy("doc_seq").collect()]
        assert (
            dict(zip(EXPECTED_REJECTION_REASONS, reasons, strict=True))
            == EXPECTED_REJECTION_REASONS
        )


@pytest.mark.parametrize(
    ("kind", "good"),
    [
        (PLAYER, VALID_PAYLOAD),
        (COMPETITION, make_competition_payload(("Ada", "Red", "main"))),
    ],
    ids=["poll", "list"],
)
def test_rejects_payloads_with_leading_or_trailing_content(spark, kind, good):
    mistyped = good.replace("2.25", '"many"').replace('{"team_name": "Red"}', "7")
    suffixes = [
        ',"x":1',
        ',"whole":true} junk',
        ",1]",
        ",{}",
        ",null",
        "]}",
        '],"x":[{}',
        f",{good}",
        "",
    ]
    payloads = [
        prefix + body + suffix
        for prefix in ('null],"x":[', "")
        for suffix in suffixes
        for body in (good, mistyped)
    ]
    documents = make_dataframe(
        spark,
        kind.envelope,
        [dict(doc_seq=n, payload=p) for n, p in enumerate(payloads)],
    )
    reasons = [
        row.reason
        for row in parse_documents(documents, kind).orderBy("doc_seq").collect()
    ]
    assert reasons == ["bad_json"] * (len(payloads) - 2) + [None, None]


def test_payload_is_parsed_once_regardless_of_filters(spark, awkward_dir):
    parsed_df = parse_documents(scan_table(spark, awkward_dir, PLAYER_DOCS), PLAYER)
    valid_df = parsed_df.where("reason IS NULL AND body.player.ehp > 0").select(
        "body.player.*"
    )
    assert get_physical_plan(valid_df).count("from_json") == 1


def test_landed_documents_round_trip(spark, awkward_dir, tmp_path):
    documents = scan_table(spark, awkward_dir, PLAYER_DOCS)
    land_documents(documents, str(tmp_path / "player_docs"))
    assert_same_rows(
        collect_rows(scan_table(spark, str(tmp_path), PLAYER_DOCS)),
        collect_rows(documents),
    )


def test_preserves_malformed_lines_without_failing_the_read(spark, tmp_path):
    nested_doc = {
        "doc_seq": 1,
        "rsn": "Ada",
        "fetched_at": "2025-03-02T12:00:00",
        "payload": json.loads(VALID_PAYLOAD),
    }
    malformed_lines = ['{"doc_seq": 2, "rsn": "cut sho', '{"rsn": "no number"}']
    (tmp_path / "polls.jsonl").write_text(
        "\n".join([malformed_lines[0], json.dumps(nested_doc), "", malformed_lines[1]])
    )

    assert collect_rows(read_player_documents(spark, str(tmp_path))) == [
        (1, "Ada", march_datetime(2.5), march_datetime(2), 2.25, 1.5, 1, 0, 0, 150)
    ]
    parsed_df = parse_documents(read_landed(spark, str(tmp_path), PLAYER), PLAYER)
    rejected_df = parsed_df.where("reason = 'unreadable_line'").select("payload")
    assert_same_rows(collect_rows(rejected_df), [(line,) for line in malformed_lines])


def test_filters_participants_by_competition_id(spark, tmp_path):
    payload = make_competition_payload(
        ("Ada", "Red", "glass_cannon"), (None, None, None), ("Ada", "Blue", "tier2x")
    )
    documents = [
        dict(doc_seq=1, competition_id=7, payload=payload),
        dict(doc_seq=1, competition_id=7, payload=payload),
        dict(
            doc_seq=2,
            competition_id=8,
            payload=make_competition_payload(("Bo", "Red", "main")),
        ),
    ]
    land_documents(make_dataframe(spark, COMPETITION_DOCS, documents), str(tmp_path))
    assert read_competitions(spark, str(tmp_path)).count() == 4
    assert_same_rows(
        collect_rows(read_competitions(spark, str(tmp_path), competition_id=7)),
        [
            (1, 1, 7, None, "Ada", "Red", "GlassCannon"),
            (1, 2, 7, None, None, None, None),
            (1, 3, 7, None, "Ada", "Blue", "Tier2X"),
        ],
    )


def test_each_history_table_reads_and_shuffles_only_its_own_sections(
    at_scale, sample_data
):
    parsed_df = parse_documents(
        scan_table(at_scale, str(sample_data / "sf0.001"), PLAYER_DOCS), PLAYER
    )
    documents = materialize(
        parsed_df.selectExpr(
            "doc_seq", "body", "1L AS player_id", "fetched_at AS created_date"
        )
    )
    offsets = at_scale.range(9).selectExpr(
        "id AS doc_seq", *(f"id AS {t.name}_before" for t in HISTORY_TABLES)
    )

    def get_scanned_sections(table) -> set[str]:
        plan = (
            build_history_rows(documents, offsets, table, last_id=0)
            ._jdf.queryExecution()
            .sparkPlan()
        )
        scan_schema = plan.collectLeaves().head().schema().catalogString()
        return {section for section in SECTIONS if f"{section}:" in scan_schema}

    assert {table.name: get_scanned_sections(table) for table in HISTORY_TABLES} == {
        "skilling": {"skills"},
        "bossing": {"bosses", "activities"},
        "clues": {"activities"},
        "player_stats": set(),
    }
