from __future__ import annotations

import pytest
from gainboard.llm.__main__ import main
from gainboard.llm.queries import read_table
from gainboard.llm.steps import store
from tests.llm.corpus import collect_by_id, documents, generate_text


def test_job_runs_from_cli(spark, tmp_path, monkeypatch):
    documents(spark, [generate_text(0, 60), "too short"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr("gainboard.llm.__main__.get_spark", lambda: spark)
    main(
        [
            "quality_verdicts",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/verdicts",
        ]
    )
    verdicts = collect_by_id(spark.read.parquet(f"{tmp_path}/verdicts"))
    assert (verdicts[0].reason, verdicts[1].reason) == (None, "too_short")
