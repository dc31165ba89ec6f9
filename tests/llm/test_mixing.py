from __future__ import annotations

from collections import Counter

import pytest

from gainboard.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import documents, generate_text

# Number of documents per source. Document lengths cycle from 1 to 9 words.
COUNTS = {"B": 9, "a": 90, "b": 270, "é": 180, None: 351}


@pytest.fixture(scope="module")
def rows():
    sources = [source for source, count in COUNTS.items() for _ in range(count)]
    texts = [generate_text(n, 1 + n % 9) for n in range(len(sources))]
    return {"texts": [*texts, None, " "], "source": [*sources, "a", "a"]}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(either_session, rows):
    plan = plan_mix(documents(either_session, **rows), (5, 2, 1), volume=1.5).collect()
    # With a 6750-word budget and weights 5, 2, 1, 5, 2, three sources are capped and two split the remaining 3960.
    targets = {"B": 90, "a": 900, "b": 1320, "é": 1800, None: 2640}
    assert len(plan) == len(rows["texts"])
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == 5 * COUNTS[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == target
        epochs = target // (5 * COUNTS[source])
        assert {row.copies for row in source_rows if row.size} <= {
            epochs,
            min(epochs + 1, 2),
        }
    assert [row.copies for row in plan if not row.size] == [0, 0]


def test_mix_matches_plan_and_depends_on_seed_but_not_partitioning(spark, rows):
    docs = documents(spark, **rows)
    weights = {"a": 1, None: 1}
    planned = Counter(
        {row.doc_id: row.copies for row in plan_mix(docs, weights, 0.3).collect()}
    )
    mixed = mix_sources(docs.repartition(7), weights, 0.3)
    assert mixed.columns == docs.columns
    mixed = mixed.collect()
    assert Counter(row.doc_id for row in mixed) == planned and {
        row.source for row in mixed
    } == {"a", None}
    assert (
        Counter(row.doc_id for row in mix_sources(docs, weights, 0.3, seed=1).collect())
        != planned
    )


def test_every_source_is_capped_when_volume_exceeds_total_capacity(spark):
    docs = documents(
        spark,
        ["a b", "a b", "c", "", "la " * 50_000],
        [1, 1, None, 2, 3],
        source=list("xxxyz"),
    )
    assert sorted(row.taken for row in plan_mix(docs, [1], volume=10).collect()) == [
        0,
        2,
        4,
        4,
        100_000,
    ]


def test_handles_empty_input(spark):
    assert plan_mix(documents(spark, [], source=[]), [1]).collect() == []
