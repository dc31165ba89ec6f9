"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gainboard.llm.boosting import BoostedTrees
from gainboard.llm.personal_data import find_personal_data, fit_detector
from gainboard.llm.queries import personal_data_spans, read_table
from gainboard.llm.span_examples import generate_labelled_examples
from gainboard.llm.steps import store
from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents


def luhn(value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def find_reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(store(generate_labelled_examples(spark)))


def test_strict_rule_spans_match_reference_patterns(spark, detector):
    fragments = [
        "a@example.com",
        "b.c",
        "@",
        "_",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "😀",
        "é",
        "7",
        "0000255",
        "256",
        "+",
        "192.0.2.1",
        "4111 1111 1111 1111",
        "378282246310005",
        "+1 (202) 555-0101",
        "99999999999999999999",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS[:5]
    actual = collect_by_id(find_personal_data(documents(spark, texts), detector))
    for n, text in enumerate(texts):
        assert [
            tuple(span)[:3] for span in actual[n].spans if span.certain
        ] == find_reference_pii_spans(text), text


def test_long_inputs_do_not_overflow_stack_or_hang(spark, detector):
    texts = [
        "x" * 300_000 + " @",
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "7" * 300_000,
        "192.0.2.1, " * 5000,
    ]
    actual = find_personal_data(
        documents(spark, texts, [None, None, 1, 1, 1]), detector
    )
    assert sorted(
        row[0]
        for row in actual.selectExpr("size(filter(spans, s -> s.certain))").collect()
    ) == [
        0,
        0,
        0,
        1,
        5000,
    ]


def test_detector_uses_context_to_resolve_ambiguous_matches(spark, detector):
    cases = {
        "Please call 2025550147 today": "Please call <PHONE> today",
        "Your order 2025550147 has shipped": None,
        "😀 jo at example dot org, or (202) 555-0147.": "😀 <EMAIL>, or <PHONE>.",
        "SSN 900-12-3456 and IBAN DE00 1234 5678 9012 3456 78": "SSN <NATIONAL_ID> and IBAN <ACCOUNT>",
        "log in with password=made0up0for0tests now": "log in with password=<SECRET> now",
        "fixed in commit 0123456789abcdef0123456789abcdef01234567 at 12:30:45": None,
        "ring +1 (202) 555-0101 4111111111111111 from 2001:db8::1": "ring <PHONE> <CARD> from <IP>",
        "mail a@192.0.2.1 now": "mail <EMAIL> now",
        "Licensed under the Apache License, Version 2.0. Note: something": None,
        "": None,
    }
    actual = collect_by_id(
        find_personal_data(documents(spark, [*cases, None]), detector)
    )
    expected = [redacted or text for text, redacted in cases.items()]
    assert [actual[n].redacted for n in range(len(actual))] == [*expected, None]


def test_detector_has_high_precision_and_recall_on_unseen_examples(spark, detector):
    examples = store(generate_labelled_examples(spark, 2000, seed=1))
    rows = examples.select(
        F.size("spans") > 0, F.size(detector.spans(F.col("text"))) > 0
    ).collect()
    labels, predictions = np.array(rows).T
    assert predictions[labels].mean() > 0.97 and labels[predictions].mean() > 0.95


def test_untrained_detector_redacts_only_strict_rule_spans(spark):
    untrained = fit_detector(generate_labelled_examples(spark, 0))
    actual = find_personal_data(
        documents(spark, ["call 202-555-0147 or a@example.com"]), untrained
    )
    assert actual.first().redacted == "call 202-555-0147 or <EMAIL>"
    assert find_personal_data(documents(spark, []), untrained).collect() == []


def test_boosted_tree_sql_logits_match_numpy(spark):
    features = np.random.default_rng(0).standard_normal((600, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.5)
    trees = BoostedTrees.fit(features[:500], labels[:500])
    features_df = spark.createDataFrame(
        [(vector,) for vector in features[500:].tolist()], "features array<double>"
    )
    logits = np.array(
        [row[0] for row in features_df.select(trees.logit(F.col("features"))).collect()]
    )
    assert (
        logits == pytest.approx(trees.logits(features[500:]))
        and ((logits > 0) == labels[500:]).mean() > 0.9
    )


def test_job_runs_without_python_udfs_or_shuffle(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    result = personal_data_spans(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(result))
    actual = collect_by_id(result)
    for row in read_table(spark, data_dir).collect():
        spans = find_reference_pii_spans(row.text)
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PII_RULES
        ]
        assert list(actual[row.doc_id])[1:6] == [
            *counts,
            hashlib.sha256(",".join(span_strings).encode()).hexdigest(),
        ]
        extra_spans = set(actual[row.doc_id].spans.split(",")) - {"", *span_strings}
        # The strict rules do not detect secrets, and miss a card number that directly follows another number.
        assert bool(extra_spans) == bool(
            re.search("AKIA|password=|token =|[0-9] [0-9]{16}", row.text)
        )
