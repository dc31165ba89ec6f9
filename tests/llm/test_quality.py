from __future__ import annotations

import base64
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from gainboard.llm.quality_classifier import fit_quality_classifier
from gainboard.llm.quality_rules import evaluate_quality
from gainboard.llm.queries import quality_scores, quality_verdicts, read_table
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words_of,
)


def plain_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_match_python_reference(spark, sample_data):
    texts = [
        row.text for row in read_table(spark, str(sample_data / "sf0.001")).collect()
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na \nb<>\na",
        "a b c d e a b c d e",
        "a b c d e",
        "a b c d e",
    ]
    actual = evaluate_quality(documents(spark, texts))
    actual = collect_by_id(actual.select(*actual.columns[:6], "base_failed"))
    assert [tuple(actual[n])[1:] for n in range(len(texts))] == list(
        map(plain_counts, texts)
    )


def test_compression_rules_reject_text_missed_by_word_rules(spark, sample_data):
    samples = read_table(spark, str(sample_data / "sf0.01"))
    high_quality = samples.join(
        read_table(spark, str(sample_data / "sf0.01"), "labels").where("quality = 1"),
        "doc_id",
    )
    long_text = high_quality.orderBy(F.desc("n_chars")).first().text[:8000]
    # Synthetic low-quality text: Base64-encoded random bytes, and a numbered template with no repeated 5-grams.
    noise = " ".join(
        re.findall(".{30}", base64.b64encode(random.Random(0).randbytes(6000)).decode())
    )
    templated_text = " ".join(
        f"the_same_long_product_name_again_{n}" for n in range(200)
    )
    texts = [
        long_text,
        long_text[:120],
        noise,
        templated_text,
        f"{long_text} {templated_text}",
        None,
        "la " * 50,
    ]
    actual = evaluate_quality(
        documents(spark, texts * 2, [*range(7), *[None] * 7])
    ).collect()
    reasons = [
        None,
        None,
        "incompressible",
        "repetitive",
        "bad_chunks",
        "too_short",
        "repeated_words",
    ]
    assert {row.doc_id: row.reason for row in actual if row.doc_id is not None} == dict(
        enumerate(reasons)
    )
    assert len(actual) == 14 and all(row.kept == (row.reason is None) for row in actual)


def test_rules_keep_high_quality_samples_in_single_pass(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    verdicts = quality_verdicts(spark, data_dir)
    plan = get_physical_plan(verdicts.where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    high_quality = verdicts.join(read_table(spark, data_dir, "labels"), "doc_id").where(
        "quality = 1 AND NOT base_failed"
    )
    assert high_quality.selectExpr("every(kept)").first()[0]


def test_unsupervised_thresholds_reject_low_quality_text_and_keep_prose(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    verdicts = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = verdicts.where("NOT base_failed").collect()
    low_quality, high_quality = (
        [row for row in rows if row.quality == quality] for quality in (0, 1)
    )
    assert sum(row.kept for row in low_quality) < len(low_quality) / 2
    assert not any(row.kept for row in low_quality if row.word_chars >= 2048)
    assert sum(row.kept for row in high_quality) > 0.999 * len(high_quality)


def test_duplicates_do_not_skew_thresholds(spark):
    texts = [generate_text(n, 200 + n) for n in range(400)]
    actual = collect_by_id(
        evaluate_quality(
            documents(spark, texts + [generate_text(0, 400).replace(" ", " | ")] * 2000)
        )
    )
    assert (
        sum(actual[n].kept for n in range(400)) >= 398
        and actual[400].reason == "repetitive"
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    scores = quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    metric_exprs = [
        "count(*)",
        "avg(int(predicted = quality))",
        "avg(pow(score - quality, 2))",
    ]
    example_count, accuracy, brier_score = (
        scores.where("held_out").selectExpr(*metric_exprs).first()
    )
    assert example_count > 50 and accuracy > 0.96 and brier_score < 0.03


def test_scores_use_full_text_and_no_other_columns(spark):
    def generate_corrupted_text(n: int) -> str:
        # Append synthetic low-quality text to a clean prefix.
        return f"{generate_text(n, 100)} {generate_text(n + 500, 100).upper().replace(' ', '!! ')}"

    texts = (
        [
            generate_corrupted_text(n) if n % 2 else generate_text(n, 200)
            for n in range(100)
        ]
        + EDGE_CASE_TEXTS
        + [generate_corrupted_text(99)] * 2
    )
    docs = documents(spark, texts, [*range(len(texts) - 2), 99, None])
    labels = [(n, 1 - n % 2) for n in range(80)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (5000, 0),
        (4, 7),
    ]
    classifier = fit_quality_classifier(
        docs, spark.createDataFrame(labels, "doc_id long, label int"), 70
    )
    rows = docs.select("doc_id", classifier.score().alias("score")).collect()
    scores = dict(rows)
    assert len(rows) == len(texts) and all(0 <= score <= 1 for score in scores.values())
    assert all((scores[n] > 0.5) == (n % 2 == 0) for n in range(80, 100))
    assert abs(scores[None] - scores[99]) < 1e-9


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert evaluate_quality(empty_df).collect() == []
    classifier = fit_quality_classifier(
        empty_df, empty_df.selectExpr("doc_id", "1 AS label")
    )
    assert documents(spark, ["some text", None]).select(
        classifier.score()
    ).collect() == [(0.5,), (0.5,)]
