from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from gainboard.llm import sharded
from gainboard.llm.arrays import distinct_hashes
from gainboard.llm.language_model import KatzModel, fit_and_score
from gainboard.llm.queries import held_out, language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    tokenize_lowercase,
)

START, END = " start", " end"


class ReferenceKatzModel:
    """Reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for context, token in (ngram for text in texts for ngram in self.steps(text)):
            for start in range(order):
                self.after[context[start:]][token] += 1
        self.having = [Counter() for _ in range(order)]
        for context, counts in self.after.items():
            self.having[len(context)].update(counts.values())
        self.probability = cache(self.probability)

    def steps(self, text: str | None) -> list[tuple[tuple[str, ...], str]]:
        tokens = [START] * (self.order - 1) + tokenize_lowercase(text) + [END]
        return [
            (tuple(tokens[n : n + self.order - 1]), t)
            for n, t in enumerate(tokens[self.order - 1 :])
        ]

    def discount(self, context: tuple, count: int) -> float:
        count_freqs = self.having[len(context)]
        if count > 5 or not count_freqs[1]:
            return 1
        correction = 6 * count_freqs[6] / count_freqs[1]
        discount = (
            (count + 1) * count_freqs[count + 1] / (count * count_freqs[count])
            - correction
        ) / (1 - correction)
        return discount if 0 < discount <= 1 else 1

    def probability(self, context: tuple, token: str) -> float:
        counts = self.after.get(context)
        if not counts:
            return self.probability(context[1:], token)
        discounted_counts = {
            seen: self.discount(context, count) * count
            for seen, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        if token in counts:
            return discounted_counts[token] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return backoff_mass / (len(counts) + 1)
        unseen_mass = 1 - sum(self.probability(context[1:], seen) for seen in counts)
        return backoff_mass * self.probability(context[1:], token) / unseen_mass

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*ngram)) for ngram in self.steps(text))


def zipf_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wW')}{int(rng.paretovariate(0.6))}"
        for _ in range(rng.randint(1, 60))
    )


TEXTS = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(zipf_text, range(120))]
TRAINING_TEXTS = [text for n, text in enumerate(TEXTS) if n % 4]


def test_reference_model_is_normalised_for_seen_and_unseen_contexts():
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    vocabulary = reference.after[()]
    for context in [
        (START, START),
        ("w1", "w1"),
        ("w1", "w9"),
        ("la", "la"),
        ("new", "w2"),
        ("new", "new"),
    ]:
        known_mass = sum(reference.probability(context, token) for token in vocabulary)
        assert known_mass + (len(vocabulary) + 1) * reference.probability(
            context, "new"
        ) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model(spark, order):
    model, scores = fit_and_score(
        documents(spark, TEXTS), F.col("doc_id") % 4 != 0, order, block_bytes=6000
    )
    reference = ReferenceKatzModel(TRAINING_TEXTS, order)
    actual = collect_by_id(scores)
    counts = reference.after[()]
    assert (model.statistics[0].total, model.statistics[0].distinct) == (
        counts.total(),
        len(counts),
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for n, text in enumerate(TEXTS):
        token_counts = [counts[token] for _, token in reference.steps(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        assert tuple(actual[n])[:4] == (
            n,
            n % 4 != 0,
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert tuple(actual[n])[4:] == pytest.approx(
            (base_score, reference.score(text)), rel=1e-7
        )


def test_saved_model_scores_new_rows_with_duplicate_and_null_ids(spark, tmp_path):
    model, _ = fit_and_score(documents(spark, TRAINING_TEXTS))
    model.save(str(tmp_path))
    texts = [zipf_text(999), zipf_text(999), "never seen", None]
    actual = (
        KatzModel.load(spark, str(tmp_path))
        .score(documents(spark, texts, [1, 1, None, None]))
        .collect()
    )
    expected = sorted(map(ReferenceKatzModel(TRAINING_TEXTS, 2).score, texts))
    assert sorted(row.score for row in actual) == pytest.approx(expected, rel=1e-7)


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_scores_are_zero_without_training_rows(spark, texts):
    _, scores = fit_and_score(documents(spark, texts), training=False)
    assert [(row.n_known, row.base_score, row.score) for row in scores.collect()] == [
        (0, 0, 0)
    ] * len(texts)


def test_job_uses_trigram_model(spark, tmp_path):
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(language_model_scores(spark, str(tmp_path)))
    _, expected = fit_and_score(documents(spark, TEXTS), ~held_out(10), order=3)
    assert {n: row.score for n, row in actual.items()} == pytest.approx(
        dict(expected["doc_id", "score"].collect())
    )


def test_model_outperforms_unigram_baseline_on_held_out_samples(spark, sample_data):
    held_out_df = language_model_scores(spark, str(sample_data / "sf0.01")).where(
        "held_out"
    )
    score, base_score = held_out_df.selectExpr("sum(score)", "sum(base_score)").first()
    assert base_score < score < 0


def test_ngrams_are_not_materialised_until_scoring_new_texts(spark, monkeypatch):
    stored_columns = set()
    original_store = sharded.store
    monkeypatch.setattr(
        sharded,
        "store",
        lambda df: stored_columns.update(df.columns) or original_store(df),
    )
    model, scores = fit_and_score(
        documents(spark, TEXTS), F.col("doc_id") % 4 != 0, order=3
    )
    assert scores.count() == len(TEXTS) and "keys" not in stored_columns
    texts = [zipf_text(999), TEXTS[21], "never seen", None]
    actual = sorted(row.score for row in model.score(documents(spark, texts)).collect())
    assert actual == pytest.approx(
        sorted(map(ReferenceKatzModel(TRAINING_TEXTS, 3).score, texts)), rel=1e-7
    )


@pytest.mark.parametrize(
    "values", [[], [5, 1, 5, 0, 2**64 - 1, 3, 2**64 - 2, 1], [2**40, 2**20, 2**40]]
)
def test_hashes_differing_only_in_low_bits_remain_distinct(values):
    distinct, inverse_indices = distinct_hashes(np.array(values, np.uint64))
    assert (
        distinct.tolist() == sorted(set(values))
        and distinct[inverse_indices].tolist() == values
    )
