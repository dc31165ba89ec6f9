"""Detect and redact personal data (PII) and secrets. No Python runs on executors, and no text is shuffled.

High-recall patterns generate overlapping candidate spans. Candidates validated by a checksum or strict format
are always accepted. Boosted trees classify the rest by format and context, using a threshold per kind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainboard.functions.values import typed_literal
from gainboard.llm.boosting import BoostedTrees
from gainboard.llm.expressions import let, running
from gainboard.llm.network import fit_temperature, sigmoid
from gainboard.llm.span_candidates import KINDS, find_candidate_spans, features
from gainboard.llm.span_examples import generate_labelled_examples
from gainboard.llm.steps import store

# One in this many texts is held out for probability calibration and threshold selection.
CALIBRATION_EVERY = 4
# Cost of a missed span relative to an unnecessary redaction.
FALSE_NEGATIVE_COST = 2
# Candidate thresholds, in tie-breaking order.
THRESHOLDS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.9)


@dataclass(frozen=True)
class Detector:
    """Boosted trees with a calibration temperature and a probability threshold for each of `KINDS`."""

    trees: BoostedTrees
    temperature: float
    thresholds: Sequence[float]

    def spans(self, text: Column) -> Column:
        """Return spans (`kind`, `start`, `end`, `certain`, `probability`) sorted by start and kind.

        Offsets are in code points, and ends are exclusive. Spans may overlap, but an uncertain span
        contained in another span is dropped.
        """

        def score_candidate(candidate: Column) -> Column:
            logit = let(features(candidate), self.trees.logit) / self.temperature
            probability = F.when(candidate["certain"], 1.0).otherwise(
                1 / (1 + F.exp(-logit))
            )
            # This field order sorts each span after all spans that contain it.
            return F.struct(
                candidate["start"].alias("start"),
                (-candidate["end"]).alias("minus_end"),
                (~candidate["certain"]).alias("uncertain"),
                (-probability).alias("minus_probability"),
                candidate["kind"].alias("kind"),
            )

        thresholds = typed_literal(list(self.thresholds), "array<double>")
        selected = F.filter(
            F.transform(find_candidate_spans(text), score_candidate),
            lambda span: ~span["uncertain"]
            | (-span["minus_probability"] >= F.get(thresholds, span["kind"])),
        )
        return _sort_spans_by_position(
            let(F.sort_array(selected), _drop_contained_spans)
        )


def fit_detector(labelled_docs: DataFrame, max_examples: int = 20_000) -> Detector:
    """Train a detector on labelled rows with `text` and `spans` (`kind`, `start`, `end`).

    A candidate is positive if it overlaps a labelled span of the same kind. At most `max_examples` candidates,
    sampled by hash, are collected. With no training examples, the detector accepts only certain spans.
    """
    candidates = labelled_docs.select(
        "spans",
        F.xxhash64("text").alias("draw"),
        F.explode(find_candidate_spans(F.col("text"))).alias("candidate"),
    )
    candidate = F.col("candidate")
    kind = F.get(typed_literal(list(KINDS), "array<string>"), candidate["kind"])
    is_positive = F.exists(
        "spans",
        lambda span: (span["kind"] == kind)
        & (span["start"] < candidate["end"])
        & (candidate["start"] < span["end"]),
    )
    examples = candidates.where(~candidate["certain"]).select(
        "draw",
        candidate["kind"].alias("kind"),
        features(candidate).alias("features"),
        F.nvl(is_positive, F.lit(False)).alias("label"),
    )
    rows = examples.orderBy(*examples.columns).limit(max_examples).collect()
    is_holdout = np.array([row.draw % CALIBRATION_EVERY == 0 for row in rows], bool)
    if is_holdout.all():
        return Detector(BoostedTrees([]), 1.0, [1.0] * len(KINDS))
    _, kinds, feature_matrix, labels = map(np.array, zip(*rows, strict=True))
    trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])
    kinds, logits, labels = (
        kinds[is_holdout],
        trees.logits(feature_matrix[is_holdout]),
        labels[is_holdout],
    )
    temperature = fit_temperature(logits, labels)
    predictions = sigmoid(logits / temperature) >= np.array(THRESHOLDS)[:, None]
    costs = (predictions & ~labels) + FALSE_NEGATIVE_COST * (~predictions & labels)
    thresholds = [
        THRESHOLDS[costs[:, kinds == kind_id].sum(axis=1).argmin()]
        for kind_id in range(len(KINDS))
    ]
    return Detector(trees, temperature, thresholds)


def find_personal_data(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """Return each row's `doc_id`, detected `spans` (see `Detector.spans`) and `redacted` text.

    The default detector is trained on synthetic sentences; fit one on labelled texts if available. Rows are
    processed independently, so ids may be null or duplicated. A null text has no spans and stays null.
    """
    detector = detector or fit_detector(
        store(generate_labelled_examples(docs.sparkSession))
    )
    # Using a generator (explode) evaluates the spans once per row, however many expressions reference them.
    with_spans = docs.select(
        "doc_id",
        "text",
        F.explode(F.array(detector.spans(F.col("text")))).alias("spans"),
    )
    return with_spans.select(
        "doc_id", "spans", redacted(F.col("text"), F.col("spans")).alias("redacted")
    )


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span, or each group of overlapping spans, with a tag such as `<EMAIL>`."""

    def join_segments(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.nvl(F.get(max_ends, i - 1), F.lit(0))
            gap = F.substr(text, prev_end + 1, span["start"] - prev_end)
            return F.when(
                span["start"] >= prev_end,
                F.concat(gap, F.lit("<"), F.upper(span["kind"]), F.lit(">")),
            )

        suffix = F.substr(text, F.nvl(F.array_max(max_ends), F.lit(0)) + 1)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    return let(running(spans["end"], F.greatest), join_segments)


def _drop_contained_spans(spans: Column) -> Column:
    def should_keep(span: Column, prev_min: Column) -> Column:
        return ~span["uncertain"] | F.nvl(span["minus_end"] < prev_min, F.lit(True))

    return let(
        running(spans["minus_end"], F.least),
        lambda running_min: F.filter(
            spans, lambda span, i: should_keep(span, F.get(running_min, i - 1))
        ),
    )


def _sort_spans_by_position(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"), span["kind"].alias("kind"), span.alias("span")
        )

    def to_output_span(entry: Column) -> Column:
        span = entry["span"]
        return F.struct(
            F.get(typed_literal(list(KINDS), "array<string>"), span["kind"]).alias(
                "kind"
            ),
            span["start"].alias("start"),
            (-span["minus_end"]).alias("end"),
            (~span["uncertain"]).alias("certain"),
            (-span["minus_probability"]).alias("probability"),
        )

    return F.transform(F.sort_array(F.transform(spans, add_sort_key)), to_output_span)
