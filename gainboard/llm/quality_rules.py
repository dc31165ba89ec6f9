"""Filter out texts that are too short, too repetitive or too random to be prose."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainboard.llm.arrays import (
    to_struct_array,
    from_binary_array,
    ranges,
    salt_hashes,
    hash_spans,
)
from gainboard.llm.steps import aggregate_text_counters, row_struct
from gainboard.llm.text import TextBatch, map_text_batches

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
COMPRESSION_LEVEL = 3

# Compression ratio limits for prose, as (length in bytes, min ratio, max ratio). Short texts barely
# compress. Limits are interpolated between rows on log length. These are the widest limits;
# `fit_bands` narrows them for a given corpus.
COMPRESSION_BANDS = (
    (16, 0.60, 2.00),
    (64, 0.50, 1.30),
    (256, 0.38, 1.00),
    (1024, 0.30, 0.76),
    (4096, 0.24, 0.70),
    (65536, 0.16, 0.66),
)

# The histogram bins texts by length (eight bins per doubling) and compression ratio (0 to 2).
_LENGTH_STEPS, _RATIO_STEPS = 8, 1000
_HISTOGRAM_SHAPE = (31 * _LENGTH_STEPS + 1, 2 * _RATIO_STEPS + 1)
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
               ratio double, least_ratio double, greatest_ratio double,
               repetitive_share double, incompressible_share double"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text fails if more than `max_bad_share` of its bytes are in chunks outside the bands.

    Unless `bands` are given, they extend `spreads` robust standard deviations below the corpus's median
    compression ratio at each length, and twice as far above it, where names and numbers give prose a long tail.
    Adjacent length bins are pooled until they contain `band_texts` texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Sequence[tuple[float, float, float]] | None = None
    chunk_bytes: int = 2048
    max_bad_share: float = 0.3
    spreads: float = 3.5
    band_texts: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, metrics and verdict. Only the text is used, so ids may be null or duplicated.

    `word_chars` counts code points in words, `n_dup_lines` counts lines with a word that duplicate an earlier
    line, and `n_repeat_words` counts words in repeated 5-grams. `ratio` is compressed size over original size,
    or null for an empty text. `base_failed` is true if the text fails a word-based rule.
    `reason` names the first failed rule, and is null if the row is `kept`.
    """
    return _with_quality_verdict(docs, F.col("doc_id"), rules).drop(
        "least_ratio", "greatest_ratio"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns. Requires no shuffle."""
    return (
        _with_quality_verdict(docs, row_struct(), rules).where("kept").select("row.*")
    )


def fit_bands(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> Sequence[tuple[float, float, float]]:
    """Fit compression ratio limits by text length. Most texts at each length must be prose.

    Falls back to `COMPRESSION_BANDS` if the corpus has too few texts.
    """
    return _bands_from_histogram(
        aggregate_text_counters(
            docs, _HISTOGRAM_SHAPE[0] * _HISTOGRAM_SHAPE[1], _update_ratio_histogram
        ).reshape(_HISTOGRAM_SHAPE),
        rules,
    )


def _update_ratio_histogram(tally: np.ndarray, column: pa.Array) -> None:
    offsets, data = from_binary_array(column.fill_null(""), np.uint8)
    non_empty = np.flatnonzero(np.diff(offsets))
    sizes = np.diff(offsets)[non_empty]
    bins = np.rint(
        [
            np.log2(sizes) * _LENGTH_STEPS,
            _compression_ratios(data, offsets[non_empty], sizes) * _RATIO_STEPS,
        ]
    )
    np.add.at(
        tally,
        np.ravel_multi_index(bins.astype(np.int64), _HISTOGRAM_SHAPE, mode="clip"),
        1,
    )


def _bands_from_histogram(
    tally: np.ndarray, rules: QualityRules
) -> Sequence[tuple[float, float, float]]:
    lengths = 2 ** (np.arange(len(tally)) / _LENGTH_STEPS)
    floor, ceiling = _interpolate_limits(COMPRESSION_BANDS, lengths)
    ratio_grid = np.arange(tally.shape[1]) / _RATIO_STEPS
    tally = tally * ((ratio_grid >= floor[:, None]) & (ratio_grid <= ceiling[:, None]))
    # Duplicates concentrate in a few bins and would skew the fit, so cap counts at each length's tenth largest.
    tally = np.minimum(tally, np.maximum(np.sort(tally)[:, -10:-9], 1))
    length_bins, ratio_bins = np.nonzero(tally)
    ratios = ratio_grid[ratio_bins]
    counts = tally[length_bins, ratio_bins]

    pools, first_bin = [], 0
    for last_bin in np.unique(length_bins):
        pool = (length_bins >= first_bin) & (length_bins <= last_bin)
        if counts[pool].sum() >= rules.band_texts:
            pools.append(pool)
            first_bin = last_bin + 1
    if len(pools) < 2:
        return COMPRESSION_BANDS

    def weighted_medians(values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.quantile(
                    values[pool], 0.5, weights=counts[pool], method="inverted_cdf"
                )
                for pool in pools
            ]
        )

    knots = weighted_medians(length_bins)
    median_ratios = weighted_medians(ratios)
    deviations = weighted_medians(
        np.abs(ratios - np.interp(length_bins, knots, median_ratios))
    )
    # Deviation estimates are noisier than medians, so smooth them with a moving average.
    deviations = np.convolve(np.pad(deviations, 2, "edge"), np.full(5, 1 / 5), "valid")
    margin = rules.spreads * _MAD_TO_STDDEV * np.maximum(deviations, 1 / _RATIO_STEPS)

    def blend_limits(defaults: np.ndarray, fitted: np.ndarray) -> np.ndarray:
        """Interpolate the fitted limits, tapering to the defaults outside the well-sampled length range."""
        padded_knots = [knots[0] - _LENGTH_STEPS, *knots, len(defaults)]
        return defaults + np.interp(
            np.arange(len(defaults)), padded_knots, np.pad(fitted - defaults[knots], 1)
        )

    min_ratios = np.maximum(blend_limits(floor, median_ratios - margin), floor)
    max_ratios = np.minimum(blend_limits(ceiling, median_ratios + 2 * margin), ceiling)
    return tuple(
        zip(lengths.tolist(), min_ratios.tolist(), max_ratios.tolist(), strict=True)
    )


def _compression_ratios(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL)
    view = memoryview(data)
    spans = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
    return np.array(
        [len(compressor.compress(view[start:end])) for start, end in spans]
    ) / np.maximum(sizes, 1)


def _interpolate_limits(
    bands: Sequence[tuple[float, float, float]], sizes: np.ndarray
) -> list[np.ndarray]:
    lengths, *limits = zip(*bands, strict=True)
    return [
        np.interp(np.log(np.maximum(sizes, 1)), np.log(lengths), limit)
        for limit in limits
    ]


def _with_quality_verdict(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    if rules.bands is None:
        rules = replace(rules, bands=fit_bands(docs, rules))
    metrics = docs.select(
        passthrough_col,
        map_text_batches(
            partial(_compute_text_metrics, rules=rules), _METRICS_SCHEMA
        ).alias("measures"),
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.expr("ratio < least_ratio"), "repetitive")
        .when(F.expr("ratio > greatest_ratio"), "incompressible")
        .when(
            F.expr("repetitive_share + incompressible_share") > rules.max_bad_share,
            "bad_chunks",
        )
    )
    verdict = {
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return metrics.select(metrics.columns[0], "measures.*").withColumns(verdict)


def _compute_text_metrics(column: pa.Array, rules: QualityRules) -> pa.Array:
    texts = TextBatch(column)
    is_symbol = bytes(byte in SYMBOLS for byte in range(256))

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.bounds))

    return to_struct_array(
        n_words=texts.word_counts,
        word_chars=np.diff(texts.bounds)
        - count_bytes(~texts.in_word | texts.continues_character),
        n_symbols=count_bytes(
            np.frombuffer(texts.data.tobytes().translate(is_symbol), bool)
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(texts),
        **_compute_compression_metrics(texts, rules),
    )


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    has_words = np.diff(np.searchsorted(texts.word_starts, texts.line_bounds)) > 0
    starts = texts.line_bounds[:-1][has_words]
    ends = texts.line_bounds[1:][has_words]
    doc_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    _, first_indices = np.unique(
        salt_hashes(hash_spans(texts.data, starts, ends), doc_indices),
        return_index=True,
    )
    return np.bincount(np.delete(doc_indices, first_indices), minlength=texts.count)


def _count_repeated_words(texts: TextBatch) -> np.ndarray:
    ngram_starts, hashes = texts.windows(REPEAT_WORDS)
    hashes = salt_hashes(hashes, texts.word_owners[ngram_starts])
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(texts.word_starts), bool)
    is_repeated[
        ngram_starts[order[np.concatenate([duplicates, duplicates + 1])], None]
        + np.arange(REPEAT_WORDS)
    ] = True
    return np.bincount(texts.word_owners[is_repeated], minlength=texts.count)


def _compute_compression_metrics(
    texts: TextBatch, rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    def compute_ratios_and_limits(
        starts: np.ndarray, sizes: np.ndarray
    ) -> list[np.ndarray]:
        return [
            _compression_ratios(texts.data, starts, sizes),
            *_interpolate_limits(rules.bands, sizes),
        ]

    sizes = np.diff(texts.bounds) - 1
    ratio, min_ratio, max_ratio = compute_ratios_and_limits(texts.bounds[:-1], sizes)

    chunk_counts = -(-sizes // rules.chunk_bytes)
    doc_indices = np.repeat(np.arange(texts.count), chunk_counts)
    offsets = ranges(0, chunk_counts) * rules.chunk_bytes
    chunk_sizes = np.minimum(sizes[doc_indices] - offsets, rules.chunk_bytes)
    chunk_ratio, chunk_min, chunk_max = compute_ratios_and_limits(
        texts.bounds[doc_indices] + offsets, chunk_sizes
    )

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, chunk_sizes * mask, texts.count) / np.maximum(
            sizes, 1
        )

    return {
        "ratio": pa.array(ratio, mask=sizes == 0),
        "least_ratio": min_ratio,
        "greatest_ratio": max_ratio,
        "repetitive_share": byte_fraction(chunk_ratio < chunk_min),
        "incompressible_share": byte_fraction(chunk_ratio > chunk_max),
    }
