"""Deduplicate lines and passages across a corpus, keeping the earliest occurrence.

The first pass compares all texts, paragraphs and long lines, plus about one in eleven word windows. This detects
every long duplicate, but not its exact boundaries. The second pass finds those by comparing all windows near the
boundaries of the first-pass matches.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainboard.functions.values import as_column
from gainboard.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    merge_spans,
    is_run_start,
    ranges,
    salt_hashes,
)
from gainboard.llm.steps import store
from gainboard.llm.text import TextBatch, map_text_batches
from gainboard.operators.skew import join_lookup

_MAX_RANK = 2**63 - 1
_TEXT_KEYS = ["rank", "text_key"]
# Offsets are in words. A null digest marks a duplicate within one text, whose first occurrence has `recurs` set.
_UNITS_SCHEMA = "array<struct<digest: long, start: int, end: int, recurs: boolean>>"
_CLEANED_TEXT_SCHEMA = "text string, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    rank: Column | str = "doc_id",
    line_words: int = 15,
    window_words: int = 30,
    passage_words: int = 50,
) -> DataFrame:
    """Keep the earliest occurrence of each unit of text and remove its duplicates.

    Units are compared by a digest of their lowercased words, ignoring case and whitespace. A unit is a whole
    text, a multi-line paragraph delimited by blank lines, a line of at least `line_words` words or, since
    passages are often pasted mid-line, a window of `window_words` words. Duplicates of at least
    `passage_words` words are removed in full. Shorter duplicates that are not units may remain, and a word
    is only removed if it belongs to a duplicate unit.

    Occurrences are ordered by `rank` (an integer, nulls last), then by position in the text. Rows of equal
    rank, such as duplicate rows, are not deduplicated against each other.

    Returns one row per input row with `doc_id`, the remaining `text` (nulls are preserved), `removed` (disjoint
    spans as end-exclusive code point offsets into the original text), `n_removed` and `removed_chars`.
    """
    if not 0 < window_words <= passage_words < 2 * window_words or line_words < 1:
        raise ValueError(
            "units must have words, and a window more than half of a passage's"
        )
    reach = passage_words - window_words
    texts_df = docs.select(
        "doc_id",
        F.make_valid_utf8("text").alias("text"),
        F.coalesce(as_column(rank).cast("long"), F.lit(_MAX_RANK)).alias("rank"),
        F.xxhash64("text").alias("text_key"),
    )
    sparse_units = map_text_batches(
        partial(
            _extract_sparse_units,
            line_words=line_words,
            width=window_words,
            reach=reach,
        ),
        _UNITS_SCHEMA,
    )
    units_df = store(texts_df.select(*_TEXT_KEYS, F.inline(sparse_units)))
    duplicates_df = store(_group_spans_by_text(_find_duplicate_units(units_df)))

    dense_units = map_text_batches(
        partial(_extract_neighboring_units, width=window_words, reach=reach),
        _UNITS_SCHEMA,
        beside=["sought"],
    )
    boundary_units_df = store(
        texts_df.join(
            _find_boundary_digests(units_df, duplicates_df, reach), _TEXT_KEYS
        ).select(*_TEXT_KEYS, F.inline(dense_units))
    )
    boundary_spans_df = _merge_overlapping_windows(
        _find_duplicate_units(boundary_units_df), window_words
    )
    spans_df = store(
        _group_spans_by_text(
            duplicates_df.select(*_TEXT_KEYS, F.inline("spans"))
            .drop("digest")
            .unionByName(boundary_spans_df)
        )
    )

    has_duplicates = F.col("spans").isNotNull()
    removal_result = map_text_batches(
        _remove_spans,
        _CLEANED_TEXT_SCHEMA,
        F.when(has_duplicates, F.col("text")),
        beside=["spans"],
    )
    cleaned_df = texts_df.join(spans_df, _TEXT_KEYS, "left").select(
        "doc_id", "text", removal_result.alias("rest")
    )
    return cleaned_df.selectExpr(
        "doc_id",
        "if(size(rest.removed) > 0, rest.text, text) AS text",
        "rest.removed",
        "bigint(size(rest.removed)) AS n_removed",
        "aggregate(rest.removed, 0L, (chars, span) -> chars + span.end - span.start) AS removed_chars",
    )


def _find_duplicate_units(units_df: DataFrame) -> DataFrame:
    """Return the units that also occur in a text with a smaller rank, or earlier in the same text."""
    hashed_df = units_df.where("digest IS NOT NULL")
    rank_ranges_df = hashed_df.groupBy("digest").agg(
        F.min("rank").alias("earliest"), F.max("rank").alias("latest")
    )
    shared_digests_df = store(rank_ranges_df.where("earliest < latest").drop("latest"))
    duplicates_df = join_lookup(
        hashed_df, shared_digests_df, ["digest"], spread_by=_TEXT_KEYS
    ).where("rank > earliest")
    return (
        duplicates_df.select(units_df.columns)
        .union(units_df.where("digest IS NULL"))
        .drop("recurs")
    )


def _merge_overlapping_windows(windows_df: DataFrame, width: int) -> DataFrame:
    """Merge windows that start in the same block of `width` words. Each is at least that long, so they overlap."""
    blocks = windows_df.groupBy(
        *_TEXT_KEYS, F.expr(f"start DIV {width}").alias("block")
    )
    return blocks.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "block"
    )


def _group_spans_by_text(units_df: DataFrame) -> DataFrame:
    return units_df.groupBy(*_TEXT_KEYS).agg(
        F.collect_set(F.struct(*units_df.drop(*_TEXT_KEYS).columns)).alias("spans")
    )


def _find_boundary_digests(
    units_df: DataFrame, duplicates_df: DataFrame, reach: int
) -> DataFrame:
    """Collect each text's `sought` digests: the units beyond which a duplicate in any text may extend undetected."""

    def select_boundary_digests(spans: pa.Array) -> pa.Array:
        text_indices, flat_spans = _flatten_lists(spans)
        starts, ends = _places(text_indices, flat_spans)
        merged_starts, merged_ends = merge_spans(starts, ends)
        merged_indices = np.searchsorted(merged_starts, starts, "right") - 1
        near_boundary = (
            np.minimum(
                starts - merged_starts[merged_indices],
                merged_ends[merged_indices] - ends,
            )
            < reach
        )
        return _listed(
            text_indices[near_boundary],
            flat_spans.field("digest").filter(near_boundary),
            len(spans),
        )

    digests_df = duplicates_df.select(
        F.explode(F.arrow_udf(select_boundary_digests, "array<long>")("spans")).alias(
            "digest"
        )
    )
    digests_df = store(
        digests_df.union(units_df.where("recurs").select("digest")).dropna().distinct()
    )
    matched_df = join_lookup(
        units_df.where("digest IS NOT NULL"),
        digests_df,
        ["digest"],
        "left_semi",
        spread_by=_TEXT_KEYS,
    )
    return store(
        matched_df.groupBy(*_TEXT_KEYS).agg(F.collect_set("digest").alias("sought"))
    )


def _extract_sparse_units(
    column: pa.Array, line_words: int, width: int, reach: int
) -> pa.Array:
    """Extract each text's structural units and enough `width`-word windows that any `width + reach` words contain one."""
    texts = TextBatch(pc.utf8_lower(column))
    unit_starts, unit_sizes = _extract_structural_units(texts, line_words)
    window_starts, window_digests = _winnow_windows(texts, width, reach + 1)
    sizes = np.concatenate([unit_sizes, np.full(len(window_starts), width)])
    digests = np.concatenate(
        [texts.phrase_hashes(unit_starts, unit_sizes), window_digests]
    )
    return _build_unit_array(
        texts, np.concatenate([unit_starts, window_starts]), sizes, digests
    )


def _extract_structural_units(
    texts: TextBatch, line_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of every text, multi-line paragraph and long line, in order."""
    line_offsets = np.searchsorted(texts.word_starts, texts.line_bounds)
    nonblank_lines = np.flatnonzero(np.diff(line_offsets))
    line_starts = line_offsets[nonblank_lines]
    line_sizes = np.diff(line_offsets)[nonblank_lines]
    first_lines = np.flatnonzero(
        is_run_start(nonblank_lines - np.arange(len(nonblank_lines)))
        | is_run_start(texts.word_owners[line_starts])
    )
    paragraph_starts = line_starts[first_lines]
    paragraph_sizes = np.diff(line_starts[first_lines], append=len(texts.word_starts))
    spans = [
        (texts.word_bounds[:-1] << 32 | texts.word_counts)[texts.word_counts > 0],
        (paragraph_starts << 32 | paragraph_sizes)[
            np.diff(first_lines, append=len(line_starts)) > 1
        ],
        (line_starts << 32 | line_sizes)[line_sizes >= line_words],
    ]
    # Deduplicate spans so that a single-paragraph or single-line text is not flagged as a duplicate of itself.
    return np.divmod(np.unique(np.concatenate(spans)), 1 << 32)


def _extract_neighboring_units(
    column: pa.Array, sought: pa.Array, width: int, reach: int
) -> pa.Array:
    """Extract each text's `width`-word windows that start within `reach` words of a window with a `sought` digest."""
    texts = TextBatch(pc.utf8_lower(column))
    window_starts, hashes = texts.windows(width)
    text_indices, digests = _flatten_lists(sought)
    target_hashes = pa.array(
        salt_hashes(digests.to_numpy().view(np.uint64), text_indices)
    )
    match_starts = window_starts[
        np.asarray(
            pc.is_in(
                pa.array(salt_hashes(hashes, texts.word_owners[window_starts])),
                target_hashes,
            )
        )
    ]
    # Windows from different texts start at least `width` > `reach` words apart, so ranges never cross texts.
    range_starts, range_ends = np.searchsorted(
        window_starts, merge_spans(match_starts - reach, match_starts + reach + 1)
    )
    window_indices = ranges(range_starts, range_ends - range_starts)
    return _build_unit_array(
        texts, window_starts[window_indices], width, hashes[window_indices]
    )


def _build_unit_array(
    texts: TextBatch,
    unit_starts: np.ndarray,
    sizes: np.ndarray | int,
    digests: np.ndarray,
) -> pa.Array:
    """Return each text's first occurrence of every digest, plus its internal duplicate spans with a null digest."""
    text_indices = texts.word_owners[unit_starts]
    starts = (text_indices << 32) + unit_starts - texts.word_bounds[text_indices]
    ends = starts + sizes
    _, first_indices, counts = np.unique(
        salt_hashes(digests, text_indices), return_index=True, return_counts=True
    )
    duplicate_starts, duplicate_ends = merge_spans(
        np.delete(starts, first_indices), np.delete(ends, first_indices)
    )

    starts = np.concatenate([starts[first_indices], duplicate_starts])
    ends = np.concatenate([ends[first_indices], duplicate_ends])
    units = to_struct_array(
        digest=pa.concat_arrays(
            [
                pa.array(digests[first_indices].view(np.int64)),
                pa.nulls(len(duplicate_ends), pa.int64()),
            ]
        ),
        start=starts.astype(np.int32),
        end=ends.astype(np.int32),
        recurs=np.pad(counts > 1, (0, len(duplicate_ends))),
    )
    return _listed(starts >> 32, units, texts.count)


def _winnow_windows(
    texts: TextBatch, width: int, spacing: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the windows that have the minimum hash in any group of `spacing` consecutive windows of a text.

    This is winnowing (Schleimer, Wilkerson and Aiken, 2003): identical passages select identical windows.
    """
    window_starts, hashes = texts.windows(width)
    n_groups = max(len(hashes) - spacing + 1, 0)
    min_hashes = hashes[:n_groups].copy()
    for offset in range(1, spacing):
        np.minimum(min_hashes, hashes[offset : offset + n_groups], out=min_hashes)
    within_text = (
        texts.word_owners[window_starts[:n_groups]]
        == texts.word_owners[window_starts[spacing - 1 :]]
    )
    is_selected = np.zeros(len(hashes), bool)
    for offset in range(spacing):
        is_selected[offset : offset + n_groups] |= within_text & (
            hashes[offset : offset + n_groups] == min_hashes
        )
    return window_starts[is_selected], hashes[is_selected]


def _remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word spans from each text, returning the remaining text and the merged spans as code point offsets."""
    texts = TextBatch(column)
    span_starts, span_ends = merge_spans(*_places(*_flatten_lists(spans)))
    text_indices = span_starts >> 32
    byte_starts = texts.word_starts[
        texts.word_bounds[text_indices] + span_starts.astype(np.int32)
    ]
    byte_ends = texts.word_ends[
        texts.word_bounds[text_indices] + span_ends.astype(np.int32) - 1
    ]
    removed_indices = np.concatenate(
        [ranges(byte_starts, byte_ends - byte_starts), texts.bounds[1:] - 1]
    )
    sizes = (
        np.diff(texts.bounds)
        - 1
        - np.bincount(text_indices, byte_ends - byte_starts, texts.count).astype(
            np.int64
        )
    )
    char_offsets = texts.characters_before(
        np.stack([byte_starts, byte_ends]), text_indices
    )
    return to_struct_array(
        text=to_binary_array(
            sizes_to_offsets(sizes), np.delete(texts.data, removed_indices)
        ).cast(pa.string()),
        removed=_listed(
            text_indices,
            to_struct_array(start=char_offsets[0], end=char_offsets[1]),
            texts.count,
        ),
    )


def _places(
    text_indices: np.ndarray, spans: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and ends with the text index in the upper 32 bits, so spans from different texts never merge."""
    return (text_indices << 32) + spans.field("start").to_numpy(), (
        text_indices << 32
    ) + spans.field("end").to_numpy()


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return each element's parent list index and the flattened elements."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def _listed(parent_indices: np.ndarray, elements: pa.Array, count: int) -> pa.ListArray:
    """Group elements into `count` lists by parent index. This is the inverse of `_flatten_lists`."""
    return to_list_array(
        sizes_to_offsets(np.bincount(parent_indices, minlength=count)),
        elements.take(np.argsort(parent_indices, stable=True)),
    )
