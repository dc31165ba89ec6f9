"""Vectorised word and line splitting and hashing for text batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gainboard.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    from_binary_array,
    mix64,
    offsets_to_parent_indices,
    ranges,
    salt_hashes,
    hash_spans,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Limit how much text is processed at once so that the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 512


class TextBatch:
    """Newline-terminated texts in one contiguous UTF-8 buffer. Null texts are treated as empty."""

    def __init__(self, column: pa.Array):
        terminated_texts = pc.binary_join_element_wise(
            column.fill_null("").cast(pa.string()), "", "\n"
        )
        self.bounds, self.data = from_binary_array(terminated_texts, np.uint8)
        self.count = len(column)
        self.in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        word_edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.word_starts = word_edges[0::2].copy()
        self.word_ends = word_edges[1::2].copy()
        self.word_bounds = np.searchsorted(self.word_starts, self.bounds)
        self.word_counts = np.diff(self.word_bounds)

    @cached_property
    def word_owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.word_bounds)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.word_starts, self.word_ends)

    @cached_property
    def line_bounds(self) -> np.ndarray:
        """The start offset of each line, followed by the end offset of the buffer."""
        return np.concatenate([[0], np.flatnonzero(self.data == 0x0A) + 1])

    @cached_property
    def continues_character(self) -> np.ndarray:
        return self.data & 0xC0 == 0x80

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every n-gram of `width` words within a single text."""
        num_windows = max(len(self.word_hashes) - width + 1, 0)
        window_hashes = np.zeros(num_windows, np.uint64)
        for offset in range(width):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += self.word_hashes[offset : offset + num_windows]
        start_indices = ranges(
            self.word_bounds[:-1], np.maximum(self.word_counts - width + 1, 0)
        )
        return start_indices, mix64(window_hashes[start_indices])

    def phrase_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Hash each non-empty phrase of `lengths[i]` words starting at word `start_indices[i]`."""
        salted_hashes = mix64(
            salt_hashes(
                self.word_hashes[ranges(start_indices, lengths)], ranges(1, lengths)
            )
        )
        return mix64(np.add.reduceat(salted_hashes, sizes_to_offsets(lengths)[:-1]))

    def characters_before(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert buffer byte offsets to code point offsets within the texts at `text_indices`."""
        continuation_offsets = np.flatnonzero(self.continues_character)
        text_starts = self.bounds - np.searchsorted(continuation_offsets, self.bounds)
        return (
            byte_offsets
            - np.searchsorted(continuation_offsets, byte_offsets)
            - text_starts[text_indices]
        )


def iter_text_slices(
    column: pa.Array, size: int = SLICE_BYTES, rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of at most `rows` texts and `size` bytes. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        max_end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = max(start + 1, min(max_end, start + rows))
        yield slice(start, end)
        start = end


def map_text_batches(
    batch_fn: Callable[..., pa.Array],
    result_type: str,
    text_col: Column | str = "text",
    beside: Sequence[str] = (),
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to the texts and the extra columns in `beside`, one slice at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(*(column[text_slice] for column in columns))
                for text_slice in iter_text_slices(columns[0])
            ]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in every filter that uses its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(text_col, *beside)
