"""Byte-level BPE tokenization with a word cache, so encoding cost scales with the number of distinct words."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from gainboard.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    ranges,
    hash_spans,
)

DEFAULT_FILE = "byte_bpe_50k.json"
# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Cache capacity per encoder, in words and token ids. The whole cache is cleared when the id buffer fills up.
REMEMBERED_WORDS = 1 << 21
REMEMBERED_IDS = 1 << 24

# The second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Texts are always split at the space in this sequence, so no word can contain it.
_SEPARATOR = "\x7f\x7f \x7f"


class BytePairEncoder:
    """Produces the same ids as the `tokenizers` library for a tokenizer file, without adding special tokens.

    No token crosses the boundary before a space that follows non-whitespace. Texts are split there,
    and each distinct word is encoded once with tiktoken, which is several times faster.
    """

    def __init__(self, path: str | None = None):
        """Load the local tokenizer file at `path`, which defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is no plain byte-level BPE tokenizer with ids in the order of its merges"
            )
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = _byte_by_character()
        self.ranks = {
            token.translate(char_to_byte).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in self.special
        }
        self.size = max(*self.ranks.values(), *self.special.values()) + 1
        self.dtype = np.min_scalar_type(self.size)
        self._ids, self._used = np.zeros(0, self.dtype), 0

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        special_tokens = self.special | {_SEPARATOR: self.size}
        return tiktoken.Encoding(
            "own",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat array of token ids. Null texts produce no tokens."""
        text_offsets, data = from_binary_array(texts.fill_null(""), np.uint8)
        word_offsets = _word_bounds(text_offsets, data)
        if self._used + 2 * len(data) >= len(self._ids):
            self._ids, self._used = (
                np.empty(max(REMEMBERED_IDS, 2 * len(data)), self.dtype),
                0,
            )
            # Hash table of (full word hash, offset into the id buffer, token count).
            self._words = np.zeros((REMEMBERED_WORDS, 3), np.int64)

        hashes = hash_spans(data, word_offsets[:-1], word_offsets[1:]).view(np.int64)
        entries = self._words.take(hashes & REMEMBERED_WORDS - 1, axis=0)
        cache_misses = np.flatnonzero(entries[:, 0] != hashes)
        if len(cache_misses):
            new_hashes, first_indices, inverse_indices = np.unique(
                hashes[cache_misses], return_index=True, return_inverse=True
            )
            new_entries = np.column_stack(
                [
                    new_hashes,
                    *self._merge(
                        to_binary_array(word_offsets, data).take(
                            cache_misses[first_indices]
                        )
                    ),
                ]
            )
            self._words[new_hashes & REMEMBERED_WORDS - 1] = new_entries
            entries[cache_misses] = new_entries[inverse_indices]
        _, starts, sizes = entries.T
        return sizes_to_offsets(sizes)[
            np.searchsorted(word_offsets, text_offsets)
        ], self._ids.take(ranges(starts, sizes))

    def _merge(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words into the id buffer and return each word's start offset and token count."""
        joined = pc.binary_join(
            to_list_array(np.array([0, len(words)]), words), _SEPARATOR.encode()
        )[0].as_py()
        ids = self._encoding.encode_to_numpy(
            joined.decode(), allowed_special="all", disallowed_special=()
        )
        ends = self._used + np.append(np.flatnonzero(ids == self.size), len(ids))
        starts = np.append(self._used, ends[:-1] + 1)
        self._ids[self._used : ends[-1]] = ids
        self._used = ends[-1]
        return starts, ends - starts


def _word_bounds(text_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (data[2:] == 0x20) & (data[1:-1] > 0x20)
    for byte in _WIDE_SPACE_BYTES:
        is_boundary[2:-1] &= data[:-2] != byte
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_default_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        config["normalizer"]
        or not uses_default_split
        or pre_tokenizer["add_prefix_space"]
        or "merges" not in model
    ):
        return False
    if any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _byte_by_character() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes map to themselves; the rest use code points from 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))
