from __future__ import annotations

import os
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gainboard.llm.arrays import (
    merge_spans,
    compress_array,
    label_components,
    decompress_array,
)
from gainboard.llm.near_dedup import similarity_sketches
from gainboard.llm.network import Network, fit_temperature, sigmoid
from gainboard.llm.text import TextBatch, iter_text_slices
from gainboard.llm.tokens import DEFAULT_FILE, BytePairEncoder
from tests.llm.corpus import compute_connected_components, words_of

FRAGMENTS = [
    *"ab1. \n\t\r\x00\x1c\x7f\x85  　é😀",
    "'s",
    "  ",
    "<|endoftext|>",
    "longerword",
]
text_lists = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    min_size=1,
    max_size=6,
)


@cache
def both_tokenizers() -> tuple[BytePairEncoder, Tokenizer]:
    return BytePairEncoder(), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )


@settings(deadline=None)
@given(text_lists)
def test_word_hashes_match_iff_words_are_equal(texts):
    batch = TextBatch(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in words_of(text)]
    assert batch.word_counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = batch.word_hashes.tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(deadline=None, max_examples=400)
@given(text_lists)
def test_token_ids_match_tokenizers_library(texts):
    encoder, reference = both_tokenizers()
    offsets, ids = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_encoder_resets_cache_when_full(monkeypatch):
    monkeypatch.setattr("gainboard.llm.tokens.REMEMBERED_IDS", 64)
    monkeypatch.setattr("gainboard.llm.tokens.REMEMBERED_WORDS", 4)
    encoder = BytePairEncoder()
    reference = both_tokenizers()[1]
    for n in range(50):
        text = f"the word{n} and the rest " * (1 + n % 7)
        assert (
            encoder.encode(pa.array([text]))[1].tolist() == reference.encode(text).ids
        )


def test_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_slices_cover_all_rows_and_isolate_long_texts():
    column = pa.array(["ab", None, "c" * 50, "d", "e", "f", "g"])
    assert list(iter_text_slices(column, size=10, rows=3)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


@pytest.mark.parametrize("dtype", [np.bool_, np.int32, np.uint64, np.float64])
@pytest.mark.parametrize("size", [0, 3, 200_000])
def test_array_compression_round_trip(dtype, size):
    values = (np.random.default_rng(0).random(size) * 1e6).astype(dtype)
    assert np.array_equal(decompress_array(compress_array(values), dtype), values)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_components_and_merged_spans_match_reference(pairs):
    left, right = np.array(pairs, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(label_components(30, left, right))
    ) == compute_connected_components(range(30), pairs)
    starts, ends = merge_spans(left, left + right % 4 + 1)
    covered = [
        position for span in zip(starts, ends, strict=True) for position in range(*span)
    ]
    assert covered == sorted(
        {start + offset for start, size in pairs for offset in range(size % 4 + 1)}
    )
    assert (starts[1:] > ends[:-1]).all()


@pytest.mark.parametrize("third", [1, 10, 1000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(third):
    rng, estimates = np.random.default_rng(1), []
    for _ in range(40):
        elements = rng.integers(2**63, size=3 * third).astype(np.uint64)
        overlapping_sets = np.concatenate([elements[: 2 * third], elements[third:]])
        left, right = similarity_sketches(
            np.array([0, 2 * third, 4 * third]), overlapping_sets, 128
        )
        assert len(set(left)) == 128
        estimates.append((left == right).mean())
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.025)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(2).standard_normal((3000, 2))
    labels = features.prod(axis=1) > 0
    network = Network.fit(features[:2000], labels[:2000].astype(float))
    assert (
        (network.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.standard_normal(20_000) * 2
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)
