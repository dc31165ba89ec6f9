"""Supervised text quality classifier using word embeddings built with random indexing.

Each word has a sparse random index vector derived from its hash. Its context vector is the sum of the
index vectors of adjacent words across the corpus (Sahlgren, "An introduction to random indexing", 2005).
Words are hashed into a fixed number of buckets, so none are out of vocabulary and the table size is constant.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainboard.llm.arrays import to_binary_array, mix64
from gainboard.llm.network import Network
from gainboard.llm.steps import store, aggregate_text_counters
from gainboard.llm.text import TextBatch, map_text_batches

ROW_BITS = 17
DIMENSIONS = 32
# Non-zero entries per index vector. Each entry's position and sign come from one byte of the hash.
NONZERO_ENTRIES = 4
NUM_FEATURES = 2 * DIMENSIONS + 3
_LONG_WORD = 24


@dataclass(frozen=True)
class QualityClassifier:
    """A broadcast table of context vectors (4 MB) and the network trained on them."""

    vectors: Broadcast
    network: Network

    def score(self, text: Column | str = "text") -> Column:
        """Return the calibrated probability of label 1, using only the full text. Empty texts are also scored."""
        vectors, network = self.vectors, self.network
        return map_text_batches(
            lambda texts: pa.array(
                network.probabilities(pool_features(texts, vectors.value))
            ),
            "double",
            text,
        )


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityClassifier:
    """Build word vectors from all documents and fit the network on at most `max_examples` labelled ones.

    `labels` has `doc_id` and `label` columns. Labels other than 0 and 1, null ids and labels without a document
    are ignored. Conflicting labels for an id resolve to the minimum, and rows are deduplicated. Sampling is
    deterministic, by id hash. With no training examples, every score is 0.5.
    """
    embedding_table = aggregate_text_counters(
        docs,
        DIMENSIONS << ROW_BITS,
        _accumulate_context_vectors,
        _normalize_and_quantize,
    ).reshape(-1, DIMENSIONS)
    vectors = docs.sparkSession.sparkContext.broadcast(embedding_table)

    def encode_features(texts: pa.Array) -> pa.Array:
        pooled = pool_features(texts, vectors.value).astype(np.float32)
        return to_binary_array(np.arange(len(texts) + 1) * NUM_FEATURES, pooled.ravel())

    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sample = store(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = examples.select(
        "doc_id", "label", map_text_batches(encode_features, "binary").alias("features")
    ).distinct()
    rows = examples.orderBy(sample_key, "features").limit(max_examples).collect()
    feature_matrix = np.frombuffer(
        b"".join(row.features for row in rows), np.float32
    ).reshape(-1, NUM_FEATURES)
    network = Network.fit(
        feature_matrix.astype(float), np.array([row.label for row in rows], float), seed
    )
    return QualityClassifier(vectors, network)


def pool_features(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return a feature matrix with one row per text.

    Each row starts with the mean context vector and the mean index vector of the words' spelling features (first
    byte, last byte and length), which also cover rare words. These are followed by two repetition features (the
    norm of the mean index vector and the fraction of words that repeat the previous one) and the log word count.
    """
    texts = TextBatch(column)
    buckets = _rows(texts.word_hashes)
    text_indices = texts.word_owners
    context_sums = [
        vectors.take(buckets[start:end], axis=0).sum(axis=0, dtype=np.int64)
        for start, end in pairwise(texts.word_bounds.tolist())
    ]
    spelling_features = (
        texts.data[texts.word_starts],
        texts.data[texts.word_ends - 1],
        np.minimum(texts.word_ends - texts.word_starts, _LONG_WORD),
    )
    spelling_counts = np.hstack(
        [
            np.bincount(
                text_indices * 256 + feature, minlength=texts.count * 256
            ).reshape(-1, 256)
            for feature in spelling_features
        ]
    )
    feature_ids = np.arange(spelling_counts.shape[1])
    spelling_sums = spelling_counts @ _sum_index_vectors(
        mix64(feature_ids.astype(np.uint64) + 1), feature_ids, len(feature_ids)
    )
    index_norms = np.linalg.norm(
        _sum_index_vectors(texts.word_hashes, text_indices, texts.count), axis=1
    )
    is_repeat = (np.diff(texts.word_hashes) == 0) & (np.diff(text_indices) == 0)
    sums = np.column_stack(
        [
            context_sums,
            spelling_sums,
            index_norms,
            np.bincount(text_indices[1:][is_repeat], minlength=texts.count),
        ]
    )
    return np.column_stack(
        [sums / np.maximum(texts.word_counts, 1)[:, None], np.log1p(texts.word_counts)]
    )


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - ROW_BITS).view(np.int64)


def _index_vectors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of each index vector's non-zero entries."""
    entries = hashes.astype("<u4").view(np.int8).reshape(-1, NONZERO_ENTRIES)
    return entries & DIMENSIONS - 1, entries >> 7 | 1


def _sum_index_vectors(
    hashes: np.ndarray, groups: np.ndarray, count: int
) -> np.ndarray:
    positions, signs = _index_vectors(hashes)
    flat_indices = groups[:, None] * DIMENSIONS + positions
    return np.bincount(flat_indices.ravel(), signs.ravel(), count * DIMENSIONS).reshape(
        count, DIMENSIONS
    )


def _accumulate_context_vectors(sums: np.ndarray, column: pa.Array) -> None:
    texts = TextBatch(column)
    row_offsets = _rows(texts.word_hashes)[:, None] * DIMENSIONS
    positions, signs = _index_vectors(texts.word_hashes)
    same_text = (np.diff(texts.word_owners) == 0)[:, None]
    left, right = slice(None, -1), slice(1, None)
    for word, neighbour in ((left, right), (right, left)):
        increments = (signs[neighbour] * same_text).astype(np.int64)
        np.add.at(
            sums, (row_offsets[word] + positions[neighbour]).ravel(), increments.ravel()
        )


def _normalize_and_quantize(sums: np.ndarray) -> np.ndarray:
    rows = sums.reshape(-1, DIMENSIONS).astype(float)
    return (
        np.rint(127 * rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1))
        .astype(np.int8)
        .ravel()
    )
