"""The array arithmetic that runs inside tasks, on one Arrow batch or one bounded group at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks get these functions with their closure, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The most entries of a similarity matrix that are held at once.
BLOCK_ENTRIES = 2_000_000


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays, with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def iter_similarity_blocks(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """The dot products of queries with points, some queries at a time, after the first one's row."""
    step = max(1, BLOCK_ENTRIES // len(points))
    for start in range(0, len(queries), step):
        yield start, queries[start : start + step] @ points.T


def find_top_k_similar(
    queries: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the rows of its `count` most similar points and those similarities, unsorted."""
    count = min(count, len(points))
    rows, similarities = [], []
    for _, block in iter_similarity_blocks(queries, points):
        best = np.argpartition(block, -count, axis=1)[:, -count:].copy()
        rows.append(best)
        similarities.append(np.take_along_axis(block, best, axis=1))
    return np.concatenate(rows), np.concatenate(similarities)


def chord_distance(similarity: np.ndarray) -> np.ndarray:
    """The distance between unit vectors that have this dot product."""
    return np.sqrt(np.maximum(2 - 2 * similarity, 0))
