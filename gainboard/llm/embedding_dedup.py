"""Near-duplicate vector detection using random-hyperplane LSH, verified by exact cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainboard.llm.arrays import to_list_array, ranges, label_components
from gainboard.llm.buckets import read_tiles, filter_shared_buckets, build_tiles
from gainboard.llm.components import connected_components
from gainboard.llm.steps import store
from gainboard.operators.skew import join_lookup

_BUCKET_KEYS = ["label", "width", "hash_table", "signature"]
# Signature bits beyond those needed to index a label's vectors, so unrelated vectors rarely collide.
_SPARE_BITS = 4
# Buckets up to this size aren't worth searching for cliques.
_SMALL_BUCKET_SIZE = 8
_HASH_BATCH_SIZE = 1024

_VALID_VECTOR_FILTER = """label IS NOT NULL AND exists(payload, x -> x != 0)
             AND forall(payload, x -> coalesce(abs(x) < double('inf'), false))"""


@dataclass(frozen=True)
class Hyperplanes:
    """An LSH family of `tables` independent hashes, each made of the signs of `bits` random projections."""

    bits: int
    tables: int
    seed: int
    _directions: dict[int, np.ndarray] = field(default_factory=dict, compare=False)

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> Hyperplanes:
        """Choose enough tables that a pair at the threshold is missed with probability at most `miss_rate`."""
        bits = num_vectors.bit_length() + _SPARE_BITS
        collision_prob = min(
            (1 - math.acos(threshold) / math.pi) ** bits, 1 - miss_rate
        )
        return cls(
            bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), seed
        )

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the LSH signatures, with one row per vector and one column per hash table."""
        dim = unit_vectors.shape[1]
        if dim not in self._directions:
            rng = np.random.default_rng([self.seed, dim])
            self._directions[dim] = rng.standard_normal((dim, self.tables * self.bits))
        signs = (unit_vectors @ self._directions[dim] > 0).reshape(
            len(unit_vectors), self.tables, self.bits
        )
        return signs @ (1 << np.arange(self.bits))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    chunk_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Match vectors with the same `label` and dimension whose cosine similarity is at least `threshold`.

    Expects `vec_id`, `embedding` and `label`. For each row, returns `vec_id`, `n_links` (the number of direct
    matches), `component_id` (the smallest reachable id) and `kept` (whether `component_id` equals `vec_id`).
    Similarity is computed in double precision. Pairs below the threshold never match, and a pair above it
    is missed with probability at most `miss_rate`.

    A vector has no matches if it is null, empty or zero, has a null or non-finite element, or has no
    label. Rows with a null id are kept, with a null `component_id`. Rows that share an id are treated as
    one vector, using the maximum `(label, embedding)`. A task compares two chunks of about `chunk_size`
    vectors at a time.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS id", "label", "embedding AS payload"
    )
    deduplicated = rows.where(f"id IS NOT NULL AND {_VALID_VECTOR_FILTER}").groupBy(
        "id"
    )
    deduplicated = deduplicated.agg(F.max(F.struct("label", "payload")).alias("row"))
    vectors = store(
        deduplicated.selectExpr("id", "row.*", "size(row.payload) AS width")
    )
    max_vectors_per_label = (
        vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    )
    planes = Hyperplanes.sized_for(
        max_vectors_per_label or 0, threshold, miss_rate, seed
    )

    def hash_vectors(column: pa.Array) -> pa.Array:
        return _compute_signatures(column, planes)

    signatures = F.posexplode(
        F.arrow_udf(hash_vectors, "array<long>")("payload")
    ).alias("hash_table", "signature")
    members = filter_shared_buckets(
        store(vectors.select("id", "label", "width", signatures)), _BUCKET_KEYS
    )
    payloads = vectors.select("id", "payload")
    cliques = _assign_cliques(members, payloads, threshold)
    classified = members.join(cliques, "id", "left").selectExpr(
        "*", "nvl(clique, id) AS class", "1 AS weight"
    )
    tile_edges = store(
        build_tiles(classified, _BUCKET_KEYS, payloads, chunk_size).mapInArrow(
            partial(_find_similar_pairs, planes=planes, threshold=threshold),
            "id long, linked_to long, n_links long",
        )
    )

    clique_degrees = cliques.groupBy("clique").agg((F.count("*") - 1).alias("n_links"))
    clique_edges = join_lookup(
        cliques, clique_degrees, ["clique"], spread_by=["id"]
    ).select("id", "clique", "n_links")
    edges = tile_edges.union(clique_edges)
    degrees = edges.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = store(degrees.join(connected_components(edges.drop("n_links")), "id"))
    return rows.join(components, "id", "left").selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
        "coalesce(component_id = id, true) AS kept",
    )


def _assign_cliques(
    members: DataFrame, payloads: DataFrame, threshold: float
) -> DataFrame:
    """Return `id` and `clique`, the smallest pivot id within half the threshold angle of the vector.

    By the triangle inequality all vectors in a clique match, so their edges are counted, not materialized.
    """

    def compute_cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = np.empty(len(left))
        for (rows, lhs), (_, rhs) in zip(
            _iter_normalized_blocks(left), _iter_normalized_blocks(right), strict=True
        ):
            similarities[rows] = (lhs * rhs).sum(axis=1)
        return pa.array(similarities)

    pairs = store(
        members.where(F.col("size") > _SMALL_BUCKET_SIZE)
        .select("id", "pivot")
        .distinct()
    )
    pairs = join_lookup(
        pairs, payloads.toDF("pivot", "centre"), ["pivot"], spread_by=["id"]
    )
    cosine = F.arrow_udf(compute_cosine_similarity, "double")("payload", "centre")
    is_near_pivot = (F.col("id") == F.col("pivot")) | (
        F.col("cosine") > math.sqrt((1 + threshold) / 2) + 1e-12
    )
    pivot_matches = (
        pairs.join(payloads, "id").withColumn("cosine", cosine).where(is_near_pivot)
    )
    return store(pivot_matches.groupBy("id").agg(F.min("pivot").alias("clique")))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling it first to avoid overflow when squaring."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _iter_normalized_blocks(
    column: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and their unit vectors, in blocks of vectors with the same dimension."""
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy()
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        matching_rows = np.flatnonzero(dims == dim)
        for rows in np.array_split(
            matching_rows, math.ceil(len(matching_rows) / _HASH_BATCH_SIZE)
        ):
            yield rows, _normalize_vectors(
                values[ranges(offsets[rows], dims[rows])].reshape(len(rows), dim)
            )


def _compute_signatures(column: pa.ListArray, planes: Hyperplanes) -> pa.ListArray:
    signatures = np.empty((len(column), planes.tables), np.int64)
    for rows, unit_vectors in _iter_normalized_blocks(column):
        signatures[rows] = planes.signatures(unit_vectors)
    return to_list_array(np.arange(len(column) + 1) * planes.tables, signatures.ravel())


def _find_similar_pairs(
    batches: Iterator[pa.RecordBatch], planes: Hyperplanes, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Emit one row per tile and matched vector. A pair is counted only in the first table where it collides."""
    for batch in batches:
        matches = [np.zeros((3, 0), np.int64)]
        for table_idx, tile in zip(
            batch["hash_table"].to_pylist(), read_tiles(batch), strict=True
        ):
            unit_vectors = _normalize_vectors(tile.values.reshape(len(tile.ids), -1))
            left, right = tile.own_pairs(unit_vectors @ unit_vectors.T >= threshold)
            if not len(left):
                continue
            for prev_signatures in planes.signatures(unit_vectors).T[:table_idx]:
                is_new = prev_signatures[left] != prev_signatures[right]
                left, right = left[is_new], right[is_new]
            degrees = np.bincount(
                np.concatenate([left, right]), minlength=len(unit_vectors)
            )
            roots = label_components(len(unit_vectors), left, right)
            matches.append(
                np.stack([tile.ids, tile.ids[roots], degrees])[:, degrees > 0]
            )
        yield pa.record_batch(
            list(np.concatenate(matches, axis=1)), ["id", "linked_to", "n_links"]
        )
