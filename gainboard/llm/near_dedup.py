"""Find near-duplicate documents with LSH over similarity sketches, verifying matches on full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainboard.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    mix64,
    is_run_start,
    offsets_to_parent_indices,
    ranges,
    salt_hashes,
    label_components,
)
from gainboard.llm.buckets import Tile, read_tiles, filter_shared_buckets, build_tiles
from gainboard.llm.components import connected_components
from gainboard.llm.steps import store, row_struct
from gainboard.llm.text import TextBatch, map_text_batches
from gainboard.operators.ranking import top_n_per_group
from gainboard.operators.skew import join_lookup

BAND_WIDTH = 7
_EMPTY_BIN = np.iinfo(np.uint64).max
# Minimum weight of a set in a tile, so that both the set count and the shingle count are bounded.
_MIN_WEIGHT = 1000
_MATRIX_ENTRIES = 4_000_000


def find_near_duplicate_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    chunk_shingles: int = 400_000,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is an n-gram of `shingle_words` ASCII-lowercased words; a shorter text is a single shingle.
    Returns each row's `doc_id`, `n_shingles`, `component_id` (the smallest ID in its connected component)
    and `kept` (whether that is its own ID). Every edge is verified on the full sets, and the false negative
    rate for a pair at the threshold is about `miss_rate`.

    Texts without words never match. Rows with a null ID are kept, with a null `component_id`.
    Rows with the same ID share their edges. Each task compares two chunks of `chunk_shingles` at a time.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    bands = math.ceil(
        math.log(miss_rate) / math.log1p(-min(threshold**BAND_WIDTH, 1 - miss_rate))
    )
    docs = docs.selectExpr("bigint(doc_id) AS id", "text")
    sketch = map_text_batches(
        partial(_compute_fingerprints, width=shingle_words, bands=bands),
        "n_shingles long, digest binary, bands array<long>",
    )
    sketches = store(docs.select("id", sketch.alias("sketch")).select("id", "sketch.*"))

    # Deduplicate identical shingle sets, so that only the smallest ID enters the candidate search.
    eligible = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    canonical = eligible.groupBy("digest", "n_shingles")
    canonical = store(
        canonical.agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    )
    canonical_ids = canonical.selectExpr("digest", "id AS original")
    exact_edges = join_lookup(
        eligible, canonical_ids, ["digest"], spread_by=["id"]
    ).select("id", "original")

    members = filter_shared_buckets(
        canonical.selectExpr("id", "n_shingles", "explode(bands) AS bucket"), ["bucket"]
    )
    shingles = map_text_batches(
        partial(_shingle_lists, width=shingle_words), "array<long>"
    )
    candidates = docs.join(store(members.select("id").distinct()), "id", "left_semi")
    candidate_sets = store(
        candidates.distinct().select("id", shingles.alias("payload"))
    )
    pivot_components = store(
        connected_components(_links_to_pivots(members, candidate_sets, min_similarity))
    )
    non_pivots = members.where("id != pivot AND size > 2").join(
        pivot_components, "id", "left"
    )
    non_pivots = non_pivots.selectExpr(
        "bucket",
        "id",
        "nvl(component_id, id) AS class",
        f"greatest(n_shingles, {_MIN_WEIGHT}) AS weight",
    )
    tile_edges = build_tiles(non_pivots, ["bucket"], candidate_sets, chunk_shingles)
    tile_edges = tile_edges.mapInArrow(
        partial(_find_spanning_edges, least=min_similarity), "id long, linked_to long"
    )

    components = connected_components(
        pivot_components.union(exact_edges).union(tile_edges)
    )
    return sketches.join(components, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component_id, id) AS component_id",
        "coalesce(component_id = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, with all its columns.

    Ties on that ID are broken by a hash of the row. All rows with a null ID are kept.
    """
    clusters = find_near_duplicate_documents(docs, threshold, shingle_words)
    rows = docs.select(row_struct(), "doc_id")
    duplicate_ids = store(clusters.where("NOT kept").select("doc_id"))
    retained = rows.where("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = top_n_per_group(
        retained, ["doc_id"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return deduplicated.select("row.*").union(
        rows.where("doc_id IS NULL").select("row.*")
    )


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and a flat array of each text's sorted, distinct shingle hashes."""
    texts = TextBatch(pc.ascii_lower(column))
    is_short = (texts.word_counts > 0) & (texts.word_counts < width)
    sizes = np.maximum(texts.word_counts - width + 1, 0)
    short_text_hashes = texts.phrase_hashes(
        texts.word_bounds[:-1][is_short], texts.word_counts[is_short]
    )
    hashes = np.insert(
        texts.windows(width)[1],
        sizes_to_offsets(sizes)[:-1][is_short],
        short_text_hashes,
    )
    offsets = sizes_to_offsets(sizes + is_short)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = is_run_start(hashes)
    distinct_mask[offsets[offsets < len(hashes)]] = True
    return sizes_to_offsets(distinct_mask)[offsets], hashes[distinct_mask]


def similarity_sketches(
    offsets: np.ndarray, hashes: np.ndarray, bins: int
) -> np.ndarray:
    """Compute `bins` values per set. Two sets match in a bin with probability equal to their Jaccard similarity.

    Implements Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017. Each round hashes every
    element to a bin, and a bin keeps the minimum value from the earliest round that reached it. Round
    `bins + i` assigns all elements to bin i, so even a singleton set fills every bin. Later rounds can't
    change a full sketch, so a set of n elements costs about n + bins * log(bins).
    """
    sizes = np.diff(offsets)
    sketches = np.full((len(sizes), bins), _EMPTY_BIN)
    unfilled, rounds_done = np.flatnonzero(sizes), 0
    while len(unfilled):
        rounds = np.arange(
            rounds_done, min(rounds_done + rounds_done // 2 + 1, 2 * bins)
        )[:, None]
        round_hashes = mix64(
            salt_hashes(hashes[ranges(offsets[unfilled], sizes[unfilled])], rounds)
        )
        indices = ((round_hashes & 0xFFFFFF) * bins >> 24).view(np.int64)
        is_fallback = rounds[:, 0] >= bins
        indices[is_fallback] = rounds[is_fallback] - bins
        indices += np.repeat(unfilled * bins, sizes[unfilled])
        np.minimum.at(
            sketches.ravel(),
            indices.ravel(),
            (rounds.astype(np.uint64) << 44 | round_hashes >> 20).ravel(),
        )
        unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY_BIN]
        rounds_done += len(rounds)
    return sketches


def _compute_fingerprints(column: pa.Array, width: int, bands: int) -> pa.Array:
    offsets, hashes = shingle_sets(column, width)
    sketches = similarity_sketches(offsets, hashes, bands * BAND_WIDTH)
    band_keys = (
        mix64(salt_hashes(sketches, np.arange(bands * BAND_WIDTH)))
        .reshape(-1, BAND_WIDTH)
        .sum(axis=1)
    )
    return to_struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets)
            ]
        ),
        bands=to_list_array(np.arange(len(offsets)) * bands, band_keys.view(np.int64)),
    )


def _shingle_lists(column: pa.Array, width: int) -> pa.Array:
    offsets, hashes = shingle_sets(column, width)
    return to_list_array(offsets, hashes.view(np.int64))


def _links_to_pivots(members: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    pairs = store(members.where("id != pivot").select("id", "pivot").distinct())
    pairs = join_lookup(
        pairs, sets.toDF("pivot", "pivot_set"), ["pivot"], spread_by=["id"]
    ).join(sets, "id")
    intersection_size = F.size(F.array_intersect("payload", "pivot_set")).cast("long")
    total_size = F.size("payload").cast("long") + F.size("pivot_set")
    is_similar = (
        intersection_size * (least.numerator + least.denominator)
        >= total_size * least.numerator
    )
    return pairs.where(is_similar).select("id", "pivot")


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest for each tile, connecting pairs with a Jaccard similarity of `least` or more."""
    for batch in batches:
        edges = [np.zeros((2, 0), np.int64)]
        for tile in read_tiles(batch):
            sizes = np.diff(tile.bounds).astype(np.int64)
            scaled_intersections = _intersection_sizes(tile) * (
                least.numerator + least.denominator
            )
            pairs = tile.own_pairs(
                scaled_intersections >= (sizes[:, None] + sizes) * least.numerator
            )
            roots = tile.ids[label_components(len(sizes), *pairs)]
            edges.append(np.stack([tile.ids, roots])[:, roots != tile.ids])
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["id", "linked_to"])


def _intersection_sizes(tile: Tile) -> np.ndarray:
    """Count the shingles shared by each pair of distinct members, using incidence matrix products."""
    order = np.argsort(tile.values)
    run_starts = is_run_start(tile.values[order])
    is_shared = ~(run_starts & np.roll(run_starts, -1))
    members = offsets_to_parent_indices(tile.bounds)[order[is_shared]]
    shingles = np.cumsum(run_starts[is_shared]) - 1
    n_members = len(tile.ids)
    intersections = np.zeros((n_members, n_members), np.int64)
    block_size = _MATRIX_ENTRIES // n_members
    block_starts = np.flatnonzero(is_run_start(shingles // block_size))
    for start, end in pairwise([*block_starts, len(shingles)]):
        columns = shingles[start:end] % block_size
        incidence = np.zeros((n_members, columns[-1] + 1), np.float32)
        incidence[members[start:end], columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
