"""Pairwise comparison within hash buckets, without materializing all pairs or capping bucket size.

An operator first compares each member with its bucket's pivot, which assigns most members to classes
whose internal pairs need no further comparison. The remaining work is partitioned into tiles of bounded
size, and a task compares the members of each tile as a matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainboard.llm.steps import store
from gainboard.operators.skew import join_lookup


def filter_shared_buckets(members: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Keep rows in buckets with multiple members, adding the bucket's `size` and its smallest id as `pivot`."""
    bucket_stats = members.groupBy(*bucket_keys).agg(
        F.count("*").alias("size"), F.min("id").alias("pivot")
    )
    return store(
        join_lookup(
            members,
            store(bucket_stats.where("size > 1")),
            bucket_keys,
            spread_by=["id"],
        )
    )


def build_tiles(
    members: DataFrame,
    bucket_keys: Sequence[str],
    payloads: DataFrame,
    chunk_weight: int,
) -> DataFrame:
    """Return one row per tile, assigning each cross-class pair in a bucket to exactly one tile.

    `members` has `id`, `class` and `weight`, and `payloads` has `id` and the array `payload`. Each bucket is
    hash-partitioned into chunks of about `chunk_weight`, and a tile holds one or two chunks. The class with
    the largest weight gets dedicated chunks that are never paired with each other, so a large group of
    duplicates has linear rather than quadratic cost.
    """
    members = store(members.select(*bucket_keys, "id", "class", "weight"))
    class_weights = members.groupBy(*bucket_keys, "class").agg(
        F.sum("weight").alias("weight")
    )
    total_weight = F.sum("weight")
    max_weight = F.max("weight")
    core_weight = F.when(total_weight > chunk_weight, max_weight).otherwise(0)
    layouts = class_weights.groupBy(*bucket_keys).agg(
        F.count("*").alias("classes"),
        F.when(total_weight > chunk_weight, F.max_by("class", "weight")).alias("core"),
        F.ceil(core_weight / chunk_weight).alias("core_chunks"),
        F.ceil((total_weight - core_weight) / chunk_weight).alias("mixed_chunks"),
    )
    assignments = join_lookup(
        members, store(layouts.where("classes > 1")), bucket_keys, spread_by=["id"]
    ).selectExpr(
        *bucket_keys,
        "id",
        "class",
        """if(class <=> core, mixed_chunks + pmod(xxhash64(id), core_chunks), pmod(xxhash64(id), mixed_chunks))
           AS chunk""",
        "explode(sequence(0, mixed_chunks + if(class <=> core, 0, core_chunks) - 1)) AS other",
    )
    member = F.struct(
        "id", "class", F.sign(F.col("chunk") - F.col("other")).alias("side"), "payload"
    )
    tile_keys = [
        *bucket_keys,
        F.least("chunk", "other").alias("low"),
        F.greatest("chunk", "other").alias("high"),
    ]
    return (
        assignments.join(payloads, "id")
        .groupBy(*tile_keys)
        .agg(F.collect_list(member).alias("members"))
    )


@dataclass(frozen=True)
class Tile:
    """The members of one tile. Member i's payload is `values[bounds[i]:bounds[i + 1]]`."""

    ids: np.ndarray
    classes: np.ndarray
    sides: np.ndarray
    bounds: np.ndarray
    values: np.ndarray

    def own_pairs(self, is_similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct pairs marked in a symmetric matrix that are assigned to this tile."""
        left, right = np.nonzero(is_similar)
        is_assigned = (left < right) & (self.classes[left] != self.classes[right])
        is_assigned &= self.sides[left] == -self.sides[right]
        return left[is_assigned], right[is_assigned]


def read_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    """Yield a `Tile` for each row in a batch of `build_tiles` output."""
    members = batch["members"].values
    ids, classes, sides = (
        members.field(name).to_numpy() for name in ("id", "class", "side")
    )
    payloads = members.field("payload")
    offsets = payloads.offsets.to_numpy()
    values = payloads.values.to_numpy()
    for start, end in pairwise(batch["members"].offsets.to_pylist()):
        span = slice(start, end)
        tile_offsets = offsets[start : end + 1] - offsets[start]
        yield Tile(
            ids[span],
            classes[span],
            sides[span],
            tile_offsets,
            values[offsets[start] : offsets[end]],
        )
