"""Approximate nearest neighbour search by cosine similarity, avoiding an all-pairs comparison.

A hyperplane tree partitions profiles into fixed-size cells. Each query first searches its own cell to
bound the distance to its neighbours, then searches nearby cells within a budget. The budget is calibrated
on the data, using a brute-force search to locate the true neighbours of a sample of profiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.models import kernels
from gainboard.models.cells import HyperplaneTree
from gainboard.models.vectors import catalogue, sum_of, to_vectors
from gainboard.operators.players import join_players
from gainboard.operators.ranking import top_n_per_group
from gainboard.operators.skew import HotKeys, find_hot_keys, join_lookup
from gainboard.schema import OVERALL, PLAYERS, SKILLING
from gainboard.sources.batches import empty_dataframe
from gainboard.sources.scratch import materialize, materialize_if_large
from gainboard.sources.tables import scan_table

# Target fraction of true neighbours to retrieve. A recall of 1 makes the search exact.
DEFAULT_RECALL = 0.98
MIN_CELL_SIZE = 128
# Limits on collected and broadcast data: the tree, its training sample, and the probe queries that
# are searched by brute force. This many probes estimate recall to within about 0.01.
MAX_DEPTH = 16
SAMPLES_PER_CELL = 16
NUM_PROBES = 1000

_MATCH_SCHEMA = {"point": "bigint", "match": "bigint", "similarity": "double"}


def find_similar_players(
    spark: SparkSession, data_dir: str, count: int = 5, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return each player's `count` closest matches by skill distribution, as potential substitutes or rivals."""
    skills = scan_table(spark, data_dir, SKILLING).where(F.col("skill_name") != OVERALL)
    profiles = to_vectors(
        skills, ["player_id"], "skill_name", "exp", catalogue(skills, "skill_name")
    )
    player_profiles = join_players(
        profiles, scan_table(spark, data_dir, PLAYERS), columns=[]
    )
    return find_nearest_neighbours(player_profiles, count, recall)


def find_nearest_neighbours(
    profiles: DataFrame, count: int, recall: float, min_cell_size: int = MIN_CELL_SIZE
) -> DataFrame:
    """Return `neighbor_id`, `similarity` and rank (`place`) for each `player_id` with a non-zero `vector`."""
    unit_vectors = materialize(
        profiles.selectExpr("*", f"sqrt({sum_of('vector', 'x * x')}) AS length")
        .where("length > 0")
        .selectExpr("player_id", "transform(vector, x -> x / length) AS vector")
    )
    # Deduplicate identical profiles into one point. Ties break by lowest id, so only a point's first k
    # players can be neighbours. k is `count` + 1 because each player also matches themselves.
    k = count + 1
    points = materialize(
        top_n_per_group(unit_vectors, ["vector"], ["player_id"], k)
        .groupBy("vector")
        .agg(
            F.expr("min(player_id) AS point"),
            F.expr("collect_list(player_id) AS players"),
        )
    )
    matches = _search_candidates(points, k, recall, min_cell_size)
    top_matches = (
        top_n_per_group(matches, ["point"], [F.desc("similarity"), "match"], k)
        .groupBy("point")
        .agg(
            F.expr("sort_array(collect_list(struct(place, match, similarity))) AS best")
        )
        .join(points.select("point", "vector"), "point")
    )
    neighbours_expr = f"slice(filter(best, b -> b.match != player_id), 1, {count})"
    return (
        join_lookup(
            unit_vectors,
            materialize_if_large(top_matches),
            ["vector"],
            spread_by=["player_id"],
        )
        .selectExpr("player_id", f"posexplode({neighbours_expr}) AS (index, other)")
        .selectExpr(
            "player_id",
            "other.match AS neighbor_id",
            "other.similarity",
            "index + 1L AS place",
        )
    )


def _search_candidates(
    points: DataFrame, k: int, recall: float, min_cell_size: int
) -> DataFrame:
    """Return candidate rows in `_MATCH_SCHEMA` that include each point's `k` most similar players."""
    num_points = points.count()
    if not num_points:
        return empty_dataframe(points.sparkSession, _MATCH_SCHEMA)
    depth = min(MAX_DEPTH, max(num_points // min_cell_size, 1).bit_length() - 1)
    sample_size = max(SAMPLES_PER_CELL << depth, NUM_PROBES)
    sample = (
        points.sample(min(1.0, 2 * sample_size / num_points), seed=1)
        .orderBy(F.xxhash64("point"))
        .limit(sample_size)
    )
    sample = kernels.to_matrix(sample.select("vector").toArrow()["vector"])
    tree = HyperplaneTree.fit(sample, depth)
    planes = points.sparkSession.sparkContext.broadcast(tree.planes)

    # Median splits of the sample keep cells balanced. To handle any remaining skew, hot cells are salted:
    # indexed points by `shard` and queries by `party`. Each side is replicated across the other's salts.
    indexed_points = materialize(_with_cell(points, planes))
    hot_index_cells = find_hot_keys(indexed_points, ["cell"])
    indexed_points = indexed_points.withColumn("shard", _hash_salt(hot_index_cells))
    search_budget = _calibrate_search_budget(
        indexed_points, tree, sample[:NUM_PROBES], k, recall
    )
    queries = materialize(_plan_cell_searches(indexed_points, planes, k, search_budget))
    hot_query_cells = find_hot_keys(queries, ["cell"])
    queries = queries.withColumn("party", _hash_salt(hot_query_cells)).withColumn(
        "shard", _explode_salts(hot_index_cells)
    )
    return _score_candidates(
        queries, indexed_points.withColumn("party", _explode_salts(hot_query_cells)), k
    )


def _calibrate_search_budget(
    indexed_points: DataFrame,
    tree: HyperplaneTree,
    probes: np.ndarray,
    k: int,
    recall: float,
) -> float:
    """Return the budget, as a multiple of the search radius, at which the probes achieve the target `recall`."""
    if recall >= 1 or not tree.depth:
        return math.sqrt(tree.depth)
    probe_cells = tree.cells(probes)

    def find_batch_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            count = min(k, len(batch))
            for start, block in kernels.iter_similarity_blocks(
                probes, kernels.to_matrix(batch["vector"])
            ):
                probe_ids = np.arange(start, start + len(block))
                for same_cell_only in (False, True):
                    scores = (
                        np.where(probe_cells[probe_ids, None] == cells, block, -1)
                        if same_cell_only
                        else block
                    )
                    top_k = np.argpartition(scores, -count, axis=1)[:, -count:]
                    similarity = np.take_along_axis(scores, top_k, axis=1).ravel()
                    columns = [
                        probe_ids.repeat(count),
                        np.full(top_k.size, same_cell_only),
                        cells[top_k].ravel(),
                        similarity,
                    ]
                    yield pa.record_batch(
                        columns, ["probe", "at_home", "cell", "similarity"]
                    )

    schema = "probe long, at_home boolean, cell long, similarity double"
    candidates = indexed_points.select("vector", "cell").mapInArrow(
        find_batch_top_k, schema
    )
    top_k = (
        top_n_per_group(
            candidates, ["probe", "at_home"], [F.desc("similarity"), "cell"], k
        )
        .toArrow()
        .to_pandas()
    )
    radii = kernels.chord_distance(
        top_k[top_k.at_home].groupby("probe").similarity.min().to_numpy()
    )
    # Exclude rank 1, which is the probe's self-match.
    true_neighbours = top_k[~top_k.at_home & (top_k.place > 1)]
    costs = tree.costs(
        probes[true_neighbours.probe], true_neighbours.cell.to_numpy()
    ) / np.maximum(radii[true_neighbours.probe], 1e-12)
    return min(
        float(np.quantile(costs, recall, method="higher")), math.sqrt(tree.depth)
    )


def _hash_salt(hot_keys: HotKeys | None) -> Column:
    return F.pmod(F.hash("point"), hot_keys.slices_of_row()) if hot_keys else F.lit(0)


def _explode_salts(hot_keys: HotKeys | None) -> Column:
    return (
        F.explode(F.sequence(F.lit(0), hot_keys.slices_of_row() - 1))
        if hot_keys
        else F.lit(0)
    )


def _with_cell(points: DataFrame, planes: Broadcast) -> DataFrame:
    def add_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = HyperplaneTree(planes.value).cells(
                kernels.to_matrix(batch["vector"])
            )
            yield batch.append_column("cell", pa.array(cells))

    return points.mapInArrow(add_cell, f"{points.schema.toDDL()}, cell bigint")


def _score_candidates(
    queries: DataFrame, indexed_points: DataFrame, k: int
) -> DataFrame:
    """Return each query's closest matches per searched cell that meet its similarity threshold (`floor`)."""

    def score_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        indices = similarity = np.zeros((0, 0), int)
        if query_table.num_rows and candidate_table.num_rows:
            vectors = (
                kernels.to_matrix(table["vector"])
                for table in (query_table, candidate_table)
            )
            indices, similarity = kernels.find_top_k_similar(*vectors, k)
        meets_threshold = (
            similarity >= query_table["floor"].to_numpy()[: len(indices), None] - 1e-12
        )
        return pa.table(
            {
                "point": query_table["point"].take(meets_threshold.nonzero()[0]),
                "players": candidate_table["players"].take(indices[meets_threshold]),
                "similarity": np.minimum(similarity[meets_threshold], 1.0),
            }
        )

    cogroup_keys = ["cell", "shard", "party"]
    matches = (
        queries.groupBy(*cogroup_keys)
        .cogroup(indexed_points.groupBy(*cogroup_keys))
        .applyInArrow(
            score_group, "point bigint, players array<bigint>, similarity double"
        )
    )
    return matches.selectExpr("point", "explode(players) AS match", "similarity")


def _plan_cell_searches(
    indexed_points: DataFrame, planes: Broadcast, k: int, reach: float
) -> DataFrame:
    """Return one row per point and cell to search, with a similarity lower bound (`floor`) from its own cell."""

    def plan_searches(cell_points: pa.Table) -> pa.Table:
        vectors = kernels.to_matrix(cell_points["vector"])
        tree = HyperplaneTree(planes.value)
        has_k_points = len(vectors) >= k
        min_similarity = (
            kernels.find_top_k_similar(vectors, vectors, k)[1].min(axis=1)
            if has_k_points
            else -1.0
        )
        min_similarity = np.broadcast_to(min_similarity, len(vectors))
        indices, target_cells = tree.cells_within(
            vectors,
            kernels.chord_distance(min_similarity)
            * (reach if has_k_points else np.inf),
        )
        queries = cell_points.select(["point", "vector"]).take(indices)
        return queries.append_column("floor", [min_similarity[indices]]).append_column(
            "cell", [target_cells]
        )

    schema = "point bigint, vector array<double>, floor double, cell bigint"
    return indexed_points.groupBy("cell", "shard").applyInArrow(plan_searches, schema)
