"""Connected components of an edge list, computed by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainboard.llm.steps import store
from gainboard.operators.skew import join_lookup


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `id` and `component_id` (the smallest reachable id) for each node connected to another node.

    `edge_list` has two id columns. Each iteration relabels a node with the lowest-ranked node among itself
    and its neighbours, then drops self-loops. Even iterations rank by id, which resolves cliques and stars
    immediately. Odd iterations rank by a reseeded hash, which shrinks any graph by a constant factor.
    """
    edges = store(edge_list.toDF("a", "b").where("a != b").distinct())
    leader_mappings = []
    for seed in count():
        endpoints = edges.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
        rank_a, rank_b = (
            F.xxhash64(F.lit(seed), col_name) if seed % 2 else F.col(col_name)
            for col_name in "ab"
        )
        leader = F.min_by(
            F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")),
            F.least(rank_a, rank_b),
        )
        leader_mappings.append(
            store(endpoints.groupBy("id").agg(leader.alias("leader")))
        )
        relabelled = join_lookup(
            endpoints, leader_mappings[-1], ["id"], spread_by=["a", "b"]
        )
        relabelled = relabelled.groupBy("a", "b").agg(
            F.min("leader").alias("low"), F.max("leader").alias("high")
        )
        edges = store(
            relabelled.where("low != high")
            .selectExpr("low AS a", "high AS b")
            .distinct()
        )
        if edges.isEmpty():
            break

    roots = leader_mappings.pop()
    if not leader_mappings:
        return roots.toDF("id", "component_id")
    for leaders in reversed(leader_mappings):
        with_roots = join_lookup(
            leaders, roots.toDF("leader", "root"), ["leader"], "left", spread_by=["id"]
        )
        roots = with_roots.selectExpr("id", "coalesce(root, leader) AS leader")
    roots = store(roots)
    component_ids = roots.groupBy("leader").agg(F.min("id").alias("component_id"))
    return join_lookup(roots, component_ids, ["leader"], spread_by=["id"]).select(
        "id", "component_id"
    )
