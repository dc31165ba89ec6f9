"""Connected components of nodes that are linked by belonging to the same group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainboard.operators.ordered import OrderedGroups
from gainboard.operators.skew import join_lookup
from gainboard.sources.scratch import materialize, materialize_if_large


def connected_components(
    memberships: DataFrame, node_col: str, group_keys: Sequence[str]
) -> DataFrame:
    """Return one row per node that shares a group with another node: `node_col`, and a `root` that
    identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020) on memberships rather than pairs, so cost is linear in group size, not quadratic.
    Each iteration relabels every node as the node with the lowest hash within two hops, and drops
    single-node groups. The row count shrinks geometrically, regardless of the graph's diameter.
    """
    df = memberships.select(F.col(node_col).alias("node"), *group_keys)
    iterations = []
    for seed in count():
        contracted = materialize(
            _choose_representatives(df.distinct(), group_keys, seed)
        )
        if contracted.isEmpty():
            break
        iterations.append(contracted)
        df = contracted.select(F.col("leader").alias("node"), *group_keys)

    first_mapping, *later_mappings = (
        step.select("node", "leader").distinct() for step in iterations or [contracted]
    )
    return _resolve_roots(first_mapping, later_mappings).toDF(node_col, "root")


def _choose_representatives(
    df: DataFrame, group_keys: Sequence[str], seed: int
) -> DataFrame:
    """Return the memberships of multi-node groups, with each node's representative as `leader`."""

    def propagate_min(
        df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        groups = OrderedGroups.of(materialize_if_large(df), keys, order_by)
        return groups.totals(luckiest=(F.min, "luckiest")).rows

    priority = F.struct(F.xxhash64(F.lit(seed), "node").alias("luck"), "node")
    multi_node_groups = (
        OrderedGroups.of(materialize_if_large(df), group_keys, ["node"])
        .totals(luckiest=(F.min, priority), unluckiest=(F.max, priority))
        .rows.where("luckiest != unluckiest")
        .drop("unluckiest")
    )
    one_hop = propagate_min(multi_node_groups, ["node"], group_keys)
    two_hops = propagate_min(
        propagate_min(one_hop, group_keys, ["node"]), ["node"], group_keys
    )
    return two_hops.select("node", *group_keys, F.col("luckiest.node").alias("leader"))


def _resolve_roots(
    mapping: DataFrame, later_mappings: Sequence[DataFrame]
) -> DataFrame:
    """Replace each representative with its root, resolving the smaller, later mappings first."""
    if not later_mappings:
        return mapping
    roots = _resolve_roots(later_mappings[0], later_mappings[1:]).toDF("leader", "root")
    joined = join_lookup(mapping, roots, ["leader"], "left", spread_by=["node"])
    return joined.selectExpr("node", "coalesce(root, leader) AS leader")
