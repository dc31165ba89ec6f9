"""A balanced tree that partitions the profile space into cells and finds the cells near a point."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class HyperplaneTree:
    """A binary tree where node n (1-based) splits on `planes[n, :-1] . x = planes[n, -1]` into 2n and 2n + 1.

    The path cost from a point to a cell is the L2 norm of the point's distances to the hyperplanes crossed.
    It is therefore at most `sqrt(depth)` times the distance to any point in the cell.
    """

    planes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> HyperplaneTree:
        """Build `depth` levels, splitting each node's points at the median of their first principal component."""
        planes = np.zeros((2**depth, sample.shape[1] + 1))
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                centred = points - points.mean(axis=0)
                normal = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
                planes[node] = *normal, np.median(points @ normal)
            right_mask = points @ planes[node, :-1] > planes[node, -1]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~right_mask],
                points[right_mask],
            )
        return cls(planes)

    @property
    def depth(self) -> int:
        return len(self.planes).bit_length() - 1

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell that contains each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._margins(points, nodes) > 0)
        return nodes

    def costs(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the path cost from each point to its corresponding cell in `cells`."""
        squared_costs = np.zeros(len(points))
        for height in range(self.depth):
            margins = self._margins(points, cells >> height + 1)
            squared_costs += ((margins > 0) != (cells >> height & 1)) * margins**2
        return np.sqrt(squared_costs)

    def cells_within(
        self, points: np.ndarray, max_costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and cells, for every cell within a point's maximum cost."""
        indices = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        remaining_budgets = max_costs**2 + 1e-12
        for _ in range(self.depth):
            margins = self._margins(points[indices], nodes)
            near_children = 2 * nodes + (margins > 0)
            can_cross = margins**2 <= remaining_budgets
            indices = np.concatenate([indices, indices[can_cross]])
            nodes = np.concatenate([near_children, near_children[can_cross] ^ 1])
            remaining_budgets = np.concatenate(
                [remaining_budgets, (remaining_budgets - margins**2)[can_cross]]
            )
        return indices, nodes

    def _margins(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        planes = self.planes[nodes]
        return (points * planes[:, :-1]).sum(axis=1) - planes[:, -1]
