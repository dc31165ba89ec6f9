"""Gradient-boosted trees for binary classification, fitted on a bounded sample and applied as a SQL expression.

The trees are oblivious: all nodes at the same depth share one split. Each tree is therefore a list of splits
and a table of leaf values, and the whole model is a single literal in the query plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from gainboard.functions.values import typed_literal
from gainboard.llm.network import sigmoid

NUM_TREES = 60
TREE_DEPTH = 4
LEARNING_RATE = 0.3
LEAF_PENALTY = 1.0
SPLITS_PER_FEATURE = 16

_TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>"
)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees.

    Level i of a tree tests whether feature `features[i]` exceeds `cuts[i]`. The results form the bits of an
    index into `leaves`.
    """

    trees: Sequence[dict[str, list]]

    @classmethod
    def fit(cls, examples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Minimize log loss with Newton boosting, greedily choosing the best split at each level."""
        quantiles = np.linspace(0, 1, SPLITS_PER_FEATURE, endpoint=False)
        splits = [
            (feature, float(threshold))
            for feature, values in enumerate(examples.T)
            for threshold in np.unique(np.quantile(values, quantiles, method="lower"))
        ]
        split_masks = np.column_stack(
            [examples[:, feature] > threshold for feature, threshold in splits]
        ).astype(float)
        logits, trees = np.zeros(len(labels)), []
        for _ in range(NUM_TREES):
            probabilities = sigmoid(logits)
            derivatives = np.stack(
                [labels - probabilities, probabilities * (1 - probabilities)]
            )
            nodes, selected_splits = np.zeros(len(labels), np.int64), []
            for level in range(TREE_DEPTH):
                node_derivatives = derivatives[:, None, :] * (
                    nodes == np.arange(2**level)[:, None]
                )
                right = node_derivatives @ split_masks
                left = node_derivatives.sum(axis=2, keepdims=True) - right
                best = (
                    sum(
                        neg_grad**2 / (hess + LEAF_PENALTY)
                        for neg_grad, hess in (right, left)
                    )
                    .sum(axis=0)
                    .argmax()
                )
                nodes = 2 * nodes + (split_masks[:, best] > 0)
                selected_splits.append(splits[best])
            neg_grad, hess = (
                np.bincount(nodes, derivative, 2**TREE_DEPTH)
                for derivative in derivatives
            )
            leaf_values = LEARNING_RATE * neg_grad / (hess + LEAF_PENALTY)
            logits += leaf_values[nodes]
            features, thresholds = map(list, zip(*selected_splits, strict=True))
            trees.append(
                {
                    "features": features,
                    "cuts": thresholds,
                    "leaves": leaf_values.tolist(),
                }
            )
        return cls(trees)

    def logits(self, examples: np.ndarray) -> np.ndarray:
        bit_weights = 2 ** np.arange(TREE_DEPTH)[::-1]
        leaf_values = (
            np.take(
                tree["leaves"],
                (examples[:, tree["features"]] > tree["cuts"]) @ bit_weights,
            )
            for tree in self.trees
        )
        return sum(leaf_values, np.zeros(len(examples)))

    def logit(self, features: Column) -> Column:
        """Return the logit for an array column of features. The column must be cheap to evaluate."""

        def get_leaf_value(tree: Column) -> Column:
            conditions = [
                F.get(features, tree["features"][i]) > tree["cuts"][i]
                for i in range(TREE_DEPTH)
            ]
            bits = (
                condition.cast("int") * 2**position
                for position, condition in enumerate(reversed(conditions))
            )
            return F.get(tree["leaves"], sum(bits, F.lit(0)))

        return F.aggregate(
            typed_literal(list(self.trees), _TREES_SCHEMA),
            F.lit(0.0),
            lambda acc, tree: acc + get_leaf_value(tree),
        )
