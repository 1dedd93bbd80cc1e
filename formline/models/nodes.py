"""Convert fitted trees between NumPy arrays and the node table that ``pyspark.ml`` saves."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays, with nodes in preorder. Leaves have child indices of -1.

    A row goes left when its ``feature`` is at most the ``threshold``. ``margin`` is what a leaf adds to the log odds.
    """

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    margin: np.ndarray

    @property
    def leaves(self) -> np.ndarray:
        """Indices of the leaf nodes, from left to right."""
        return np.flatnonzero(self.left < 0)

    def leaf_boxes(self, num_features: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower (exclusive) and upper (inclusive) bounds of every feature for each leaf."""
        low, high = (
            np.full((len(self.left), num_features), bound)
            for bound in (-np.inf, np.inf)
        )
        level = np.array([0])
        while len(level := level[self.left[level] >= 0]):
            left = self.left[level]
            right = self.right[level]
            feature = self.feature[level]
            low[left], low[right], high[left], high[right] = (
                low[level],
                low[level],
                high[level],
                high[level],
            )
            high[left, feature] = np.minimum(
                high[level, feature], self.threshold[level]
            )
            low[right, feature] = np.maximum(low[level, feature], self.threshold[level])
            level = np.concatenate([left, right])
        return low[self.leaves], high[self.leaves]


def read_trees(node_table: DataFrame, scales: list[float]) -> list[Tree]:
    """Read the trees of a saved ensemble, multiplying each tree's predictions by its scale."""
    nodes_df = node_table.select(
        "treeID",
        "nodeData.id",
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.col("nodeData.prediction").alias("margin"),
    )
    table = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_ids = table["treeID"].to_numpy()
    columns = {name: table[name].to_numpy() for name in Tree._fields}
    columns["margin"] = columns["margin"] * np.array(scales)[tree_ids]
    roots = np.flatnonzero(np.diff(tree_ids)) + 1
    return [
        Tree(*arrays)
        for arrays in zip(
            *(np.split(values, roots) for values in columns.values()), strict=True
        )
    ]


def build_node_table(
    tree_id: int, nodes: np.ndarray, thresholds: Sequence[np.ndarray]
) -> pa.Table:
    """Convert a ``grow_tree`` result to saved ensemble rows. ``thresholds`` separate each feature's bins."""
    left = nodes["left"].tolist()
    preorder = []
    stack = [0]
    while stack:
        preorder.append(node := stack.pop())
        if left[node] != node:
            stack += [left[node] + 1, left[node]]
    new_ids = np.argsort(preorder).astype(np.int32)
    nodes = nodes[preorder]
    is_split = nodes["left"] != preorder
    split_specs = zip(
        is_split.tolist(), nodes["feature"].tolist(), nodes["cut"].tolist(), strict=True
    )
    split_thresholds = [
        [thresholds[feature][cut]] if has_split else []
        for has_split, feature, cut in split_specs
    ]
    split = {
        "featureIndex": np.where(is_split, nodes["feature"], -1),
        "leftCategoriesOrThreshold": pa.array(split_thresholds, pa.list_(pa.float64())),
        "numCategories": np.full(len(nodes), -1, np.int32),
    }
    # Scoring and feature importances do not need node variance, so the sum of squares is not computed.
    nan_values = np.full(len(nodes), np.nan)
    node_data = {
        "id": np.arange(len(nodes), dtype=np.int32),
        "prediction": nodes["value"].copy(),
        "impurity": nan_values,
        "impurityStats": np.column_stack(
            [nodes["weight"], nodes["weight"] * nodes["value"], nan_values]
        ).tolist(),
        "rawCount": nodes["rows"].copy(),
        "gain": np.where(is_split, nodes["gain"], -1),
        "leftChild": np.where(is_split, new_ids[nodes["left"]], -1),
        "rightChild": np.where(is_split, new_ids[nodes["left"] + is_split], -1),
        "split": pa.record_batch(split).to_struct_array(),
    }
    tree_ids = np.full(len(nodes), tree_id, np.int32)
    return pa.table(
        {"treeID": tree_ids, "nodeData": pa.record_batch(node_data).to_struct_array()}
    )
