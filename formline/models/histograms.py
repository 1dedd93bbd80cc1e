"""A regression tree on binned rows: tasks sum their rows per node, feature and bin, and the sums decide the splits.

Rows come in blocks of ``(bins, sign, weight, margin)``. ``bins`` has a line of bytes per feature, ``sign`` is the label
as -1 or 1, ``weight`` is None when all rows count alike, and ``margin``, half the log odds, is None before the first
tree. Sums start with the count of the rows and end with their weight, which may be that count, and their residuals.
"""

import gc
import math
from collections.abc import Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD

Block = tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray | None]

# A tree as it travels to the tasks: its route, and what each node adds to the margin.
Step = tuple[np.ndarray, np.ndarray]

# Nodes are numbered level by level. A row goes to ``left``, or to the node after it when its bin exceeds ``cut``.
# A leaf leads to itself.
_ROUTING_DTYPE = np.dtype(
    [("left", "i4"), ("feature", "i4"), ("cut", "u1"), ("level", "u1")]
)
NODE_DTYPE = np.dtype(
    [
        *_ROUTING_DTYPE.descr,
        ("rows", "i8"),
        ("weight", "f8"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)
_NO_SPLIT_BIN = 255

# Near the root, testing all rows against every node is faster than looking up each row's own test.
_TOP_LEVELS = 5

# Several features are summed in one pass, as long as their joint histogram fits the processor's cache.
_MAX_JOINT_CELLS = 8192

# Gains this close count as equal and the first wins, so that the order of additions does not choose the split.
_TIE_TOLERANCE = 1e-10

# How many histograms are added up in one place.
_FAN_IN = 64


def grow_tree(
    blocks: RDD, steps: Sequence[Step], sizes: Sequence[int], depth: int
) -> np.ndarray:
    """The nodes of the tree that fits the residuals, from one job per level.

    ``steps`` are the earlier trees that the blocks' margins still lack, and ``sizes`` the features' numbers of bins.
    """
    summed = partial(_aggregate_histograms, blocks, steps, sizes)
    sums = summed(_build_leaves(np.ones((2, 1)), 0, 0), np.array([0]))
    nodes = _build_leaves(sums[:, :, : sizes[0]].sum(axis=2), 0, 0)
    for level in range(1, depth + 1):
        splits, feature, cut, gain, sides = _find_best_splits(sums, sizes)
        if not len(splits):
            break
        parents = len(nodes) - sums.shape[1] + splits
        pairs = 2 * np.arange(len(splits))
        for name, values in {
            "left": len(nodes) + pairs,
            "feature": feature,
            "cut": cut,
            "gain": gain,
        }.items():
            nodes[name][parents] = values
        first = len(nodes)
        nodes = np.concatenate([nodes, _build_leaves(sides, len(nodes), level)])
        if level < depth:
            # Only the smaller child is summed. The other has the rest of its parent's sums.
            smaller = pairs + (sides[0, pairs + 1] < sides[0, pairs])
            own = summed(nodes, first + smaller)
            whole = sums[:, splits]
            sums = np.repeat(whole - own, 2, axis=1)
            sums[:, smaller] = own
    return nodes


def to_boosting_step(nodes: np.ndarray, scale: float) -> Step:
    """A tree whose values count by ``scale``."""
    return _build_routing_table(nodes), nodes["value"] * scale


def with_steps(steps: Sequence[Step], block: Block) -> Block:
    """The block with more trees in its margins."""
    bins, sign, weight, margin = block
    for route, values in steps:
        step = values.take(_assign_leaves(bins, route), mode="clip")
        margin = step if margin is None else np.add(margin, step, out=step)
    return bins, sign, weight, margin


def _aggregate_histograms(
    blocks: RDD,
    steps: Sequence[Step],
    sizes: Sequence[int],
    nodes: np.ndarray,
    wanted: np.ndarray,
) -> np.ndarray:
    """The sums over all rows, by kind, ``wanted`` leaf and bin. The bins of the features follow each other."""
    per_task = blocks.mapPartitions(
        partial(
            _compute_partition_histograms,
            steps,
            sizes,
            _build_routing_table(nodes),
            wanted,
        )
    )
    if blocks.getNumPartitions() > _FAN_IN:
        return per_task.treeReduce(add)
    return sum(per_task.collect())


def _compute_partition_histograms(
    steps: Sequence[Step],
    sizes: Sequence[int],
    route: np.ndarray,
    wanted: np.ndarray,
    blocks: Iterator[Block],
) -> Iterator[np.ndarray]:
    # A worker collects garbage after every task. Going through its imported modules takes as long as a short task.
    if not gc.get_freeze_count():
        gc.freeze()
    slots = np.full(len(route), -1, np.int32)
    total = 0
    slots[wanted] = np.arange(len(wanted))
    for block in blocks:
        slot = np.zeros(len(block[1]), np.int32)
        if len(route) > 1:
            slot = slots.take(_assign_leaves(block[0], route))
            rows = np.flatnonzero(slot >= 0)
            slot, *block = [
                part if part is None else part.take(rows, axis=-1, mode="clip")
                for part in (slot, *block)
            ]
        bins, sign, weight, margin = with_steps(steps, block)
        residual = (
            1.0 * sign
            if margin is None
            else 4.0 * sign / (1 + np.exp(2.0 * sign * margin))
        )
        amounts = (
            [None, residual] if weight is None else [None, weight, weight * residual]
        )
        total += np.concatenate(
            list(_compute_feature_histograms(bins, sizes, slot, len(wanted), amounts)),
            axis=2,
        )
    yield total


def _compute_feature_histograms(
    bins: np.ndarray,
    sizes: Sequence[int],
    slot: np.ndarray,
    slots: int,
    amounts: Sequence[np.ndarray | None],
) -> Iterator[np.ndarray]:
    """For each feature, the sums of the ``amounts`` by slot and bin. None counts the rows."""
    feature = 0
    slot = slot.astype(np.min_scalar_type(max(_MAX_JOINT_CELLS, slots * max(sizes))))
    while feature < len(sizes):
        cell, shape = slot, [slots]
        while feature < len(sizes) and (
            len(shape) == 1 or math.prod(shape) * sizes[feature] <= _MAX_JOINT_CELLS
        ):
            cell = cell * sizes[feature] + bins[feature]
            shape.append(sizes[feature])
            feature += 1
        cell = cell.astype(np.intp)
        joint = np.array(
            [np.bincount(cell, amount, math.prod(shape)) for amount in amounts], float
        )
        for size in shape[1:-1]:
            joint = joint.reshape(len(amounts), slots, size, -1)
            yield joint.sum(axis=3)
            joint = joint.sum(axis=2)
        yield joint.reshape(len(amounts), slots, -1)


def _assign_leaves(bins: np.ndarray, route: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    rows = bins.shape[1]
    node = np.zeros(rows, np.uint8)
    for number, (left, feature, cut, _) in enumerate(
        route[route["level"] < _TOP_LEVELS].tolist()
    ):
        if left != number:
            node += (node == number).view(np.uint8) * (
                (bins[feature] > cut).view(np.uint8) + (left - number)
            )
    left = route["left"].astype(np.intp)
    start = route["feature"] * np.intp(rows)
    cut = route["cut"].copy()
    for _ in range(_TOP_LEVELS, route["level"][-1]):
        node = left.take(node) + (
            bins.take(start.take(node) + np.arange(rows)) > cut.take(node)
        )
    return node


def _find_best_splits(sums: np.ndarray, sizes: Sequence[int]) -> tuple[np.ndarray, ...]:
    """The nodes whose variance a split lowers, its feature, cut and gain, and the sums of the children in turn."""
    ends = np.cumsum(sizes)
    left = np.concatenate(
        [part.cumsum(axis=2) for part in np.split(sums, ends[:-1], axis=2)], axis=2
    )
    right = np.repeat(left[:, :, ends - 1], sizes, axis=2) - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[-2]
            * right[-2]
            * ((left[-1] / left[-2] - right[-1] / right[-2]) / (left[-2] + right[-2]))
            ** 2
        )
    gains[(left[0] == 0) | (right[0] == 0) | ~np.isfinite(gains)] = 0
    most = gains.max(axis=1)
    splits = np.flatnonzero(most >= np.finfo(float).eps)
    best = (gains[splits] >= most[splits, None] * (1 - _TIE_TOLERANCE)).argmax(axis=1)
    feature = np.searchsorted(ends, best, "right")
    sides = np.stack([left[:, splits, best], right[:, splits, best]], axis=2).reshape(
        len(sums), 2 * len(splits)
    )
    return splits, feature, best - (ends - sizes)[feature], gains[splits, best], sides


def _build_leaves(sums: np.ndarray, first: int, level: int) -> np.ndarray:
    leaves = np.zeros(sums.shape[1], NODE_DTYPE)
    leaves["left"], leaves["cut"], leaves["level"] = (
        first + np.arange(len(leaves)),
        _NO_SPLIT_BIN,
        level,
    )
    leaves["rows"], leaves["weight"], leaves["value"] = (
        sums[0],
        sums[-2],
        sums[-1] / sums[-2],
    )
    return leaves


def _build_routing_table(nodes: np.ndarray) -> np.ndarray:
    """What a task needs to know of the nodes."""
    return nodes[list(_ROUTING_DTYPE.names)].astype(_ROUTING_DTYPE)
