"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014) for maximum inner product search."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from formline.llm.ragged import group_indices

_LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes numbered breadth-first from the root (0), so siblings have consecutive ids.

    Attributes:
        centres: the centroid of each node's sample vectors.
        reach: the expected margin by which a node's best vector outscores its centroid, for a unit-norm query.
        children: offsets such that node ``n`` has children ``range(children[n], children[n + 1])``, empty for a leaf.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching_factor: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Recursively split the sample until each leaf has at most ``leaf_size`` vectors or only identical ones."""
        sample = sample if len(sample) else np.zeros((1, sample.shape[1]))
        rng = np.random.default_rng(seed)
        nodes = [np.arange(len(sample))]
        centroids, margins, child_offsets = [], [], [1]
        for members in nodes:
            vectors = sample[members]
            centroids.append(vectors.mean(axis=0))
            margins.append(
                math.sqrt(2 * math.log(len(members)) * vectors.var(axis=0).mean())
            )
            clusters = _kmeans_split(
                vectors, min(branching_factor, -(-len(members) // leaf_size)), rng
            )
            if len(clusters) > 1:
                nodes.extend(members[cluster] for cluster in clusters)
            child_offsets.append(len(nodes))
        return cls(np.array(centroids), np.array(margins), np.array(child_offsets))

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.centres.shape[1]

    @property
    def n_leaves(self) -> int:
        """The number of leaves."""
        return int((np.diff(self.children) == 0).sum())

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, members = stack.pop()
            start, end = self.children[node : node + 2]
            if start == end:
                leaves[members] = node
            else:
                nearest = _nearest_centroid(vectors[members], self.centres[start:end])
                stack.extend(
                    (start + child, members[cluster])
                    for child, cluster in group_indices(nearest)
                )
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, always expanding the unvisited branch with the highest estimated inner product."""
        negated_query = np.append(-query, -np.linalg.norm(query))
        child_offsets = self._child_list
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start = child_offsets[node]
            end = child_offsets[node + 1]
            if start == end:
                yield node
                continue
            for entry in zip(
                self._outlines[start:end].dot(negated_query).tolist(),
                range(start, end),
                strict=True,
            ):
                heapq.heappush(queue, entry)

    @cached_property
    def _outlines(self) -> np.ndarray:
        return np.column_stack([self.centres, self.reach])

    @cached_property
    def _child_list(self) -> list[int]:
        return self.children.tolist()


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * (vectors @ centroids.T)).argmin(
        axis=1
    )


def _kmeans_split(
    vectors: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the member indices of up to ``max_clusters`` k-means clusters, initialized from distinct vectors."""
    _, distinct_indices = np.unique(
        (vectors * rng.normal(size=vectors.shape[1])).sum(axis=1), return_index=True
    )
    centroids = vectors[
        rng.choice(
            distinct_indices, min(max_clusters, len(distinct_indices)), replace=False
        )
    ]
    clusters = [np.arange(len(vectors))]
    for _ in range(_LLOYD_STEPS if len(centroids) > 1 else 0):
        clusters = [
            members
            for _, members in group_indices(_nearest_centroid(vectors, centroids))
        ]
        centroids = np.array([vectors[members].mean(axis=0) for members in clusters])
    return clusters
