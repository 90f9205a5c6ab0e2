"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe 2009).

Used for maximum inner product search. An extra coordinate lifts all vectors onto the unit sphere, where
a larger inner product with a query means a smaller Euclidean distance to it (Bachrach et al. 2014).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. ``radius`` is the maximum vector norm."""

    centres: np.ndarray
    children: list[range]
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, branching_factor: int, leaf_size: int
    ) -> KMeansTree:
        """Recursively split the sample until each leaf has at most ``leaf_size`` points or only identical ones."""
        rng = np.random.default_rng(0)
        points = _lift_to_unit_sphere(sample, radius)
        centroids = [points.mean(axis=0)]
        children = [range(0)]
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            clusters = _kmeans_split(
                node_points,
                min(branching_factor, -(-len(node_points) // leaf_size)),
                rng,
            )
            if len(clusters) > 1:
                children[node] = range(len(centroids), len(centroids) + len(clusters))
                centroids += [cluster.mean(axis=0) for cluster in clusters]
                children += [range(0)] * len(clusters)
                stack += zip(children[node], clusters, strict=True)
        return cls(np.array(centroids), children, radius)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every node."""
        points = _lift_to_unit_sphere(vectors, self.radius)
        leaves = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if len(indices) and (children := self.children[node]):
                labels = _nearest_centroids(points[indices], self.centres[children])
                stack += (
                    (child, indices[labels == label])
                    for label, child in enumerate(children)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unexplored branches."""
        direction = query / np.linalg.norm(query)
        distances = np.einsum("ij,ij->i", self.centres, self.centres) - 2 * (
            self.centres[:, :-1] @ direction
        )
        queue, priorities = [(0.0, 0)], distances.tolist()
        while queue:
            _, node = heapq.heappop(queue)
            for child in self.children[node]:
                heapq.heappush(queue, (priorities[child], child))
            if not self.children[node]:
                yield node


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (2 * (points @ centroids.T) - (centroids * centroids).sum(axis=1)).argmax(
        axis=1
    )


def _kmeans_split(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return up to ``max_clusters`` non-empty clusters, using Lloyd's algorithm with k-means++ seeding."""
    centroids = []
    min_sq_distances = np.full(len(points), 4.0)
    while len(centroids) < max_clusters and min_sq_distances.any():
        centroids.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centroids[-1]) ** 2).sum(axis=1)
        )
    clusters = [points]
    for _ in range(LLOYD_STEPS if len(centroids) > 1 else 0):
        labels = _nearest_centroids(points, np.array(centroids))
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = [cluster.mean(axis=0) for cluster in clusters]
    return clusters
