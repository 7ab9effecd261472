"""A random projection forest with best-first leaf traversal for approximate nearest neighbour search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_POINTS_PER_SPLIT = 256
_REFINEMENT_STEPS = 3


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm without overflow. Zero rows stay zero."""
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=-1, keepdims=True), np.finfo(vectors.dtype).tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=-1, keepdims=True), 1)


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors onto a unit sphere with one extra dimension, reducing inner product search to angular search."""
    directions = l2_normalize(vectors)
    scaled_norms = np.minimum(np.einsum("ij,ij->i", directions, vectors) / radius, 1)[
        :, None
    ]
    return np.hstack(
        [directions * scaled_norms, np.sqrt(1 - scaled_norms**2)]
    ).astype(np.float32)


def _choose_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample a random direction and iteratively refine it to better separate the two sides of the split."""
    direction = rng.standard_normal(points.shape[1], np.float32)
    centred = points - points.mean(axis=0)
    for _ in range(_REFINEMENT_STEPS):
        refined = np.sign(centred @ direction) @ centred
        direction = refined if refined.any() else direction
    return l2_normalize(direction)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth. The root is node 1, and node n has children 2n and 2n + 1."""

    normals: np.ndarray
    thresholds: np.ndarray
    radius: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int = 0
    ) -> Forest:
        """Build a forest by recursively splitting `sample` at the median of a random projection.

        `radius` is an upper bound on the vector norms.
        """
        points = _lift_to_unit_sphere(sample, radius)
        rng = np.random.default_rng(seed)
        normals = np.zeros((trees, 1 << depth, points.shape[1]), np.float32)
        thresholds = np.zeros((trees, 1 << depth), np.float32)
        for tree in range(trees):
            indices_by_node = {1: rng.permutation(len(points))}
            for node in range(1, 1 << depth):
                indices = indices_by_node.pop(node)
                normals[tree, node] = _choose_split_direction(
                    points[indices[:_POINTS_PER_SPLIT]], rng
                )
                projections = points[indices] @ normals[tree, node]
                thresholds[tree, node] = np.median(projections)
                is_above = projections > thresholds[tree, node]
                indices_by_node[2 * node], indices_by_node[2 * node + 1] = indices[
                    ~is_above
                ], (indices[is_above] if is_above.any() else indices)
        return cls(normals, thresholds, radius)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree. Leaf ids are unique across the forest."""
        points, (num_trees, leaves_per_tree) = (
            _lift_to_unit_sphere(vectors, self.radius),
            self.thresholds.shape,
        )
        leaves = np.empty((len(points), num_trees), np.int64)
        for tree in range(num_trees):
            nodes = np.ones(len(points), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum("ij,ij->i", points, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.thresholds[tree, nodes])
            leaves[:, tree] = tree * leaves_per_tree + nodes - leaves_per_tree
        return leaves

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaf ids in best-first order, using one priority queue shared by all trees.

        A branch's priority is the total distance to the hyperplanes that separate it from the query.
        """
        point, (num_trees, leaves_per_tree) = (
            np.append(l2_normalize(query), 0).astype(np.float32),
            self.thresholds.shape,
        )
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            normals = self.normals[tree]
            thresholds = self.thresholds[tree]
            while node < leaves_per_tree:
                margin = float(normals[node].dot(point) - thresholds[node])
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + abs(margin), tree, node ^ 1))
            yield tree * leaves_per_tree + node - leaves_per_tree

    def visits_needed(
        self, sample: np.ndarray, num_neighbours: int, recall: float, trials: int = 100
    ) -> int:
        """Estimate how many leaves a query must probe to reach the target `recall`, using queries within `sample`."""
        leaves, probe_counts = self.leaves_of(sample), []
        for trial in range(min(trials, len(sample))):
            scores = sample @ l2_normalize(sample[trial])
            scores[trial] = -np.inf
            neighbour_leaves = leaves[np.argsort(-scores)[:num_neighbours]]
            first_hit_steps = np.zeros(len(neighbour_leaves), np.int64)
            target_leaves = set(neighbour_leaves.ravel().tolist())
            for step, leaf in enumerate(self.visits(sample[trial]), 1):
                if leaf in target_leaves:
                    first_hit_steps[
                        (first_hit_steps == 0) & (neighbour_leaves == leaf).any(axis=1)
                    ] = step
                    if first_hit_steps.all():
                        break
            probe_counts.append(first_hit_steps)
        return int(np.quantile(np.concatenate(probe_counts), recall, method="higher"))
