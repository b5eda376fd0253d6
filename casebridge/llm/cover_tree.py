"""Cover trees over unit vectors, and a dual-tree traversal that finds all similar pairs of points.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). The root covers the
sphere with radius 2, and each level halves the radius. A node shares its centre with its first
child. At the leaf level, each node holds a single point.
"""

import math
from collections.abc import Iterator

import numpy as np

from casebridge.llm.batches import lengths_to_offsets

# Distances have a rounding error of about 1e-8. Pairs this close to a bound are resolved at the leaves.
MARGIN = 1e-6
COMPARED_NODES = 256


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def depth_for_threshold(threshold: float) -> int:
    """Return a depth at which the lowest internal nodes are small relative to the distance threshold."""
    return 1 + math.ceil(math.log2(8 / cosine_to_distance(threshold)))


def _partition_into_balls(
    points: np.ndarray, indices: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Partition ``indices`` into balls with centres more than ``radius`` apart, each listed centre first."""
    if len(indices) == 1:
        yield indices
        return
    points = points[indices]
    is_unassigned = np.ones(len(indices), bool)
    for centre in range(len(indices)):
        if is_unassigned[centre]:
            in_radius = points[centre:] @ points[centre] >= 1 - radius**2 / 2
            in_radius[0] = True
            ball = centre + np.flatnonzero(in_radius & is_unassigned[centre:])
            is_unassigned[ball] = False
            yield indices[ball]


def compute_tree_order(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an ordering that makes every node contiguous, and each point's first level as a centre."""
    nodes, levels = [np.arange(len(points))], np.full(len(points), depth)
    levels[0] = 0
    for level in range(1, depth):
        nodes = [
            ball
            for node in nodes
            for ball in _partition_into_balls(points, node, 2 / 2**level)
        ]
        np.minimum.at(levels, [node[0] for node in nodes], level)
    order = np.concatenate(nodes)
    return order, levels[order]


class CoverTree:
    """A cover tree over points in tree order. Node i of a level spans ``bounds[level][i : i + 2]``."""

    def __init__(self, points: np.ndarray, levels: np.ndarray, depth: int):
        self.points, self.depth = points, depth
        self.bounds = [
            np.flatnonzero(np.append(levels <= level, True))
            for level in range(depth + 1)
        ]
        self.radii = [self._covering_radii(bounds) for bounds in self.bounds]

    def _covering_radii(self, bounds: np.ndarray) -> np.ndarray:
        centres = self.points[np.repeat(bounds[:-1], np.diff(bounds))]
        distances = np.linalg.norm(self.points - centres, axis=1)
        return np.maximum.reduceat(distances, bounds[:-1])

    def ranges(self, level: int, nodes: np.ndarray) -> np.ndarray:
        return self.bounds[level][[nodes, nodes + 1]]

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        starts, ends = np.searchsorted(
            self.bounds[level + 1], self.ranges(level, nodes)
        )
        offsets = lengths_to_offsets(ends - starts)
        return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])

    def centres(self, level: int, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.bounds[level][nodes]]


def find_linked_ranges(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all point pairs with cosine similarity of at least ``threshold``, as pairs of index ranges.

    A node pair is pruned with all its descendants if its minimum possible distance is too large, and
    emitted whole if its maximum possible distance is small enough. Only the other pairs are expanded.
    """
    max_distance = cosine_to_distance(threshold)

    def descend(level: int, node: np.ndarray, candidates: np.ndarray):
        left_children = left.children(level, node)
        right_children = right.children(level, candidates)
        level += 1
        right_centres = right.centres(level, right_children).T
        for start in range(0, len(left_children), COMPARED_NODES):
            batch = left_children[start : start + COMPARED_NODES]
            cosines = left.centres(level, batch) @ right_centres
            if level == left.depth:
                is_linked = cosines >= threshold
                should_expand = np.zeros_like(cosines, bool)
            else:
                gaps = cosine_to_distance(cosines) - max_distance
                slack = left.radii[level][batch, None] + (
                    right.radii[level][right_children] + MARGIN
                )
                is_linked = gaps < -slack
                should_expand = np.abs(gaps) <= slack
            if is_linked.any():
                rows, columns = np.nonzero(is_linked)
                yield left.ranges(level, batch[rows]), right.ranges(
                    level, right_children[columns]
                )
            for row in np.flatnonzero(should_expand.any(axis=1)):
                yield from descend(
                    level, batch[row : row + 1], right_children[should_expand[row]]
                )

    root = np.zeros(1, int)
    return descend(0, root, root)


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the components of each ``a``, ``b`` pair in place, keeping ``roots`` fully path-compressed."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def summarize_links(
    left: CoverTree, right: CoverTree, weights: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total neighbour weight and component root of each point of ``left``, then ``right``.

    Connected points share a root, so the output size is linear regardless of the number of links.
    """
    size = len(weights)
    weight_prefix_sums = lengths_to_offsets(weights)
    weight_deltas = np.zeros(size + 1, int)
    chain_deltas = np.zeros(size + 1, int)
    roots = np.arange(size)
    for left_ranges, right_ranges in find_linked_ranges(left, right, threshold):
        right_ranges = right_ranges + len(left.points)
        for (starts, ends), (other_starts, other_ends) in (
            (left_ranges, right_ranges),
            (right_ranges, left_ranges),
        ):
            weight = weight_prefix_sums[other_ends] - weight_prefix_sums[other_starts]
            np.add.at(weight_deltas, starts, weight)
            np.subtract.at(weight_deltas, ends, weight)
            np.add.at(chain_deltas, starts + 1, 1)
            np.subtract.at(chain_deltas, ends, 1)
        _union_components(roots, left_ranges[0], right_ranges[0])
    connected_to_prev = np.flatnonzero(np.cumsum(chain_deltas))
    _union_components(roots, connected_to_prev - 1, connected_to_prev)
    return np.cumsum(weight_deltas)[:-1], roots
