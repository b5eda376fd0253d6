"""Tests for cover tree search against brute-force cosine similarity."""

import numpy as np
import pyarrow.parquet
import pytest

from casebridge.llm import jobs
from casebridge.llm.cover_tree import (
    CoverTree,
    compute_tree_order,
    depth_for_threshold,
    find_linked_ranges,
)
from casebridge.llm.embedding_dedup import find_similar_vectors
from tests.llm.samples import reference_connected_components
from tests.support import make_df, rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_cover_tree(points: np.ndarray, threshold: float) -> CoverTree:
    order, levels = compute_tree_order(points, depth_for_threshold(threshold))
    return CoverTree(points[order], levels, depth_for_threshold(threshold))


def brute_force_dedup(
    vectors: np.ndarray, labels: np.ndarray, threshold: float = 0.93
) -> list[tuple]:
    points = l2_normalize(vectors.astype(float))
    adjacency = (points @ points.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = reference_connected_components(len(points), np.argwhere(adjacency).tolist())
    return [(i, adjacency[i].sum(), root, root == i) for i, root in enumerate(roots)]


def test_tree_satisfies_nesting_and_covering_invariants():
    tree = build_cover_tree(
        l2_normalize(np.random.default_rng(1).normal(size=(500, 3))), 0.99
    )
    for level in range(tree.depth):
        assert set(tree.bounds[level]) <= set(tree.bounds[level + 1])
        assert tree.radii[level].max() <= 2 / 2**level + 1e-9


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.93), (3, 0.999), (6, 0.8), (64, -0.1)]
)
def test_traversal_yields_each_similar_pair_once(dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    left, right = (
        build_cover_tree(l2_normalize(rng.normal(size=(n, dimensions))), threshold)
        for n in (400, 300)
    )
    pair_counts = np.zeros((400, 300), int)
    for left_ranges, right_ranges in find_linked_ranges(left, right, threshold):
        for (left_start, left_end), (right_start, right_end) in zip(
            left_ranges.T, right_ranges.T
        ):
            pair_counts[left_start:left_end, right_start:right_end] += 1
    assert (pair_counts == (left.points @ right.points.T >= threshold)).all()


def test_dense_cluster_resolves_to_single_node_pair():
    tree = build_cover_tree(
        l2_normalize(1 + 0.01 * np.random.default_rng(2).normal(size=(2000, 64))), 0.93
    )
    [(left_ranges, right_ranges)] = find_linked_ranges(tree, tree, 0.93)
    assert left_ranges.tolist() == right_ranges.tolist() == [[0], [2000]]


def test_job_matches_brute_force(spark, corpus):
    table = pyarrow.parquet.read_table(f"{corpus}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_dedup(
        np.array(table["embedding"].to_pylist()), table["label"].to_numpy()
    )
    assert rows(jobs.embedding_dedup(spark, corpus)) == expected


def test_skewed_label_split_across_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=5) + 0.2 * rng.normal(size=(150, 5))
    vectors = np.vstack(
        [rng.normal(size=(400, 5)), cluster, 3 * cluster[:20], cluster[[0] * 130]]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    labels = rng.choice([1, 1, 1, 2], 700)
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, zip(range(700), vectors.tolist(), labels.tolist())
    )
    assert rows(find_similar_vectors(vectors_df, block_points=24)) == brute_force_dedup(
        vectors, labels
    )


def test_handles_invalid_vectors_nulls_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    vectors = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    vectors += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    vectors += [(23, [3e38, 0.0], 1), (23, [3e38, 0.0], 1), (None, [1e-44, -0.0], 1)]
    assert rows(find_similar_vectors(make_df(spark, VECTOR_SCHEMA, vectors))) == [
        *[(i, 0, i, True) for i in [*range(12), 20, 21, 22]],
        *[(23, 2, 23, True)] * 2,
        (None, 2, 23, False),
    ]
