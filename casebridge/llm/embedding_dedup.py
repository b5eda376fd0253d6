"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are collapsed into one point. Each label's points are sorted along a space-filling
curve and split into blocks of bounded size, with one tree per block. Each pair of trees is compared in
a task unless their root radii rule out a match, so a large label is distributed across the cluster. A
task returns link counts and a spanning forest, never the individual pairs.

Pruning effectiveness depends on the data. For vectors spread evenly over many dimensions, any exact
method is close to quadratic in the size of a label, so use moderately sized labels, such as cluster ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    exists,
    floor,
    forall,
    get,
    greatest,
    lit,
    size,
    sqrt,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casebridge.llm.cover_tree import (
    MARGIN,
    CoverTree,
    compute_tree_order,
    cosine_to_distance,
    depth_for_threshold,
    summarize_links,
)
from casebridge.llm.rows import fingerprint, with_components, with_component_id
from casebridge.operators.numbering import number_rows
from casebridge.operators.relational import join_lookup, pair_join, repartition_by_keys
from casebridge.workspace import materialize

COSINE_THRESHOLD = 0.93
BLOCK_POINTS = 4096
CURVE_DIMENSIONS, CURVE_LEVELS = 8, 4

_LONG_LIST_TYPE = pa.list_(pa.int64())
TREE_SCHEMA = pa.schema(
    {
        "space": pa.binary(),
        "block": pa.int64(),
        "centre": pa.list_(pa.float64()),
        "radius": pa.float64(),
        "tree": pa.struct(
            dict(
                nodes=_LONG_LIST_TYPE,
                weights=_LONG_LIST_TYPE,
                levels=_LONG_LIST_TYPE,
                points=pa.binary(),
            )
        ),
    }
)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _number_by_z_order(points: DataFrame) -> DataFrame:
    """Number the points of each ``space`` in Z-order of their leading coordinates, ignoring magnitude."""
    scale = greatest(array_max("embedding"), -array_min("embedding"))
    cells = [
        floor(get("embedding", axis) / col("scale") * 2**level).cast("byte")
        for level in range(CURVE_LEVELS)
        for axis in range(CURVE_DIMENSIONS)
    ]
    with_cells = points.withColumn("scale", scale).withColumn("cell", array(*cells))
    return number_rows(with_cells, "node", ["space", "cell", "point"]).drop(
        "scale", "cell"
    )


def _build_cover_trees(points: DataFrame, depth: int, block_points: int) -> DataFrame:
    def build_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("node").combine_chunks()
        vectors = np.array(block["embedding"].chunk(0).flatten(), float).reshape(
            len(block), -1
        )
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        order, levels = compute_tree_order(vectors, depth)
        nodes, weights = (block[name].to_numpy()[order] for name in ("node", "weight"))
        tree = dict(
            nodes=nodes, weights=weights, levels=levels, points=vectors[order].tobytes()
        )
        radius = np.linalg.norm(vectors - vectors[0], axis=1).max()
        row = dict(
            space=block["space"][0].as_py(),
            block=nodes[0],
            centre=vectors[0],
            radius=radius,
        )
        return pa.Table.from_pylist([row | {"tree": tree}], TREE_SCHEMA)

    block_rows = points.select("space", "node", "weight", "embedding")
    block_rows = block_rows.withColumn("cut", floor(col("node") / block_points))
    blocks = repartition_by_keys(block_rows, "space", "cut").groupBy("space", "cut")
    return materialize(blocks.applyInArrow(build_tree, from_arrow_schema(TREE_SCHEMA)))


def _find_candidate_tree_pairs(trees: DataFrame, threshold: float) -> DataFrame:
    """Return tree pairs in the same ``space`` whose roots are close enough to link, including self-pairs."""
    a = col("a")
    b = col("b")
    root = struct("block", "centre", "radius")
    roots = [trees.select("space", root.alias(side)) for side in "ab"]
    squared_diffs = zip_with(a.centre, b.centre, lambda x, y: (x - y) * (x - y))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    may_link = (
        distance - a.radius - b.radius <= float(cosine_to_distance(threshold)) + MARGIN
    )
    pairs = pair_join(*map(materialize, roots), ["space"]).where(
        (a.block <= b.block) & may_link
    )
    pairs = pairs.select(a.block.alias("a"), b.block.alias("b"))
    for side in "ab":
        tree_lookup = trees.select(
            col("block").alias(side), col("tree").alias(f"tree_{side}")
        )
        pairs = join_lookup(pairs, tree_lookup, [side], "inner")
    return pairs.select("tree_a", "tree_b")


def _find_links(pairs: DataFrame, depth: int, threshold: float) -> DataFrame:
    """For each tree pair, return every linked ``node``, its neighbour weight (``partners``) and ``root``."""

    def deserialize_tree(serialized: pa.StructScalar) -> CoverTree:
        levels = np.asarray(serialized["levels"].values)
        points = np.frombuffer(serialized["points"].as_py()).reshape(len(levels), -1)
        return CoverTree(points, levels, depth)

    def traverse_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(*batch.columns):
                nodes, weights = (
                    np.concatenate([a[name].values, b[name].values])
                    for name in ("nodes", "weights")
                )
                neighbour_weights, roots = summarize_links(
                    deserialize_tree(a), deserialize_tree(b), weights, threshold
                )
                if nodes[0] == nodes[len(a["nodes"])]:
                    neighbour_weights[len(a["nodes"]) :] = 0
                summary = pa.record_batch(
                    {"node": nodes, "partners": neighbour_weights, "root": nodes[roots]}
                )
                yield summary.filter(neighbour_weights > 0)

    return materialize(
        pairs.mapInArrow(traverse_pairs, "node long, partners long, root long")
    )


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for every input row.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity, in double
    precision, is at least ``threshold``. Each connected component is identified by its smallest id,
    and that row is kept. Rows with a null label, or a vector that is null, empty, all zeros, or has a
    null or non-finite element, have no links. Vectors of different dimensions are never linked.

    Ids need not be unique or non-null: duplicate rows link to each other, and a row with a null id is
    kept only if every id in its component is null. Other columns are ignored.
    """
    if not -1 <= threshold < 1:
        raise ValueError("The threshold must be a cosine below 1")
    embedding = col("embedding")
    label = col("label").cast("string")
    space_key = fingerprint(concat(label, lit(" "), size(embedding).cast("string")))
    point_key = fingerprint(
        concat(label, when(_is_valid_vector(embedding), embedding.cast("string")))
    )
    rows = materialize(
        vectors.select(
            "vec_id", embedding, space_key.alias("space"), point_key.alias("point")
        )
    )
    points = _number_by_z_order(
        rows.dropna(subset="point")
        .groupBy("point", "space", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("weight"))
    )

    depth = depth_for_threshold(threshold)
    links = _find_links(
        _find_candidate_tree_pairs(
            _build_cover_trees(points, depth, block_points), threshold
        ),
        depth,
        threshold,
    )
    components = with_components(
        points.select("node", "point", "first_id"), links.select("node", "root")
    )
    # Subtract 1 because each vector is counted as its own neighbour.
    link_counts = links.groupBy("node").agg((F.sum("partners") - 1).alias("n_links"))
    point_results = join_lookup(
        with_component_id(components, "first_id"), link_counts, ["node"]
    )
    component_id = coalesce("component_id", "vec_id")
    return join_lookup(rows, point_results, ["point"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
