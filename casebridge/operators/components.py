"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths shrink
geometrically, the edge count never grows, and each step is one min aggregation and one lookup join,
so high-degree nodes do not overload a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from casebridge.operators.relational import join_lookup
from casebridge.workspace import materialize


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined_df = join_lookup(edges, grandparents, ["parent"])
    return joined_df.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    is_min_parent = col("parent") == col("smallest")
    return join_lookup(edges, _min_parent_per_node(edges), ["node"]).select(
        when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
        col("smallest").alias("parent"),
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single root, treating each parent as its own root."""
    roots = edges.select(explode(array("node", "parent")).alias("node"), "parent")
    root_flags = roots.groupBy("node").agg(
        (F.min("parent") != F.max("parent")).alias("has_several")
    )
    return root_flags.filter("has_several").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``'s minimum node id.

    The minimum node itself is omitted from the result.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    parent_edges = materialize(
        oriented_edges.filter(col("node") != col("parent")).distinct()
    )
    while not _has_converged(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)).distinct())
    return parent_edges.withColumnRenamed("parent", "component")
