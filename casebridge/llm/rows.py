"""Hash keys for rows and texts, and helpers for joining results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, sha2, struct, substring, unhex, xxhash64

from casebridge.operators.components import connected_components
from casebridge.operators.relational import broadcast_if_small, join_lookup
from casebridge.workspace import materialize


def fingerprint(text: str | Column) -> Column:
    """Return a 128-bit hash to shuffle in place of the text. The collision risk is negligible."""
    return unhex(substring(sha2(text, 256), 1, 32))


def row_key(*content_cols: str | Column) -> Column:
    """Build a 96-bit row key by hashing ``doc_id`` and ``content_cols``.

    The key distinguishes different rows even if ids are duplicated or null, and works for any id type.
    """
    hashes = xxhash64("doc_id", *content_cols).alias("id"), F.hash(
        "doc_id", *content_cols
    ).alias("hash")
    return struct(*hashes).alias("row")


def join_by_row_key(
    docs: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to ``results``, which has one row per ``row`` key.

    The columns of ``docs`` are packed into a ``doc`` struct to avoid name collisions. The texts
    are shuffled only if ``results`` is too large to broadcast.
    """
    packed = docs.select(struct("*").alias("doc"), key)
    return join_lookup(packed, broadcast_if_small(materialize(results)), ["row"], how)


def unpack_doc(packed: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add ``columns``, replacing any fields of the same name."""
    fields = {
        name.lower(): packed["doc"][name].alias(name)
        for name in packed.schema["doc"].dataType.names
    }
    fields |= {name: column.alias(name) for name, column in columns.items()}
    return packed.select(*fields.values())


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node in each ``node``'s connected component over ``edges``."""
    labeled_nodes = join_lookup(nodes, connected_components(edges), ["node"])
    return labeled_nodes.withColumn("component", coalesce("component", "node"))


def with_component_id(labeled_nodes: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum ``id_column`` within each row's ``component``."""
    min_ids = labeled_nodes.groupBy("component").agg(
        F.min(id_column).alias("component_id")
    )
    return join_lookup(labeled_nodes, min_ids, ["component"])
