"""Start offsets of shards within the concatenated stream of all shards."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from casebridge.operators.relational import join_lookup
from casebridge.workspace import materialize

SHARDS_PER_GROUP = 2**14


def with_start_offsets(
    shards: DataFrame, group_shards: int = SHARDS_PER_GROUP
) -> DataFrame:
    """Add ``start``, the total ``size`` of all preceding shards, given one row per ``shard`` number.

    Uses a two-level prefix sum, within and then across groups, so no single task processes all shards.
    """

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - col("size")

    grouped = materialize(shards).withColumn(
        "group", floor(col("shard") / group_shards)
    )
    group_sizes = grouped.groupBy("group").agg(F.sum("size").alias("size"))
    group_offsets = group_sizes.select(
        "group", exclusive_prefix_sum(Window.orderBy("group")).alias("base")
    )
    local_offsets = grouped.withColumn(
        "local", exclusive_prefix_sum(Window.partitionBy("group").orderBy("shard"))
    )
    start = (col("base") + col("local")).alias("start")
    return join_lookup(local_offsets, group_offsets, ["group"]).select(
        *shards.columns, start
    )
