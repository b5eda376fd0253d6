"""Level-wise frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so three copies of one report with a hundred drugs would make
it enumerate 2^100 itemsets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from casebridge.operators.relational import join_lookup, repartition_by_keys, union_all
from casebridge.workspace import materialize


def items_after(items_column: str, index_column: str) -> Column:
    """Return the elements of ``items_column`` after the zero-based position in ``index_column``."""
    return F.slice(items_column, col(index_column) + 2, F.size(items_column))


def mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return each sorted ``itemset`` of up to ``max_size`` items in at least ``min_count`` baskets.

    ``baskets`` has one column, an ascending array of distinct items. An itemset is extended only by
    items that were frequent with its own prefix, and baskets with the same candidate extensions are
    merged into one weighted row. The cost of a large basket therefore depends on its overlap with
    other baskets, not on its number of subsets.
    """
    [items_column] = baskets.columns
    projected_baskets = baskets.select(
        F.slice(items_column, 1, 0).alias("prefix"),
        col(items_column).alias("items"),
        lit(1).alias("weight"),
    )
    levels = []
    for size in range(1, max_size + 1):
        projected_baskets = projected_baskets.groupBy("prefix", "items").agg(
            F.sum("weight").alias("weight")
        )
        projected_baskets = materialize(
            projected_baskets.withColumn("offer", monotonically_increasing_id())
        )
        candidates = projected_baskets.select(
            "offer", "prefix", "weight", explode("items").alias("item")
        )
        support_counts = candidates.groupBy("prefix", "item").agg(
            F.sum("weight").alias("count")
        )
        frequent = materialize(support_counts.filter(col("count") >= min_count))
        levels.append(frequent)
        if size == max_size or frequent.isEmpty():
            break
        projected_baskets = _extend_prefixes(
            join_lookup(candidates, frequent, ["prefix", "item"], "left_semi")
        )
    itemset = array_append("prefix", col("item"))
    return union_all(levels).select(itemset.alias("itemset"), "count")


def _extend_prefixes(frequent_candidates: DataFrame) -> DataFrame:
    """Append each frequent item to its prefix, keeping the items after it as the next candidates."""
    pruned_baskets = (
        repartition_by_keys(frequent_candidates, "offer")
        .groupBy("offer", "prefix", "weight")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    return (
        pruned_baskets.select("*", posexplode("items").alias("index", "item"))
        .filter(col("index") + 1 < F.size("items"))
        .select(
            array_append("prefix", col("item")).alias("prefix"),
            items_after("items", "index").alias("items"),
            "weight",
        )
    )
