"""Skew-resistant join and deduplication helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from casebridge.workspace import materialize

BROADCAST_BYTES = 32 * 2**20
TILE_ROWS = 1_000
MAX_IN_LIST_KEYS = 10
SHORT_ARRAY_LENGTH = 32
NUM_KEY_BUCKETS = 1_024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates in ``agg_structs``, in a single pass over ``df``."""
    return df.agg(array(*agg_structs).alias("rows")).select(inline("rows"))


def repartition_by_keys(
    df: DataFrame, *keys: str | Column, min_partitions: int = 1
) -> DataFrame:
    """Repartition by ``keys`` before a step that fans out rows.

    The partition count is explicit because adaptive query execution (AQE) sizes tasks by input only.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(num_partitions, min_partitions), *keys)


def sort_for_compression(df: DataFrame, *cluster_cols: str | Column) -> DataFrame:
    """Cluster rows within each partition by ``cluster_cols`` (coarsest first) before a shuffle.

    Shuffles compress whole rows in small blocks, so repeated strings only compress well when they
    are close together. The column hashes are packed into one numeric sort key, which lets Spark sort
    without comparing rows.
    """
    num_buckets = 2 ** (62 // len(cluster_cols))
    bucket_ids = [pmod(xxhash64(column), lit(num_buckets)) for column in cluster_cols]
    sorted_df = df.sortWithinPartitions(
        reduce(lambda acc, x: acc * num_buckets + x, bucket_ids)
    )
    # This always-true, non-deterministic filter stops Spark from eliminating the sort before a shuffle.
    return sorted_df.filter(spark_partition_id() >= 0)


def has_hot_key(df: DataFrame, keys: Sequence[str | Column]) -> bool:
    """Return whether ``keys`` may be skewed, based on row counts per hash bucket."""
    bucket_counts = df.groupBy(pmod(xxhash64(*keys), lit(NUM_KEY_BUCKETS))).count()
    [(excess_rows,)] = bucket_counts.agg(
        F.max("count") - 2 * F.sum("count") / NUM_KEY_BUCKETS
    ).collect()
    return (excess_rows or 0) > TILE_ROWS


def explode_with_counts(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode ``array_col`` into ``element_col``; ``copies`` counts the input rows each row represents.

    Rows with short arrays are exploded without a shuffle. For the rest, identical rows are aggregated
    first. That shuffle also redistributes the rows a single task produced from one large group, such
    as a patient with very many drugs and events, before they fan out. ``df`` is read twice.
    """
    is_short = array_size(array_col) <= SHORT_ARRAY_LENGTH
    short_df = df.filter(is_short).withColumn("copies", lit(1).cast("long"))
    aggregated_df = (
        df.filter(~is_short).groupBy(*df.columns).agg(count("*").alias("copies"))
    )
    return (
        short_df.union(aggregated_df)
        .withColumn(element_col, explode(array_col))
        .drop(array_col)
    )


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a data-skipping predicate that covers all non-null ``key`` values in ``keys_df``.

    ``keys_df`` should be materialized or persisted. The predicate is an IN list for a few values and
    a min/max range otherwise. It can match extra rows, so it must still be followed by a join.
    """
    values_df = keys_df.select(key).dropna()
    distinct_values = [
        value for (value,) in values_df.distinct().take(MAX_IN_LIST_KEYS + 1)
    ]
    if len(distinct_values) <= MAX_IN_LIST_KEYS:
        return col(key).isin(distinct_values)
    return col(key).between(*values_df.agg(F.min(key), F.max(key)).first())


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a materialized table's measured size is at most ``BROADCAST_BYTES``."""
    row_bytes = octet_length(struct("*").cast("string")) + 16 * (
        len(stored.columns) + 1
    )
    [(total_bytes,)] = stored.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= BROADCAST_BYTES


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so a table that grows with the input is not broadcast in its next join.

    Spark estimates sizes from compressed files, so millions of narrow rows can appear small.
    A broadcast hint on the other side of the join still applies.
    """
    return df.hint("merge")


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is at most ``BROADCAST_BYTES``.

    Spark only has a size estimate for such a table, and would start shuffling the other side of the
    join before runtime statistics arrive. A larger table is never broadcast, whatever its estimate.
    """
    return broadcast(stored) if fits_broadcast(stored) else prevent_broadcast(stored)


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. Spark keeps one candidate per key and task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def min_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the smallest ``value_cols`` tuple per key (nulls last), taken from a single row."""
    return first_per_key(
        df.select(*keys, *value_cols), keys, [asc_nulls_last(c) for c in value_cols]
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table, which must have one row per key to avoid fan-out.

    AQE splits a skewed key of ``df`` across tasks only if both sides come directly from a shuffle
    and no later step relies on the join's partitioning. Neither holds next to an aggregation on the
    same keys. Wrapping the join keys in an identity function hides the shared partitioning from the
    optimizer, so skew join handling can always apply. Null keys never match.
    """
    key_aliases = {key: f"_key_{key}" for key in keys}
    join_conditions = [
        expr(f"greatest({a}, {a}) = greatest({b}, {b})") for a, b in key_aliases.items()
    ]
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    if how in ("inner", "left_semi"):
        df = df.filter(keys_not_null)
    lookup_df = lookup_df.filter(keys_not_null).withColumnsRenamed(key_aliases)
    return df.join(lookup_df, join_conditions, how).drop(*key_aliases.values())


def semi_join(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``others``."""
    return join_lookup(df, others.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or missing from ``others``."""
    return join_lookup(df, others.select(*keys).distinct(), keys, "left_anti")


def _shuffle_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Force a sort-merge join, since even small inputs can produce a large many-to-many output."""
    return repartition_by_keys(left, *keys).hint("merge").join(right, list(keys))


def pair_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys to spread their output across tasks.

    A key with more than ``tile_rows`` rows on either side is split into a grid of tiles. Each row is
    hashed to one salt value (band) for its own side and replicated across all of the other side's, so
    every pair matches in exactly one tile. Both inputs are read twice and should be cheap to read.
    """
    left, right = left.dropna(subset=keys), right.dropna(subset=keys)
    tagged_keys_df = union_all(
        df.select(*keys, lit(is_left).alias("_is_left"))
        for df, is_left in ((left, True), (right, False))
    )
    skewed_keys_df = materialize(
        tagged_keys_df.groupBy(*keys)
        .agg(
            ceil(count_if("_is_left") / tile_rows).alias("_left_bands"),
            ceil(count_if(~col("_is_left")) / tile_rows).alias("_right_bands"),
        )
        .filter(greatest("_left_bands", "_right_bands") > 1)
    )
    if skewed_keys_df.isEmpty():
        return _shuffle_join(left, right, keys)
    skewed_keys_df = broadcast_if_small(skewed_keys_df)

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), greatest(f"{salt_col}s", lit(1)))
        other_salts = sequence(
            lit(0).cast("long"), greatest(f"{other_salt_col}s", lit(1)) - 1
        )
        joined_df = join_lookup(df, skewed_keys_df, keys)
        return joined_df.select(
            *df.columns,
            salt.alias(salt_col),
            explode(other_salts).alias(other_salt_col),
        )

    salt_cols = ["_left_band", "_right_band"]
    salted_dfs = add_salt(left, *salt_cols), add_salt(right, *reversed(salt_cols))
    return _shuffle_join(*salted_dfs, [*keys, *salt_cols]).drop(*salt_cols)
