"""Consecutive, deterministic row numbers without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
)

from casebridge.workspace import materialize

# monotonically_increasing_id stores the row position in these low bits and the partition id above.
POSITION_BITS = 33


def number_rows(
    df: DataFrame, output_column: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``output_column`` with 1-based row numbers ordered by ``order_by``.

    Rows are globally sorted and checkpointed, which fixes the sampled range partition bounds. Each
    partition's numbers are then offset by the row count of the preceding partitions; only one count
    per partition is collected to the driver. Ties are broken by input partition id, so a large
    group of equal rows is spread across tasks like any other range.
    """
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(*df.columns, monotonically_increasing_id().alias("_address"))
    )
    partition_id = shiftright("_address", POSITION_BITS).cast("int")
    position = col("_address").bitwiseAND((1 << POSITION_BITS) - 1)

    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offsets_array = split(lit(",".join(map(str, offsets))), ",").cast("array<long>")
    return sorted_df.select(
        (get(offsets_array, partition_id) + position).alias(output_column), *df.columns
    )


def assign_surrogate_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign ids 1 to N, ordered by ``order_by`` and then all other columns, nulls last.

    Only identical rows tie, so the ids are deterministic regardless of input partitioning.
    """
    sort_columns = dict.fromkeys([*order_by, *df.columns])
    return number_rows(
        df, id_column, [asc_nulls_last(column) for column in sort_columns]
    )
