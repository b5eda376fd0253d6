"""Exact order statistics for groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    log1p,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from casebridge.workspace import materialize

# Log-scale buckets per factor of e, giving each bucket a relative width of about 0.1%.
_BUCKETS_PER_LOG_UNIT = 1000


def describe_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``count``, ``min``, ``max``, ``mean``, ``stddev`` and the named quantiles per group.

    Quantiles use linear interpolation, like ``percentile``, but no task holds an entire group.
    Values are first aggregated into a histogram. Each value is then ranked within a narrow bucket,
    and the much smaller set of buckets is ranked within the group. Null keys form their own groups;
    null values are ignored.
    """
    value, frequency = col("value"), col("rows")
    histogram = materialize(
        df.filter(col(column).isNotNull())
        .groupBy(
            struct(*group_keys).alias("group"),
            col(column).cast("double").alias("value"),
        )
        .agg(count("*").alias("rows"))
        .withColumn(
            "range", floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
        )
    )
    group_window = Window.partitionBy("group")
    buckets = (
        histogram.groupBy("group", "range")
        .agg(F.sum(frequency).alias("rows"), F.sum(frequency * value).alias("total"))
        .select(
            "group",
            "range",
            (F.sum(frequency).over(group_window.orderBy("range")) - frequency).alias(
                "rows_before"
            ),
            F.sum(frequency).over(group_window).alias("count"),
            (
                F.sum("total").over(group_window) / F.sum(frequency).over(group_window)
            ).alias("mean"),
        )
    )
    bucket_running_count = F.sum(frequency).over(
        Window.partitionBy("group", "range").orderBy(value)
    )
    ranked_df = histogram.join(buckets, ["group", "range"]).withColumn(
        "rows_through", col("rows_before") + bucket_running_count
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (col("count") - 1) * probability
        lower, upper = (
            F.min(when(col("rows_through") > index, value))
            for index in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * (position - floor(position))

    sum_of_squares = F.sum(frequency * (value - col("mean")) ** 2)
    stats_df = ranked_df.groupBy("group", "count", "mean").agg(
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        sqrt(try_divide(sum_of_squares, col("count") - 1)).alias("stddev"),
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
    )
    return stats_df.select(
        "group.*", "count", "min", "max", "mean", "stddev", *quantiles
    )
