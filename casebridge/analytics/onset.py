"""Time-to-onset analysis: days from the start of a drug to its adverse events."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    exp,
    lit,
    log,
    percentile,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from casebridge.operators.persons import DRUG, EVENT, PERSON_KEY
from casebridge.operators.relational import explode_with_counts, repartition_by_keys
from casebridge.plans.analysis import get_analysis_tables
from casebridge.sources.tables import Tables

# Onsets are whole days up to this limit, which bounds the histogram size for any number of persons.
MAX_ONSET_DAYS = 3650

_LOG_SHAPE_BOUNDS = (-5.0, 40.0)
_BISECTION_ITERATIONS = 48


def compute_onsets(cdm: Tables) -> DataFrame:
    """Return the person's events and ``onset`` (days since first exposure) per person and drug."""
    first_exposures = (
        cdm["drug_exposure"]
        .dropna(subset=[*PERSON_KEY, DRUG])
        .groupBy(*PERSON_KEY, DRUG)
        .agg(F.min("drug_exposure_start_date").alias("started"))
    )
    events = (
        cdm["adverse_event"]
        .dropna(subset=[*PERSON_KEY, "observation_concept_id"])
        .groupBy(*PERSON_KEY)
        .agg(
            F.min("observation_date").alias("began"),
            sort_array(collect_set("observation_concept_id")).alias("events"),
        )
    )
    return (
        first_exposures.join(events, PERSON_KEY)
        .select(DRUG, "events", datediff("began", "started").alias("onset"))
        .filter(col("onset").between(0, MAX_ONSET_DAYS))
    )


def time_to_onset(spark: SparkSession, source: str, min_persons: int = 3) -> DataFrame:
    """Compute exact quartiles of the time to onset, in days, for each drug-event pair."""
    cdm = get_analysis_tables(spark, source, dated=["drug_exposure", "adverse_event"])
    quartiles = percentile("onset", [0.25, 0.5, 0.75], col("copies"))
    return (
        explode_with_counts(compute_onsets(cdm), "events", EVENT)
        .groupBy(DRUG, EVENT)
        .agg(
            F.sum("copies").alias("persons"),
            F.min("onset").alias("min_days"),
            quartiles[0].alias("q1_days"),
            quartiles[1].alias("median_days"),
            quartiles[2].alias("q3_days"),
            F.max("onset").alias("max_days"),
        )
        .filter(col("persons") >= min_persons)
    )


def _evaluate_moments(
    shape: Column, finish: Callable[[Column, Column], Column]
) -> Column:
    """Sum t^shape and t^shape * ln t over a drug's histogram and apply ``finish`` to the two sums.

    Times are normalized by the drug's longest onset to avoid overflow.
    """

    def accumulate(acc: Column, bucket: Column) -> Column:
        log_time = bucket["log_time"] - col("log_longest")
        power = bucket["persons"] * exp(shape * log_time)
        return array(acc[0] + power, acc[1] + power * log_time)

    return aggregate(
        "days", lit([0.0, 0.0]), accumulate, lambda acc: finish(acc[0], acc[1])
    )


def _solve_weibull_shape() -> Column:
    """Solve the likelihood equation by bisection; it increases monotonically with the shape."""

    def bisect_step(bounds: Column, _: Column) -> Column:
        midpoint = (bounds[0] + bounds[1]) / 2
        weighted_log = _evaluate_moments(
            exp(midpoint), lambda power_sum, log_sum: log_sum / power_sum
        )
        is_too_large = weighted_log > col("mean_log") - col("log_longest") + exp(
            -midpoint
        )
        return when(is_too_large, array(bounds[0], midpoint)).otherwise(
            array(midpoint, bounds[1])
        )

    iterations = sequence(lit(1), lit(_BISECTION_ITERATIONS))
    return exp(aggregate(iterations, lit(list(_LOG_SHAPE_BOUNDS)), bisect_step)[0])


def fit_weibull(drug_onsets: DataFrame, min_persons: int) -> DataFrame:
    """Fit a Weibull distribution to each drug's onsets (plus half a day) by maximum likelihood."""
    person_count = col("persons")
    log_time = col("log_time")
    histogram = drug_onsets.groupBy(
        DRUG, log(col("onset") + 0.5).alias("log_time")
    ).agg(count("*").alias("persons"))
    drug_stats = (
        repartition_by_keys(histogram, DRUG)
        .groupBy(DRUG)
        .agg(
            F.sum(person_count).alias("persons"),
            F.max(log_time).alias("log_longest"),
            (F.sum(person_count * log_time) / F.sum(person_count)).alias("mean_log"),
            collect_list(struct(log_time, person_count)).alias("days"),
        )
        .filter((person_count >= min_persons) & (size("days") > 1))
    )
    shape = col("weibull_shape")
    scale = exp("log_longest") * _evaluate_moments(
        shape, lambda power_sum, _: power_sum / person_count
    ) ** (1 / shape)
    return (
        drug_stats.withColumn("weibull_shape", _solve_weibull_shape())
        .select(DRUG, person_count, shape, scale.alias("weibull_scale"))
        .withColumn("median_days", col("weibull_scale") * math.log(2) ** (1 / shape))
    )


def onset_weibull_fit(
    spark: SparkSession, source: str, min_persons: int = 20
) -> DataFrame:
    """Fit a Weibull distribution to each drug's time to onset.

    A shape below 1 indicates early reactions; above 1, a hazard that increases over time.
    """
    cdm = get_analysis_tables(spark, source, dated=["drug_exposure", "adverse_event"])
    return fit_weibull(compute_onsets(cdm), min_persons)
