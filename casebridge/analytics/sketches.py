"""Approximate distinct counts and quantiles from fixed-size sketches, where exact is too costly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    xxhash64,
)

from casebridge.functions.text import normal_name
from casebridge.operators.persons import DRUG
from casebridge.plans.analysis import get_analysis_tables
from casebridge.sources.inputs import read_input
from casebridge.sources.tables import overwrite_stage

# 2^14 HyperLogLog registers give a standard error of 0.8%; small sets use far less space.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
SUPPLY_QUANTILES = {
    "p25_days": 0.25,
    "p50_days": 0.5,
    "p75_days": 0.75,
    "p95_days": 0.95,
}


def build_case_sketches(drug: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of case ids per drug name and source file."""
    return (
        drug.withColumn("drug_name", normal_name(col("drugname")))
        .dropna(subset="drug_name")
        .groupBy("drug_name", "filename")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("caseid"), SKETCH_BITS).alias("cases"),
        )
    )


def estimate_cases(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cases per drug name and file, plus a per-drug total with a null filename."""
    totals = sketches.groupBy("drug_name").agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("cases").alias("cases")
    )
    return sketches.unionByName(totals, allowMissingColumns=True).select(
        "drug_name",
        "filename",
        "row_count",
        hll_sketch_estimate("cases").alias("approx_cases"),
    )


def approx_cases_per_drug(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a case sketch per drug name and file, and estimate distinct cases from the sketches."""
    sketches = build_case_sketches(read_input(spark, source, "drug"))
    return estimate_cases(overwrite_stage(sketches, output, "drug_case_sketch"))


def approx_days_supply_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quantiles of days of supply for each drug and route."""
    exposures = get_analysis_tables(spark, source, dated=["drug_exposure"])[
        "drug_exposure"
    ]
    days_supply = col("days_supply")
    quantiles = percentile_approx(
        days_supply, list(SUPPLY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        exposures.filter(isnotnull(DRUG) & (days_supply > 0))
        .groupBy(DRUG, "route_concept_id")
        .agg(
            count("*").alias("exposures"),
            F.min(days_supply).alias("min_days"),
            F.max(days_supply).alias("max_days"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(SUPPLY_QUANTILES)
            ],
        )
    )
