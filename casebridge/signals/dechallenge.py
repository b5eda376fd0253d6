"""Dechallenge and rechallenge evidence for suspect drugs.

A dechallenge is positive if the event stopped when the drug was withdrawn, and a rechallenge if it
recurred when the drug was given again. The CDM has no columns for these results or for a drug's
role, so they are read from the ``standard_drug`` table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    isnotnull,
    sort_array,
    try_divide,
    when,
)

from casebridge.operators.persons import DRUG, EVENT
from casebridge.operators.relational import explode_with_counts
from casebridge.operators.standardize import REPORT_KEY
from casebridge.plans.standardize import standard_tables
from casebridge.sources.inputs import read_inputs

# Role codes: primary and secondary suspect.
SUSPECT_ROLES = ("PS", "SS")


def _count_reports_where(condition: Column) -> Column:
    return F.sum(when(condition, col("copies")).otherwise(0))


def dechallenge_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Count the reports with a positive dechallenge or rechallenge, per suspect drug and event."""
    inputs = read_inputs(spark, source)
    suspect_drugs = (
        standard_tables(inputs)["standard_drug"]
        .filter(isnotnull("standard_concept_id") & col("role_cod").isin(*SUSPECT_ROLES))
        .groupBy(*REPORT_KEY, col("standard_concept_id").alias(DRUG))
        .agg(
            bool_or(col("role_cod") == "PS").alias("is_primary"),
            bool_or(col("dechal").eqNullSafe("Y")).alias("stopped"),
            bool_or(col("dechal") == "N").alias("persisted"),
            bool_or(col("rechal") == "Y").alias("recurred"),
        )
    )
    report_events = (
        inputs["standard_case_outcome"]
        .groupBy(*REPORT_KEY)
        .agg(sort_array(collect_set("outcome_concept_id")).alias("events"))
    )
    positive_count = _count_reports_where(col("stopped"))
    negative_count = _count_reports_where(col("persisted") & ~col("stopped"))
    return (
        explode_with_counts(
            suspect_drugs.join(report_events, REPORT_KEY).drop(*REPORT_KEY),
            "events",
            EVENT,
        )
        .groupBy(DRUG, EVENT)
        .agg(
            F.sum("copies").alias("reports"),
            _count_reports_where(col("is_primary")).alias("primary_suspect"),
            positive_count.alias("dechallenge_positive"),
            negative_count.alias("dechallenge_negative"),
            _count_reports_where(col("recurred")).alias("rechallenge_positive"),
            try_divide(positive_count, positive_count + negative_count).alias(
                "dechallenge_rate"
            ),
        )
    )
