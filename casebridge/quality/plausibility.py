"""Detect converted values that are well-formed but implausible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when, year

from casebridge.functions.demographics import PLAUSIBLE_KILOGRAMS, kilograms
from casebridge.operators.persons import PERSON_KEY
from casebridge.operators.relational import join_lookup, union_all
from casebridge.plans.analysis import get_analysis_tables
from casebridge.sources.tables import Tables


def count_implausible_facts(cdm: Tables) -> DataFrame:
    """Count the implausible facts per person and failed check. Null values never fail a check."""
    births_df = cdm["person"].select(*PERSON_KEY, "year_of_birth")
    lifespans_df = (
        union_all([births_df, cdm["death"].select(*PERSON_KEY, "death_date")])
        .groupBy(*PERSON_KEY)
        .agg(F.min("year_of_birth").alias("born"), F.min("death_date").alias("died"))
    )
    start_date = col("drug_exposure_start_date")
    end_date = col("drug_exposure_end_date")
    event_date = col("observation_date")
    birth_year = col("born")
    value = col("value_as_number")
    unit = col("unit_concept_id")
    facts_df = union_all(
        [
            cdm["drug_exposure"].select(*PERSON_KEY, start_date, end_date),
            cdm["adverse_event"].select(*PERSON_KEY, event_date),
            cdm["measurement"].select(*PERSON_KEY, value, unit),
        ]
    )
    checks = {
        "end_before_start": end_date < start_date,
        "exposure_before_birth": year(start_date) < birth_year,
        "event_after_death": event_date > col("died"),
        "event_before_birth": year(event_date) < birth_year,
        "age_over_120": year(event_date) - birth_year > 120,
        "weight_out_of_range": ~kilograms(value, unit).between(*PLAUSIBLE_KILOGRAMS),
    }
    failed_checks = array(
        *[when(is_violation, name) for name, is_violation in checks.items()]
    )
    return (
        join_lookup(facts_df, lifespans_df, PERSON_KEY)
        .select(*PERSON_KEY, explode(failed_checks).alias("check_name"))
        .dropna()
        .groupBy(*PERSON_KEY, "check_name")
        .agg(count("*").alias("violations"))
    )


def cdm_plausibility(spark: SparkSession, source: str) -> DataFrame:
    """List patients whose dates, ages or weights are implausible."""
    dated_tables = ["drug_exposure", "adverse_event", "death"]
    return count_implausible_facts(
        get_analysis_tables(spark, source, dated_tables, reused=["standard_demo"])
    )
