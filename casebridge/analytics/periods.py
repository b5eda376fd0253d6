"""Derived CDM interval tables: drug eras, condition eras and observation periods."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    least,
    lit,
    when,
)

from casebridge.functions.dates import is_plausible_date
from casebridge.operators.persons import PERSON_KEY
from casebridge.operators.relational import union_all
from casebridge.operators.shaping import format_dates_as_strings
from casebridge.plans.analysis import get_analysis_tables
from casebridge.schemas import CDM_TABLES
from casebridge.sources.tables import Tables, overwrite_stage

PERSISTENCE_DAYS = 30
DATED_TABLES = [name for name, table in CDM_TABLES.items() if table.date_column]


def load_dated_facts(spark: SparkSession, source: str) -> Tables:
    """Load the analysis tables for a job that needs dates from every fact table."""
    return get_analysis_tables(
        spark, source, DATED_TABLES, reused=["standard_demo", "standard_ther"]
    )


def _exposure_end_date() -> Column:
    """Return the reported end date if valid, else the last day of supply, else the start date."""
    start = col("drug_exposure_start_date")
    end = col("drug_exposure_end_date")
    days_to_max_date = datediff(lit("9999-12-31").cast("date"), start)
    supply_end = date_add(start, least(col("days_supply") - 1, days_to_max_date))
    return (
        when(end >= start, end)
        .when(col("days_supply") > 0, supply_end)
        .otherwise(start)
    )


def _build_eras(
    facts: DataFrame, name: str, end: Column, count_column: str, persistence_days: int
) -> DataFrame:
    """Merge facts into eras per patient and concept, allowing gaps of up to ``persistence_days``.

    Facts with the same start date are pre-aggregated, so a window holds at most one row per day.
    """
    keys = [*PERSON_KEY, CDM_TABLES[name].concept_column]
    start_column = CDM_TABLES[name].date_column
    intervals = (
        facts.dropna(subset=[*keys, start_column])
        .groupBy(*keys, col(start_column).alias("start"))
        .agg(F.max(end).alias("end"), count("*").alias(count_column))
    )
    window = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_break", datediff("start", previous_max_end) > persistence_days
        )
        .withColumn("era", count_if("after_break").over(window))
        .groupBy(*keys, "era")
        .agg(
            F.min("start").alias("era_start"),
            F.max("end").alias("era_end"),
            F.sum(count_column).alias(count_column),
        )
        .drop("era")
    )


def build_drug_eras(
    exposures: DataFrame, persistence_days: int = PERSISTENCE_DAYS
) -> DataFrame:
    """Merge each patient's exposures to a drug into eras of continuous use."""
    return _build_eras(
        exposures, "drug_exposure", _exposure_end_date(), "exposures", persistence_days
    )


def build_condition_eras(
    conditions: DataFrame, persistence_days: int = PERSISTENCE_DAYS
) -> DataFrame:
    """Merge condition occurrences into eras by start date, since reports provide no end date."""
    start = col("condition_start_date")
    return _build_eras(
        conditions, "condition_occurrence", start, "occurrences", persistence_days
    )


def build_observation_periods(cdm: Tables) -> DataFrame:
    """Compute the range of plausible dates across all fact tables for each patient in ``person``."""
    dates = union_all(
        cdm[name].select(
            *PERSON_KEY, explode(array(*CDM_TABLES[name].date_columns)).alias("date")
        )
        for name in DATED_TABLES
    )
    first_date = F.min("date")
    last_date = F.max("date")
    periods = (
        dates.filter(is_plausible_date(col("date")))
        .groupBy(*PERSON_KEY)
        .agg(
            first_date.alias("period_start"),
            last_date.alias("period_end"),
            (datediff(last_date, first_date) + 1).alias("period_days"),
            count_distinct("date").alias("active_days"),
        )
    )
    return periods.join(cdm["person"].select(*PERSON_KEY).distinct(), PERSON_KEY)


def drug_eras(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write ``drug_era``: each patient's periods of continuous exposure to a drug."""
    exposures = get_analysis_tables(spark, source, dated=["drug_exposure"])[
        "drug_exposure"
    ]
    return format_dates_as_strings(
        overwrite_stage(build_drug_eras(exposures), output, "drug_era")
    )


def condition_eras(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``condition_era``, in which a condition treated with several drugs counts once."""
    cdm = get_analysis_tables(spark, source, dated=["condition_occurrence"])
    eras = build_condition_eras(cdm["condition_occurrence"])
    return format_dates_as_strings(overwrite_stage(eras, output, "condition_era"))


def observation_periods(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``observation_period``, which cohort tools require but reports don't provide."""
    periods = build_observation_periods(load_dated_facts(spark, source))
    return format_dates_as_strings(
        overwrite_stage(periods, output, "observation_period")
    )
