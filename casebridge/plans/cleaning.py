"""Apply a single cleaning rule to an input table and return raw and cleaned values side by side.

These jobs let a curator audit a rule against newly delivered data before running the conversion.
"""

from pyspark.sql import DataFrame, SparkSession

from casebridge.operators import cleaning, standardize
from casebridge.operators.imputation import build_exposure_periods
from casebridge.operators.shaping import format_dates_as_strings
from casebridge.options import STANDARD_OPTIONS, Options
from casebridge.plans.standardize import standard_tables
from casebridge.sources.inputs import read_input, read_inputs

_THERAPY_KEY = ["primaryid", "dsg_drug_seq"]


def dedup_demo(spark: SparkSession, source: str) -> DataFrame:
    """Keep the latest record for each report, whether retained or not."""
    return standardize.dedup_demo(read_input(spark, source, "demo"))


def attach_drug_concept(spark: SparkSession, source: str) -> DataFrame:
    """Keep the latest record for each drug line, whether retained or not, and look up its concept."""
    inputs = read_inputs(spark, source)
    deduped_df = standardize.dedup_drug(inputs["drug"])
    return standardize.attach_drug_concept(
        deduped_df, inputs["standard_combined_drug_mapping"]
    )


def derive_person_key(spark: SparkSession, source: str) -> DataFrame:
    """Convert each case ID to a person ID, which drops leading zeros."""
    cases_df = read_input(spark, source, "demo").select("ingest_order", "caseid")
    return cleaning.derive_person_key(cases_df)


def derive_source_key(spark: SparkSession, source: str) -> DataFrame:
    """Derive the key that joins each drug row to its therapy episodes and indications."""
    drugs_df = read_input(spark, source, "drug").select(
        "ingest_order", "primaryid", "drug_seq"
    )
    return cleaning.derive_source_key(drugs_df, "drug_seq").drop("line_seq")


def clean_age(spark: SparkSession, source: str) -> DataFrame:
    """Repair or reject each reported age and parse it as an integer."""
    return cleaning.clean_age(
        read_input(spark, source, "demo").select("ingest_order", "age")
    )


def repair_event_date(
    spark: SparkSession, source: str, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Fix century typos and month-first formats in event dates."""
    dates_df = read_input(spark, source, "demo").select("ingest_order", "event_dt")
    return cleaning.repair_event_date(dates_df, options.keep_2020s_dates)


def impute_birth_year(
    spark: SparkSession, source: str, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Impute the birth year by subtracting the reported age from the event date."""
    ages_df = read_input(spark, source, "demo").select(
        "ingest_order", "event_dt", "age", "age_cod"
    )
    return cleaning.impute_birth_year(ages_df, options.keep_2020s_dates)


def parse_partial_dates(spark: SparkSession, source: str) -> DataFrame:
    """Parse the full or partial dates of each therapy episode; malformed dates become null."""
    episodes_df = read_input(spark, source, "ther").select(
        *_THERAPY_KEY, "start_dt", "end_dt"
    )
    column_mapping = {"start_date": "start_dt", "end_date": "end_dt"}
    return format_dates_as_strings(
        cleaning.parse_partial_dates(episodes_df, column_mapping)
    )


def clean_weight(spark: SparkSession, source: str) -> DataFrame:
    """Repair or reject each reported body weight and parse it as a number."""
    return cleaning.clean_weight(
        read_input(spark, source, "demo").select("ingest_order", "wt")
    )


def clean_duration(spark: SparkSession, source: str) -> DataFrame:
    """Normalize each reported therapy duration and its unit, replacing ranges with their midpoint."""
    episodes_df = read_input(spark, source, "ther").select(
        *_THERAPY_KEY, "dur", "dur_cod"
    )
    return cleaning.clean_duration(episodes_df)


def duration_to_days(
    spark: SparkSession, source: str, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Convert each reported therapy duration to whole days."""
    episodes_df = read_input(spark, source, "ther").select(
        *_THERAPY_KEY, "dur", "dur_cod"
    )
    return cleaning.duration_to_days(episodes_df, options.convert_day_unit)


def map_gender(spark: SparkSession, source: str) -> DataFrame:
    """Map each reported sex to its gender concept."""
    return cleaning.map_gender(
        read_input(spark, source, "demo").select("ingest_order", "sex")
    )


def map_weight_unit(spark: SparkSession, source: str) -> DataFrame:
    """Map each reported weight unit to its concept."""
    units_df = read_input(spark, source, "demo").select("ingest_order", "wt_cod")
    return cleaning.map_weight_unit(units_df)


def map_outcome(spark: SparkSession, source: str) -> DataFrame:
    """Map each patient outcome code to its concept."""
    return cleaning.map_outcome(
        read_input(spark, source, "standard_case_outcome_category")
    )


def prefer_snomed_concept(spark: SparkSession, source: str) -> DataFrame:
    """Select each indication's condition concept from its two vocabularies, preferring SNOMED."""
    return cleaning.prefer_snomed_concept(
        read_input(spark, source, "standard_case_indication")
    )


def map_route(
    spark: SparkSession, source: str, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Map each drug row's route of administration to its concept."""
    routes_df = read_input(spark, source, "drug").select("ingest_order", "route")
    return cleaning.map_route(routes_df, options.ignore_route_case)


def impute_exposure_period(
    spark: SparkSession, source: str, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Aggregate each retained drug line's episodes into one start date, end date and days of supply."""
    episodes_df = standard_tables(read_inputs(spark, source))["standard_ther"]
    return format_dates_as_strings(build_exposure_periods(episodes_df, options))
