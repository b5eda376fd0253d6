"""Stage two: transform the standard tables into eight CDM staging tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from casebridge.operators import cdm
from casebridge.operators.edges import (
    build_fact_relationship,
    build_fact_index,
    join_edge_endpoints,
)
from casebridge.operators.shaping import conform_to_schema, format_dates_as_strings
from casebridge.operators.standardize import dedup_retained_reports
from casebridge.options import STANDARD_OPTIONS, Options
from casebridge.plans.standardize import standard_tables
from casebridge.plans.summaries import staging_summary
from casebridge.schemas import CDM_TABLES, EDGE_TABLE, LINKED_TABLES
from casebridge.sources.inputs import read_inputs
from casebridge.sources.staging import write_staging
from casebridge.sources.tables import (
    LazyTables,
    Tables,
    overwrite_stage,
    read_stage,
    write_stage,
)
from casebridge.workspace import new_scratch_path

# Standard tables read by stage two. Report sources are excluded because the CDM has no table for them.
STAGE_INPUTS = tuple(
    f"standard_{name}" for name in ("demo", "drug", "reac", "outc", "ther", "indi")
)


def build_staging_tables(
    standard: Tables, options: Options = STANDARD_OPTIONS
) -> Tables:
    """Lazily build the eight CDM tables, conformed to their staging schemas.

    Accessing a table generates its surrogate keys and those of the tables it references.
    """
    cdm_tables = LazyTables(
        location=lambda: cdm.build_location(standard["standard_demo"]),
        person=lambda: cdm.build_person(
            standard["standard_demo"], cdm_tables["location"], options
        ),
        condition_occurrence=lambda: cdm.build_condition_occurrence(
            standard["standard_indi"], standard["standard_ther"], options
        ),
        death=lambda: cdm.build_death(
            standard["standard_outc"], standard["standard_ther"], options
        ),
        drug_exposure=lambda: cdm.build_drug_exposure(
            standard["standard_drug"], standard["standard_ther"], options
        ),
        observation=lambda: cdm.build_observation(
            standard["standard_reac"],
            standard["standard_outc"],
            standard["standard_demo"],
            options,
        ),
        measurement=lambda: cdm.build_measurement(standard["standard_demo"], options),
        fact_relationship=lambda: build_fact_relationship(
            cdm_tables["drug_exposure"],
            cdm_tables["observation"],
            cdm_tables["condition_occurrence"],
            options,
        ),
    )
    return LazyTables.of(
        cdm_tables,
        lambda name: conform_to_schema(
            cdm_tables[name], CDM_TABLES[name].staging_schema
        ),
    )


def stage_batch(
    spark: SparkSession,
    inputs: Tables,
    folder: str,
    options: Options = STANDARD_OPTIONS,
    names: Iterable[str] | None = None,
) -> str:
    """Run stages one and two on a batch, writing under ``folder``, and return the staging path.

    For a full batch, the standard tables are persisted first because most are read several times.
    If ``names`` is given, only those tables are staged and the standard tables are computed on the fly.
    """
    standard = standard_tables(inputs, options, together=True)
    if names is None:
        standard = write_stage(spark, standard, f"{folder}/standard", STAGE_INPUTS)
    write_staging(
        spark, build_staging_tables(standard, options), f"{folder}/staging", names
    )
    return f"{folder}/staging"


def stage_standard_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: Options = STANDARD_OPTIONS,
) -> DataFrame:
    """Run only stage two on the standard tables in ``source``, and profile each staged column."""
    staged = write_staging(
        spark, build_staging_tables(read_stage(spark, source), options), output
    )
    return staging_summary(staged)


def stage_cdm_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: Options = STANDARD_OPTIONS,
) -> DataFrame:
    """Standardize and stage the inputs without loading them, and profile each staged column."""
    folder = output or new_scratch_path(spark, "stages")
    standard = standard_tables(read_inputs(spark, source), options, together=True)
    write_stage(spark, standard, f"{folder}/standard", STAGE_INPUTS)
    return stage_standard_tables(
        spark, f"{folder}/standard", f"{folder}/staging", options
    )


def _write_staging_table(
    spark: SparkSession, source: str, output: str | None, name: str
) -> DataFrame:
    tables = build_staging_tables(standard_tables(read_inputs(spark, source)))
    return format_dates_as_strings(overwrite_stage(tables[name], output, name))


def transform_location(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the countries in which events occurred."""
    inputs = read_inputs(spark, source)
    reports_df = dedup_retained_reports(inputs["demo"], inputs["unique_all_case"])
    return overwrite_stage(cdm.build_location(reports_df), output, "location")


def transform_person(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage one patient per retained report, with gender, location and imputed birth year."""
    return _write_staging_table(spark, source, output, "person")


def transform_condition_occurrence(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the indications as conditions, dated by the first therapy of their drug line."""
    return _write_staging_table(spark, source, output, "condition_occurrence")


def transform_death(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the fatal outcomes as deaths, dated by the end of the patient's last therapy."""
    return _write_staging_table(spark, source, output, "death")


def transform_drug_exposure(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the drug lines as exposures, with route concept, therapy dates and days of supply."""
    return _write_staging_table(spark, source, output, "drug_exposure")


def transform_observation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage adverse events and patient outcomes as observations, using the case's event date."""
    return _write_staging_table(spark, source, output, "observation")


def transform_measurement(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the reported body weights as measurements."""
    return _write_staging_table(spark, source, output, "measurement")


def transform_fact_relationship(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the edges and their linked facts, and return each edge with its endpoints' person and concept."""
    tables = build_staging_tables(
        standard_tables(read_inputs(spark, source), together=True)
    )
    staged = write_stage(spark, tables, output, [*LINKED_TABLES, EDGE_TABLE])
    return join_edge_endpoints(staged[EDGE_TABLE], build_fact_index(staged))
