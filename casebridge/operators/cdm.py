"""Stage two: build the CDM tables from the standard tables, without enforcing constraints yet.

Fact ids are assigned in ``person_id`` order, nulls last. Output files are therefore clustered by
patient, and a load can reject rows with a null ``person_id`` without leaving id gaps or renumbering
edges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from casebridge.operators import facts, imputation
from casebridge.operators.numbering import assign_surrogate_ids
from casebridge.operators.relational import (
    sort_for_compression,
    broadcast_if_small,
    join_lookup,
)
from casebridge.options import STANDARD_OPTIONS, Options
from casebridge.schemas import CDM_TABLES


def _assign_fact_ids(
    df: DataFrame, table_name: str, order_by: Sequence[str], options: Options
) -> DataFrame:
    """Assign surrogate ids to fact rows, keeping only staging schema columns, join keys and sort keys."""
    table = CDM_TABLES[table_name]
    keep_columns = dict.fromkeys(
        [
            *table.staging_schema.names,
            *options.person_keys,
            *options.line_keys,
            *order_by,
        ]
    )
    projected = df.select(*[column for column in keep_columns if column in df.columns])
    return assign_surrogate_ids(projected, table.id_column, ["person_id", *order_by])


def build_location(demo: DataFrame) -> DataFrame:
    """Build one location per distinct event country, with ids assigned in code point order."""
    countries = demo.select(col("occr_country").alias("location_source_value"))
    return assign_surrogate_ids(
        countries.dropna().distinct(), "location_id", ["location_source_value"]
    )


def lookup_person_location(patients: DataFrame, location: DataFrame) -> DataFrame:
    """Add the ``location_id`` of each patient's country."""
    return join_lookup(
        patients, broadcast_if_small(location), ["location_source_value"]
    )


def build_person(
    demo: DataFrame, location: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Build one person per retained report, with gender, location and imputed birth year."""
    return lookup_person_location(facts.extract_patients(demo, options), location)


def build_condition_occurrence(
    indi: DataFrame, ther: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Build one condition per indication, with the start date imputed from its drug line's first therapy."""
    term_col = "condition_source_value"
    source_id_col = "condition_occurrence_source_id"
    conditions = sort_for_compression(
        facts.conditions(indi).drop(source_id_col), term_col
    )
    with_dates = imputation.impute_condition_start(conditions, ther, options)
    with_dates = sort_for_compression(
        with_dates, term_col, isnull("condition_start_date")
    )
    order_by = ["line_key", term_col, "condition_concept_id"]
    return _assign_fact_ids(
        with_dates, "condition_occurrence", order_by, options
    ).withColumn(source_id_col, col("line_key"))


def build_death(
    outc: DataFrame, ther: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Build one death per fatal outcome, with the date imputed from the end of the patient's last therapy."""
    return imputation.impute_death_date(facts.deaths(outc), ther, options)


def build_drug_exposure(
    drug: DataFrame, ther: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Build one exposure per drug line, with route concept, therapy dates and days of supply."""
    name_col = "drug_source_value"
    source_id_col = "drug_exposure_source_id"
    dosing_key = struct(
        isnull("lot_number"), "route_source_value", "dose_unit_source_value"
    )
    exposures = sort_for_compression(
        facts.exposures(drug, options).drop(source_id_col), dosing_key, name_col
    )
    with_dates = sort_for_compression(
        imputation.impute_exposure_period(exposures, ther, options),
        dosing_key,
        name_col,
    )
    order_by = ["line_key", name_col, "drug_concept_id"]
    return _assign_fact_ids(with_dates, "drug_exposure", order_by, options).withColumn(
        source_id_col, col("line_key")
    )


def build_observation(
    reac: DataFrame,
    outc: DataFrame,
    demo: DataFrame,
    options: Options = STANDARD_OPTIONS,
) -> DataFrame:
    """Combine adverse events and patient outcomes in one id space, using the case's event date."""
    term_col = "observation_source_value"
    observations = sort_for_compression(
        facts.extract_observations(reac, outc), term_col
    )
    with_dates = sort_for_compression(
        imputation.attach_observation_date(observations, demo, options), term_col
    )
    order_by = ["qualifier_concept_id", term_col, "observation_concept_id"]
    return _assign_fact_ids(with_dates, "observation", order_by, options)


def build_measurement(
    demo: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Build one measurement per reported body weight."""
    return _assign_fact_ids(
        facts.extract_measurements(demo, options), "measurement", [], options
    )
