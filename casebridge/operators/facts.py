"""Map standardized source rows to CDM facts, before date imputation and id assignment.

In addition to their CDM columns, facts carry the join keys used to impute dates and build edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casebridge import concepts
from casebridge.operators import cleaning
from casebridge.operators.imputation import with_event_date
from casebridge.options import STANDARD_OPTIONS, Options

_PERSON_KEYS = ["primaryid", "person_id"]
_LINE_KEYS = [*_PERSON_KEYS, "line_seq", "line_key"]


def extract_patients(demo: DataFrame, options: Options = STANDARD_OPTIONS) -> DataFrame:
    """Return one patient per report, with the event country as ``location_source_value``."""
    birth_year_df = cleaning.impute_birth_year(demo, options.keep_2020s_dates)
    return cleaning.derive_person_key(cleaning.map_gender(birth_year_df)).select(
        "person_id",
        "gender_concept_id",
        "year_of_birth",
        "person_source_value",
        col("sex").alias("gender_source_value"),
        col("occr_country").alias("location_source_value"),
    )


def conditions(indi: DataFrame) -> DataFrame:
    """Return one condition per indication."""
    keyed_df = cleaning.derive_source_key(
        cleaning.derive_person_key(indi), "indi_drug_seq"
    )
    return cleaning.prefer_snomed_concept(keyed_df).select(
        *_LINE_KEYS,
        "condition_concept_id",
        lit(concepts.CONDITION_TYPE).alias("condition_type_concept_id"),
        col("indi_pt").alias("condition_source_value"),
        col("line_key").alias("condition_occurrence_source_id"),
    )


def deaths(outc: DataFrame) -> DataFrame:
    """Return one death per fatal outcome, without deduplicating."""
    fatal_df = cleaning.derive_person_key(outc.filter(col("outc_code") == "DE"))
    return fatal_df.select(
        *_PERSON_KEYS, lit(concepts.DEATH_TYPE).alias("death_type_concept_id")
    )


def exposures(drug: DataFrame, options: Options = STANDARD_OPTIONS) -> DataFrame:
    """Return one exposure per drug line."""
    keyed_df = cleaning.derive_source_key(cleaning.derive_person_key(drug), "drug_seq")
    return cleaning.map_route(keyed_df, options.ignore_route_case).select(
        *_LINE_KEYS,
        col("standard_concept_id").alias("drug_concept_id"),
        lit(concepts.DRUG_TYPE).alias("drug_type_concept_id"),
        "route_concept_id",
        col("lot_num").alias("lot_number"),
        col("drugname").alias("drug_source_value"),
        col("route").alias("route_source_value"),
        col("dose_unit").alias("dose_unit_source_value"),
        col("line_key").alias("drug_exposure_source_id"),
    )


def _as_observations(
    df: DataFrame, concept_column: str, source_column: str, qualifier_id: int
) -> DataFrame:
    return cleaning.derive_person_key(df).select(
        *_PERSON_KEYS,
        col(concept_column).alias("observation_concept_id"),
        lit(concepts.OBSERVATION_TYPE).alias("observation_type_concept_id"),
        lit(qualifier_id).alias("qualifier_concept_id"),
        col(source_column).alias("observation_source_value"),
    )


def extract_adverse_events(reac: DataFrame) -> DataFrame:
    """Return one observation per reaction, using the term's own concept, not the SNOMED concept."""
    return _as_observations(reac, "outcome_concept_id", "pt", concepts.ADVERSE_EVENT)


def outcome_observations(outc: DataFrame) -> DataFrame:
    """Return one observation per patient outcome with a non-null code, including deaths."""
    mapped_df = cleaning.map_outcome(outc.filter(col("outc_code").isNotNull()))
    return _as_observations(
        mapped_df, "outc_concept_id", "outc_code", concepts.PATIENT_OUTCOME
    )


def extract_observations(reac: DataFrame, outc: DataFrame) -> DataFrame:
    """Union adverse events and patient outcomes, distinguished by ``qualifier_concept_id``."""
    return extract_adverse_events(reac).unionByName(outcome_observations(outc))


def extract_measurements(
    demo: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Return one measurement per report with a non-null body weight, even if it is unparseable."""
    weights_df = cleaning.map_weight_unit(
        cleaning.clean_weight(demo.filter(col("wt").isNotNull()))
    )
    return cleaning.derive_person_key(with_event_date(weights_df, options)).select(
        *_PERSON_KEYS,
        lit(concepts.BODY_WEIGHT).alias("measurement_concept_id"),
        col("event_date").alias("measurement_date"),
        lit(concepts.MEASUREMENT_TYPE).alias("measurement_type_concept_id"),
        col("wt_number").alias("value_as_number"),
        "unit_concept_id",
        col("wt_cod").alias("unit_source_value"),
        col("wt").alias("value_source_value"),
    )
