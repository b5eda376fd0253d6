"""CDM tables for analysis, read from a loaded target or derived directly from the inputs.

In both cases unknown values are null, ``person`` has its country as ``location_source_value``, and
three views are available in addition to the fact tables:

- ``adverse_event`` and ``patient_outcome``: the two types of observation.
- ``treatment``: person, drug and the drug's indication. May contain duplicates.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casebridge import concepts
from casebridge.operators import facts, imputation
from casebridge.operators.edges import build_fact_index, join_edge_endpoints
from casebridge.operators.loading import defaults_to_null
from casebridge.operators.relational import join_lookup
from casebridge.plans.standardize import standard_tables
from casebridge.schemas import EDGE_TABLE
from casebridge.sources.inputs import read_inputs
from casebridge.sources.tables import LazyTables, Tables, materialize_tables
from casebridge.sources.target import CdmTarget

# Maps each table to its date imputation function and the standard table that supplies the dates.
_DATE_IMPUTERS = {
    "condition_occurrence": (imputation.impute_condition_start, "standard_ther"),
    "death": (imputation.impute_death_date, "standard_ther"),
    "drug_exposure": (imputation.impute_exposure_period, "standard_ther"),
    "observation": (imputation.attach_observation_date, "standard_demo"),
    "adverse_event": (imputation.attach_observation_date, "standard_demo"),
    "patient_outcome": (imputation.attach_observation_date, "standard_demo"),
}


def get_analysis_tables(
    spark: SparkSession,
    source: str,
    dated: Collection[str] = (),
    reused: Collection[str] = (),
) -> Tables:
    """Return the analysis tables for ``source``, which is a CDM target or an input directory.

    The other arguments avoid unnecessary work for an input directory. Only the tables in ``dated`` get
    imputed dates and days of supply, and the standard tables in ``reused`` are materialized once.
    """
    target = CdmTarget(spark, source)
    if target.loads():
        return get_loaded_fact_tables(target.tables())
    standardized = standard_tables(read_inputs(spark, source))
    return derive_fact_tables(materialize_tables(spark, standardized, reused), dated)


def derive_fact_tables(standardized: Tables, dated: Collection[str] = ()) -> Tables:
    """Derive facts using the standard rules, without IDs or edges, imputing dates only for ``dated``."""

    def build_treatment() -> DataFrame:
        join_keys = ["person_id", "line_key"]
        drugs_df = base_tables["drug_exposure"].select(*join_keys, "drug_concept_id")
        indications_df = base_tables["condition_occurrence"].select(
            *join_keys, "condition_concept_id"
        )
        return (
            drugs_df.join(indications_df.distinct(), join_keys)
            .drop("line_key")
            .dropna()
        )

    base_tables = LazyTables(
        person=lambda: facts.extract_patients(standardized["standard_demo"]),
        condition_occurrence=lambda: facts.conditions(standardized["standard_indi"]),
        death=lambda: facts.deaths(standardized["standard_outc"]),
        drug_exposure=lambda: facts.exposures(standardized["standard_drug"]),
        observation=lambda: base_tables["adverse_event"].unionByName(
            base_tables["patient_outcome"]
        ),
        adverse_event=lambda: facts.extract_adverse_events(
            standardized["standard_reac"]
        ),
        patient_outcome=lambda: facts.outcome_observations(
            standardized["standard_outc"]
        ),
        measurement=lambda: facts.extract_measurements(standardized["standard_demo"]),
        treatment=build_treatment,
    )

    def build_table(name: str) -> DataFrame:
        if name not in dated or name not in _DATE_IMPUTERS:
            return base_tables[name]
        impute, date_source = _DATE_IMPUTERS[name]
        return impute(base_tables[name], standardized[date_source])

    return LazyTables.of(base_tables, build_table)


def get_loaded_fact_tables(target_tables: Tables) -> Tables:
    """Return facts from a target's tables, reflecting the options they were converted with.

    Quarantined rows are excluded, and an actual date of 0001-01-01 is read as null.
    """
    cdm = LazyTables.of(
        target_tables,
        lambda name: defaults_to_null(target_tables[name].drop("batch"), name),
    )

    def filter_observations(qualifier_id: int) -> DataFrame:
        return cdm["observation"].filter(col("qualifier_concept_id") == qualifier_id)

    def build_treatment() -> DataFrame:
        edges_df = cdm[EDGE_TABLE].filter(
            col("relationship_concept_id") == concepts.DRUG_TO_INDICATION
        )
        joined_df = join_edge_endpoints(edges_df, build_fact_index(cdm))
        same_person_df = joined_df.filter(
            col("person_id_1") == col("person_id_2")
        ).select(
            col("person_id_1").alias("person_id"),
            col("concept_id_1").alias("drug_concept_id"),
            col("concept_id_2").alias("condition_concept_id"),
        )
        return same_person_df.dropna()

    return LazyTables(
        person=lambda: join_lookup(cdm["person"], cdm["location"], ["location_id"]),
        condition_occurrence=lambda: cdm["condition_occurrence"],
        death=lambda: cdm["death"],
        drug_exposure=lambda: cdm["drug_exposure"],
        observation=lambda: cdm["observation"],
        adverse_event=lambda: filter_observations(concepts.ADVERSE_EVENT),
        patient_outcome=lambda: filter_observations(concepts.PATIENT_OUTCOME),
        measurement=lambda: cdm["measurement"],
        treatment=build_treatment,
    )
