"""Aggregate to one row per patient, the unit of analysis.

Concept sets are collected per person. They are deduplicated before the shuffle and bounded by the
vocabulary size, regardless of how many rows a person has.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array

from casebridge.operators.relational import union_all

PERSON_KEY = ["person_id"]
DRUG = "drug_concept_id"
EVENT = "event_concept_id"

# Maps each per-person concept set to its source analysis table and column.
CONCEPT_SETS = {
    "drugs": ("drug_exposure", "drug_concept_id"),
    "indications": ("condition_occurrence", "condition_concept_id"),
    "events": ("adverse_event", "observation_concept_id"),
    "outcomes": ("patient_outcome", "observation_concept_id"),
    "death_types": ("death", "death_type_concept_id"),
}


def collect_concept_sets(cdm: Mapping[str, DataFrame], *set_names: str) -> DataFrame:
    """Collect the named concept sets per person as ascending arrays, in a single shuffle."""

    def select_concepts(set_name: str) -> DataFrame:
        table_name, concept_column = CONCEPT_SETS[set_name]
        return (
            cdm[table_name]
            .select(*PERSON_KEY, col(concept_column).alias(set_name))
            .dropna()
        )

    agg_exprs = [
        sort_array(collect_set(set_name)).alias(set_name) for set_name in set_names
    ]
    return (
        union_all(map(select_concepts, set_names)).groupBy(*PERSON_KEY).agg(*agg_exprs)
    )


def get_demographics(person: DataFrame) -> DataFrame:
    """Return gender, birth year and country per person, taking the minimum where reports differ."""
    return (
        person.dropna(subset=PERSON_KEY)
        .groupBy(*PERSON_KEY)
        .agg(
            F.min("gender_concept_id").alias("gender_concept_id"),
            F.min("year_of_birth").alias("year_of_birth"),
            F.min("location_source_value").alias("country"),
        )
    )
