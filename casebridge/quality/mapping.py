"""Measure how many source values cannot be mapped to the CDM."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from casebridge.operators.cleaning import impute_birth_year
from casebridge.operators.numbering import number_rows
from casebridge.operators.relational import aggregate_to_rows, union_all
from casebridge.plans.analysis import get_analysis_tables, derive_fact_tables
from casebridge.plans.standardize import standard_tables
from casebridge.sources.inputs import read_inputs
from casebridge.sources.tables import materialize_tables

# For each analysis table, maps a reported field to its (source column, concept column).
CODED_FIELDS = {
    "person": {"gender": ("gender_source_value", "gender_concept_id")},
    "drug_exposure": {
        "drug": ("drug_source_value", "drug_concept_id"),
        "route": ("route_source_value", "route_concept_id"),
    },
    "condition_occurrence": {
        "indication": ("condition_source_value", "condition_concept_id")
    },
    "adverse_event": {
        "reaction": ("observation_source_value", "observation_concept_id")
    },
    "patient_outcome": {
        "outcome": ("observation_source_value", "observation_concept_id")
    },
    "measurement": {"weight_unit": ("unit_source_value", "unit_concept_id")},
}

FieldMapping = Mapping[str, tuple[str, str]]


def _summarize_mapping_loss(df: DataFrame, fields: FieldMapping) -> DataFrame:
    def build_loss_metrics(name: str, source: str, target: str) -> Column:
        unmapped_count = count_if(isnotnull(source) & isnull(target))
        return struct(
            lit(name).alias("field_name"),
            count("*").alias("row_count"),
            count(source).alias("source_filled"),
            unmapped_count.alias("lost"),
            try_divide(unmapped_count, count(source)).alias("loss_rate"),
        )

    return aggregate_to_rows(
        df, [build_loss_metrics(name, *columns) for name, columns in fields.items()]
    )


def information_loss(spark: SparkSession, source: str) -> DataFrame:
    """Return the fraction of non-null source values per field that map to no concept or number."""
    inputs = read_inputs(spark, source)
    standard = materialize_tables(spark, standard_tables(inputs), ["standard_demo"])
    cdm = derive_fact_tables(standard)
    imputed_df = impute_birth_year(standard["standard_demo"])
    return union_all(
        [
            *[
                _summarize_mapping_loss(cdm[name], fields)
                for name, fields in CODED_FIELDS.items()
            ],
            _summarize_mapping_loss(
                cdm["measurement"],
                {"weight": ("value_source_value", "value_as_number")},
            ),
            _summarize_mapping_loss(
                imputed_df, {"birth_year": ("age", "year_of_birth")}
            ),
        ]
    )


def _find_unmapped_values(df: DataFrame, fields: FieldMapping) -> DataFrame:
    field_structs = [
        struct(
            lit(name).alias("field_name"),
            when(isnull(concept_column), col(source_column)).alias("source_value"),
        )
        for name, (source_column, concept_column) in fields.items()
    ]
    return df.select("person_id", inline(array(*field_structs))).dropna(
        subset="source_value"
    )


def unmapped_source_values(spark: SparkSession, source: str) -> DataFrame:
    """List unmapped source values for curation, ranked by descending frequency within each field."""
    cdm = get_analysis_tables(spark, source)
    unmapped_df = union_all(
        _find_unmapped_values(cdm[name], fields)
        for name, fields in CODED_FIELDS.items()
    )
    value_counts_df = unmapped_df.groupBy("field_name", "source_value").agg(
        count("*").alias("row_count"), count_distinct("person_id").alias("persons")
    )
    # Most values are drug names, so a window partitioned by field would be skewed onto a single task.
    ranked_df = number_rows(
        value_counts_df, "rank", ["field_name", desc("row_count"), "source_value"]
    )
    min_ranks_df = ranked_df.groupBy("field_name").agg(
        F.min("rank").alias("first_rank")
    )
    return ranked_df.join(broadcast(min_ranks_df), "field_name").select(
        *value_counts_df.columns,
        (col("rank") - col("first_rank") + 1).alias("priority")
    )
