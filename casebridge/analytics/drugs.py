"""Per-drug reports on indications, adverse events and outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from casebridge.concepts import OUTCOMES
from casebridge.operators.persons import DRUG, EVENT, PERSON_KEY, collect_concept_sets
from casebridge.operators.relational import explode_with_counts
from casebridge.plans.analysis import get_analysis_tables

OUTCOME_CODES = {
    "died": "DE",
    "life_threatening": "LT",
    "hospitalized": "HO",
    "disabled": "DS",
}


def drug_event_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the edges, patients and deaths for each drug-event pair linked in the CDM.

    A patient's edge count for a pair is their exposure count times their observation count, so
    repeated facts are pre-aggregated and multiplied instead of joined row by row.
    """
    cdm = get_analysis_tables(spark, source)
    exposures = cdm["drug_exposure"].select(*PERSON_KEY, DRUG).dropna()
    exposure_counts = exposures.groupBy(*PERSON_KEY, DRUG).agg(
        count("*").alias("exposures")
    )
    event_counts = (
        cdm["adverse_event"]
        .groupBy(*PERSON_KEY, col("observation_concept_id").alias(EVENT))
        .count()
        .dropna()
        .groupBy(*PERSON_KEY)
        .agg(sort_array(collect_list(struct(EVENT, "count"))).alias("events"))
    )
    deaths = cdm["death"].select(*PERSON_KEY).distinct().withColumn("died", lit(True))
    patients = exposure_counts.join(
        event_counts.join(deaths, PERSON_KEY, "left"), PERSON_KEY
    ).drop(*PERSON_KEY)
    person_count = col("copies")
    return (
        explode_with_counts(patients, "events", "event")
        .groupBy(DRUG, f"event.{EVENT}")
        .agg(
            F.sum(person_count * col("exposures") * col("event.count")).alias("links"),
            F.sum(person_count).alias("persons"),
            F.sum(when(col("died"), person_count).otherwise(0)).alias("deaths"),
        )
    )


def top_indications_per_drug(
    spark: SparkSession, source: str, places: int = 5
) -> DataFrame:
    """Return the top indications for each drug, ranked by patient count."""
    condition = col("condition_concept_id")
    # Counting each treatment again under a null condition gives the drug's total in the same pass.
    condition_with_total = explode(array(condition, lit(None))).alias(
        "condition_concept_id"
    )
    counts = (
        get_analysis_tables(spark, source)["treatment"]
        .select(*PERSON_KEY, DRUG, condition_with_total)
        .groupBy(DRUG, condition)
        .agg(count_distinct(*PERSON_KEY).alias("persons"))
    )
    drug_window = Window.partitionBy(DRUG)
    return (
        counts.withColumn("share", col("persons") / F.max("persons").over(drug_window))
        .filter(condition.isNotNull())
        .withColumn(
            "place", row_number().over(drug_window.orderBy(desc("persons"), condition))
        )
        .filter(col("place") <= places)
    )


def outcomes_by_drug(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and share of each drug's patients who died or had a serious outcome."""
    patients = collect_concept_sets(
        get_analysis_tables(spark, source), "drugs", "outcomes"
    )
    outcome_aggs = [
        count_if(array_contains("outcomes", OUTCOMES[code])).alias(name)
        for name, code in OUTCOME_CODES.items()
    ]
    counts = (
        patients.select(explode("drugs").alias(DRUG), "outcomes")
        .groupBy(DRUG)
        .agg(
            count("*").alias("persons"),
            count_if(size("outcomes") > 0).alias("serious"),
            *outcome_aggs,
        )
    )
    person_count = col("persons")
    return counts.withColumns(
        {
            "serious_share": col("serious") / person_count,
            "death_share": col("died") / person_count,
        }
    )
