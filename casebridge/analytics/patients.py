"""Patient demographics reports and case listings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_distinct, isnotnull

from casebridge.functions.demographics import PLAUSIBLE_KILOGRAMS, decade, kilograms
from casebridge.operators.persons import (
    PERSON_KEY,
    collect_concept_sets,
    get_demographics,
)
from casebridge.operators.quantiles import describe_groups
from casebridge.operators.relational import join_lookup
from casebridge.operators.shaping import format_dates_as_strings
from casebridge.plans.analysis import get_analysis_tables


def patients_by_country_gender_decade(spark: SparkSession, source: str) -> DataFrame:
    """Count patients by country, gender and birth decade, with their share of the country total."""
    counts = (
        get_analysis_tables(spark, source)["person"]
        .dropna(subset=PERSON_KEY)
        .groupBy(
            col("location_source_value").alias("country"),
            "gender_concept_id",
            decade(col("year_of_birth")).alias("birth_decade"),
        )
        .agg(count_distinct(*PERSON_KEY).alias("patients"))
    )
    country_total = F.sum("patients").over(Window.partitionBy("country"))
    return counts.withColumn("country_share", col("patients") / country_total)


def body_weight_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarize plausible body weights, in kilograms, by gender and birth decade."""
    cdm = get_analysis_tables(spark, source)
    weight_kg = kilograms(col("value_as_number"), col("unit_concept_id"))
    weights = cdm["measurement"].select(*PERSON_KEY, weight_kg.alias("kg"))
    valid_weights = weights.filter(
        isnotnull(*PERSON_KEY) & col("kg").between(*PLAUSIBLE_KILOGRAMS)
    )
    enriched_weights = join_lookup(
        valid_weights, get_demographics(cdm["person"]), PERSON_KEY
    ).withColumn("birth_decade", decade(col("year_of_birth")))
    keys = ["gender_concept_id", "birth_decade"]
    return describe_groups(enriched_weights, keys, "kg", {"median_kg": 0.5}).select(
        *keys,
        col("count").alias("weights"),
        col("mean").alias("mean_kg"),
        col("stddev").alias("stddev_kg"),
        "median_kg",
    )


def case_listing(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per patient with demographics, drugs, indications, events and outcomes."""
    cdm = get_analysis_tables(spark, source, dated=["observation"])
    array_columns = ["drugs", "indications", "events", "outcomes"]
    event_dates = (
        cdm["observation"]
        .groupBy(*PERSON_KEY)
        .agg(F.min("observation_date").alias("event_date"))
    )
    listing = (
        get_demographics(cdm["person"])
        .join(event_dates, PERSON_KEY, "left")
        .join(collect_concept_sets(cdm, *array_columns), PERSON_KEY, "left")
    )
    return format_dates_as_strings(
        listing.withColumns({name: coalesce(name, array()) for name in array_columns})
    )
