"""Suggest concepts for unmapped drug names by fuzzy matching against mapped names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from casebridge.functions.text import normal_name
from casebridge.operators.near_texts import find_similar_text_pairs
from casebridge.operators.relational import join_lookup, min_per_key
from casebridge.plans.standardize import standard_tables
from casebridge.sources.inputs import read_inputs
from casebridge.workspace import materialize


def suggest_concepts(standard_drug: DataFrame) -> DataFrame:
    """For each name with unmapped lines, find the best mapped name within edit distance 2, if any.

    Candidates are ranked by lowest distance, then by most lines mapped to the concept, then by
    ascending concept ID and name.
    """
    concept = col("standard_concept_id")
    line_count = col("count")
    concept_rank = struct((-line_count).alias("rarity"), concept.alias("concept"))
    name_stats = materialize(
        standard_drug.groupBy(normal_name(col("drugname")).alias("drug_name"), concept)
        .count()
        .dropna(subset="drug_name")
        .groupBy("drug_name")
        .agg(
            F.sum(when(concept.isNull(), line_count)).alias("unmapped_lines"),
            F.min(when(concept.isNotNull(), concept_rank)).alias("usual"),
        )
    )
    unmapped = name_stats.filter(isnotnull("unmapped_lines"))
    mapped = name_stats.filter(isnotnull("usual")).select(
        col("drug_name").alias("match"), "usual"
    )

    # A name that is mapped on other lines matches itself exactly, so it skips the fuzzy search.
    exact_matches = unmapped.filter(isnotnull("usual")).withColumns(
        {"match": col("drug_name"), "distance": lit(0)}
    )
    unmatched = unmapped.filter(isnull("usual")).drop("usual")
    similar_pairs = find_similar_text_pairs(
        unmatched.select("drug_name"), mapped.select("match")
    )
    candidates = join_lookup(
        similar_pairs.withColumnRenamed("query", "drug_name"), mapped, ["match"]
    )
    best_matches = min_per_key(
        candidates, ["drug_name"], ["distance", "usual", "match"]
    )
    return exact_matches.unionByName(
        unmatched.join(best_matches, "drug_name", "left")
    ).select(
        "drug_name",
        "unmapped_lines",
        col("match").alias("matched_name"),
        col("usual.concept").alias("suggested_concept_id"),
        "distance",
    )


def suggest_drug_concepts(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a concept for each unmapped drug name, for curator review."""
    return suggest_concepts(
        standard_tables(read_inputs(spark, source))["standard_drug"]
    )
