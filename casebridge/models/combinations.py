"""Frequent itemset mining for drugs that patients take together."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, product

from casebridge.operators.itemsets import mine_frequent_itemsets
from casebridge.operators.persons import collect_concept_sets
from casebridge.operators.relational import join_lookup
from casebridge.plans.analysis import get_analysis_tables
from casebridge.workspace import materialize


def mine_drug_combinations(
    patients: DataFrame,
    min_persons: int = 3,
    support_denominator: int = 1000,
    max_drugs: int = 5,
) -> DataFrame:
    """Return the frequent itemsets of two to ``max_drugs`` drugs.

    An itemset needs at least ``min_persons`` patients and a support of ``1 / support_denominator``.
    ``lift`` is the ratio of its support to the support expected if its drugs were independent.
    """
    baskets = materialize(patients.select("drugs"))
    n_patients = max(baskets.count(), 1)
    itemsets = mine_frequent_itemsets(
        baskets,
        max(min_persons, math.ceil(n_patients / support_denominator)),
        max_drugs,
    )

    size = F.size("itemset")
    support = col("count") / n_patients
    items = itemsets.withColumn("drug", explode("itemset"))
    drug_support = items.filter(size == 1).select("drug", support.alias("alone"))
    return (
        join_lookup(items.filter(size > 1), drug_support, ["drug"])
        .groupBy("itemset", "count")
        .agg(product("alone").alias("by_chance"))
        .select(
            array_join(col("itemset").cast("array<string>"), ",").alias("drugs"),
            size.alias("drug_count"),
            col("count").alias("persons"),
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )


def frequent_drug_combinations(spark: SparkSession, source: str) -> DataFrame:
    """Mine the sets of two to five drugs that patients often take together."""
    return mine_drug_combinations(
        collect_concept_sets(get_analysis_tables(spark, source), "drugs")
    )
