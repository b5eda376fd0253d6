"""Cluster cases that describe the same incident, based on shared reference numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from casebridge.functions.text import normal_name
from casebridge.operators.components import connected_components
from casebridge.operators.relational import join_lookup
from casebridge.sources.inputs import read_input


def cluster_cases(demo: DataFrame) -> DataFrame:
    """Return each case with its cluster ID (the cluster's minimum case ID) and cluster size.

    Cases are linked if they share a sender or authority number. Numbers with no digit from 1 to 9
    are ignored as placeholders. Each case gets an edge only to the minimum case ID with the same
    number, rather than to every such case.
    """
    references = (
        demo.select("caseid", explode(array("mfr_num", "auth_num")).alias("number"))
        .filter(col("number").rlike("[1-9]"))
        .withColumn("number", normal_name(col("number")))
    )
    shared_numbers = (
        references.groupBy("number")
        .agg(F.min("caseid").alias("first"), F.max("caseid").alias("last"))
        .filter(col("first") != col("last"))
    )
    edges = join_lookup(references, shared_numbers, ["number"], "inner").select(
        "caseid", "first"
    )
    components = connected_components(edges).toDF("caseid", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    cases = (
        demo.select("caseid")
        .distinct()
        .join(components, "caseid", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "caseid"))
    )
    return join_lookup(cases, cluster_sizes, ["cluster_id"]).fillna(1, "cluster_size")


def linked_case_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster cases that are linked by shared reference numbers, directly or transitively."""
    return cluster_cases(read_input(spark, source, "demo"))
