"""Cluster co-reported adverse events into syndromes and find the associated drugs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    size,
    sort_array,
)

from casebridge.operators.components import connected_components
from casebridge.operators.itemsets import mine_frequent_itemsets
from casebridge.operators.persons import DRUG, PERSON_KEY, collect_concept_sets
from casebridge.operators.relational import first_per_key, join_lookup
from casebridge.plans.analysis import get_analysis_tables
from casebridge.signals.contingency import ic_lower_bound, append_total_marker
from casebridge.workspace import materialize


def discover_syndromes(
    patients: DataFrame, min_persons: int = 3, ic_threshold: float = 0.5
) -> DataFrame:
    """Return each clustered ``event`` with its ``syndrome_id``, the smallest event id in the cluster.

    Two events are associated if the lower bound of their information component, in bits, exceeds
    ``ic_threshold``. Only each event's strongest edge is kept, so that a few nonspecific events don't
    merge everything into one cluster. The number of clusters does not need to be specified.
    """
    baskets = patients.select("events").filter(size("events") > 0)
    n_patients = max(baskets.count(), 1)
    itemsets = mine_frequent_itemsets(baskets, min_persons, max_size=2)
    first = get("itemset", 0)
    second = get("itemset", 1)
    event_counts = itemsets.filter(second.isNull()).select(first, "count")

    pairs = itemsets.filter(second.isNotNull()).select(
        first.alias("first"), second.alias("second"), col("count").alias("together")
    )
    for side in ("first", "second"):
        pairs = join_lookup(pairs, event_counts.toDF(side, f"{side}_persons"), [side])
    expected = col("first_persons") / n_patients * col("second_persons")
    edges = (
        pairs.withColumn("strength", ic_lower_bound(col("together"), expected))
        .filter(col("strength") > ic_threshold)
        .withColumn("event", explode(array("first", "second")))
    )
    strongest_edges = first_per_key(
        edges, ["event"], [desc("strength"), asc("first"), asc("second")]
    )
    return (
        connected_components(strongest_edges.select("first", "second"))
        .select(explode(array("node", "component")), "component")
        .toDF("event", "syndrome_id")
        .distinct()
    )


def drugs_by_syndrome(patients: DataFrame, syndrome_events: DataFrame) -> DataFrame:
    """Count patients per syndrome and drug, including only those with two or more of its events.

    ``share`` is the fraction of the syndrome's patients who took the drug.
    """
    events = patients.select(*PERSON_KEY, explode("events").alias("event"))
    affected_patients = (
        join_lookup(events, syndrome_events, ["event"], "inner")
        .groupBy(*PERSON_KEY, "syndrome_id")
        .count()
        .filter(col("count") >= 2)
    )
    counts = materialize(
        affected_patients.join(patients, PERSON_KEY)
        .select("syndrome_id", explode(append_total_marker("drugs")).alias(DRUG))
        .groupBy("syndrome_id", DRUG)
        .agg(count("*").alias("persons"))
    )
    syndrome_totals = counts.filter(isnull(DRUG)).select(
        "syndrome_id", col("persons").alias("syndrome_persons")
    )
    sorted_events = sort_array(collect_list("event")).cast("array<string>")
    syndromes = syndrome_events.groupBy("syndrome_id").agg(
        array_join(sorted_events, ",").alias("events"), count("*").alias("event_count")
    )
    syndrome_summary = syndromes.join(syndrome_totals, "syndrome_id")
    return join_lookup(
        counts.filter(isnotnull(DRUG)), syndrome_summary, ["syndrome_id"]
    ).select(
        *syndrome_summary.columns,
        DRUG,
        "persons",
        (col("persons") / col("syndrome_persons")).alias("share"),
    )


def reaction_syndromes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster co-reported events into syndromes and compute each drug's share of their patients."""
    patients = materialize(
        collect_concept_sets(get_analysis_tables(spark, source), "drugs", "events")
    )
    return drugs_by_syndrome(patients, discover_syndromes(patients))
