"""Drug-drug interaction signals: events reported with two drugs more often than either explains.

The measure is the omega of Noren et al., "A statistical methodology for drug-drug interaction
surveillance" (2008).
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    isnull,
    log2,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from casebridge.operators.itemsets import items_after
from casebridge.operators.persons import DRUG, EVENT, PERSON_KEY
from casebridge.operators.relational import (
    broadcast_if_small,
    join_lookup,
    repartition_by_keys,
)
from casebridge.plans.analysis import get_analysis_tables
from casebridge.signals import contingency
from casebridge.signals.contingency import Tally
from casebridge.workspace import materialize

_DRUG_PAIR_KEY = ["drug_a", "drug_b"]

# Approximate per-task limits: rows generated, and persons received for a single drug-event key.
TASK_ROWS = 2_000_000
CELL_PERSONS = 50_000


def _count_frequent_drug_pairs(
    persons: DataFrame, tally: Tally, min_persons: int
) -> DataFrame:
    """Count persons per drug pair and event; a null event holds the drug pair's total.

    A drug pair can reach ``min_persons`` for an event only if both drugs do individually, so
    infrequent drug-event keys are pruned before pairing. Rows are repartitioned by first drug and
    event before pairs are generated, so each task has complete counts and can drop rare pairs
    immediately. Only skewed drug-event keys are salted and aggregated in two stages. The partition
    count scales with the number of pairs.
    """
    num_drugs = size("drugs").cast("long")
    num_events = size("events") + 1
    row_estimates = persons.agg(
        F.sum(num_drugs * num_events),
        F.sum(num_drugs * (num_drugs - 1) / 2 * num_events),
    ).first()
    cell_partitions, pair_partitions = (
        int(num_rows or 0) // TASK_ROWS + 1 for num_rows in row_estimates
    )

    cell_key = struct(DRUG, EVENT).alias("cell")
    frequent_keys = broadcast_if_small(tally.counts.select(cell_key))
    per_drug = persons.filter(num_drugs > 1).select(
        *PERSON_KEY,
        explode("drugs").alias(DRUG),
        contingency.append_total_marker("events").alias("events"),
    )
    drug_events = repartition_by_keys(per_drug, *PERSON_KEY, DRUG).withColumn(
        EVENT, explode("events")
    )
    pruned = join_lookup(
        drug_events.select(*PERSON_KEY, cell_key), frequent_keys, ["cell"], "left_semi"
    )
    pair_candidates = (
        repartition_by_keys(
            pruned.select(*PERSON_KEY, "cell.*"),
            *PERSON_KEY,
            EVENT,
            min_partitions=cell_partitions,
        )
        .groupBy(*PERSON_KEY, EVENT)
        .agg(sort_array(collect_list(DRUG)).alias("drugs"))
        .select(*PERSON_KEY, EVENT, "drugs", posexplode("drugs").alias("index", DRUG))
        .filter(col("index") < size("drugs") - 1)
        .select(*PERSON_KEY, cell_key, items_after("drugs", "index").alias("others"))
    )

    num_salt_buckets = ceil(col("count") / CELL_PERSONS).alias("parts")
    skewed_keys = broadcast_if_small(
        tally.counts.select(cell_key, num_salt_buckets).filter("parts > 1")
    )
    salted = join_lookup(pair_candidates, skewed_keys, ["cell"]).select(
        col("cell")[DRUG].alias("drug_a"),
        col("cell")[EVENT].alias(EVENT),
        pmod(xxhash64(*PERSON_KEY), "parts").alias("part"),
        "others",
    )
    is_frequent = col("count") >= min_persons
    return (
        repartition_by_keys(
            salted, "drug_a", EVENT, "part", min_partitions=pair_partitions
        )
        .withColumn("drug_b", explode("others"))
        .groupBy(*_DRUG_PAIR_KEY, EVENT, "part")
        .count()
        .filter(is_frequent | isnotnull("part"))
        .groupBy(*_DRUG_PAIR_KEY, EVENT)
        .agg(F.sum("count").alias("count"))
        .filter(is_frequent)
    )


def _expected_event_rate() -> Column:
    """Return the expected event rate among persons exposed to both drugs, assuming additive odds."""
    observed = col("observed")
    exposed = col("exposed")
    only_a = col("event_and_a") - observed, col("takers_a") - exposed
    only_b = col("event_and_b") - observed, col("takers_b") - exposed
    neither = (
        col("event_persons") - only_a[0] - only_b[0] - observed,
        col("persons") - only_a[1] - only_b[1] - exposed,
    )
    # If everyone in a group has the event, its odds are null, which propagates to the sum below.
    baseline_odds, odds_a, odds_b = (
        when(group_size == 0, 0.0).otherwise(try_divide(cases, group_size - cases))
        for cases, group_size in (neither, only_a, only_b)
    )
    combined_odds = (
        greatest(baseline_odds, odds_a)
        + greatest(baseline_odds, odds_b)
        - baseline_odds
    )
    return when(isnull(baseline_odds + odds_a + odds_b), 1.0).otherwise(
        1 - 1 / (combined_odds + 1)
    )


def screen_interactions(persons: DataFrame, min_persons: int = 5) -> DataFrame:
    """Compare observed and expected counts for drug-drug-event triples with at least ``min_persons``."""
    persons = materialize(persons)
    tally = Tally.of(persons, min_count=min_persons)
    counts = materialize(_count_frequent_drug_pairs(persons, tally, min_persons))

    triples = counts.filter(isnotnull(EVENT)).withColumnRenamed("count", "observed")
    pair_totals = counts.filter(isnull(EVENT)).select(
        *_DRUG_PAIR_KEY, col("count").alias("exposed")
    )
    triples = triples.join(pair_totals, _DRUG_PAIR_KEY, "left")
    for suffix in "ab":
        drug_col = f"drug_{suffix}"
        drug_totals = tally.per(DRUG, name=f"takers_{suffix}").withColumnRenamed(
            DRUG, drug_col
        )
        drug_event_counts = tally.per(
            DRUG, EVENT, name=f"event_and_{suffix}"
        ).withColumnRenamed(DRUG, drug_col)
        triples = triples.join(
            drug_event_counts.join(drug_totals, drug_col), [drug_col, EVENT], "left"
        )

    ratio = contingency.shrinkage_ratio(col("observed"), col("expected"))
    omega_low = log2(ratio) - contingency.Z_95 / (math.log(2) * sqrt("observed"))
    return (
        triples.join(tally.per(EVENT, name="event_persons"), EVENT, "left")
        .withColumn("persons", tally.per(name="persons").scalar())
        .withColumn("expected", _expected_event_rate() * col("exposed"))
        .select(*_DRUG_PAIR_KEY, EVENT, "observed", "exposed", "expected")
        .withColumns({"shrunk_ratio": ratio, "omega_low": omega_low})
    )


def drug_interaction_signals(spark: SparkSession, source: str) -> DataFrame:
    """Find events reported more often with two drugs together than either drug explains."""
    return screen_interactions(
        contingency.build_cohort(get_analysis_tables(spark, source))
    )
