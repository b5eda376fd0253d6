"""Detect manufacturing lots with unusual event rates compared with all lots of the same drug."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    split,
)

from casebridge.functions.text import normal_name
from casebridge.operators.persons import DRUG, EVENT, PERSON_KEY, collect_concept_sets
from casebridge.operators.relational import explode_with_counts, join_lookup
from casebridge.plans.analysis import get_analysis_tables
from casebridge.signals.contingency import shrinkage_ratio, append_total_marker
from casebridge.workspace import materialize

LOT_COLUMN = "lot"


def extract_lots(exposures: DataFrame) -> DataFrame:
    """Return person, drug and ``lot`` for each listed lot, dropping placeholders (no digits)."""
    return (
        exposures.dropna(subset=[*PERSON_KEY, DRUG, "lot_number"])
        .select(*PERSON_KEY, DRUG, explode(split("lot_number", ",")).alias("entry"))
        .filter(col("entry").rlike("[0-9]"))
        .select(*PERSON_KEY, DRUG, normal_name(col("entry")).alias(LOT_COLUMN))
    )


def lot_signals(spark: SparkSession, source: str, min_persons: int = 2) -> DataFrame:
    """Compare each lot's event counts with those expected from the rate across all lots of the drug."""
    cdm = get_analysis_tables(spark, source)
    lots = extract_lots(cdm["drug_exposure"]).withColumn(
        LOT_COLUMN, explode(append_total_marker(array(LOT_COLUMN)))
    )
    lot_exposures = join_lookup(
        lots.distinct(), collect_concept_sets(cdm, "events"), PERSON_KEY
    ).select(
        DRUG,
        LOT_COLUMN,
        append_total_marker(coalesce("events", array())).alias("events"),
    )
    counts = materialize(
        explode_with_counts(lot_exposures, "events", EVENT)
        .groupBy(DRUG, LOT_COLUMN, EVENT)
        .agg(F.sum("copies").alias("count"))
        .filter(col("count") >= min_persons)
    )

    def counts_by(*keys: str, name: str) -> DataFrame:
        lot_filter, event_filter = (
            isnotnull(key) if key in keys else isnull(key)
            for key in (LOT_COLUMN, EVENT)
        )
        return counts.filter(lot_filter & event_filter).select(
            DRUG, *keys, col("count").alias(name)
        )

    pairs = join_lookup(
        counts_by(LOT_COLUMN, EVENT, name="observed"),
        counts_by(LOT_COLUMN, name="lot_persons"),
        [DRUG, LOT_COLUMN],
    )
    baseline_counts = join_lookup(
        counts_by(EVENT, name="event_persons"), counts_by(name="persons"), [DRUG]
    )
    expected = col("lot_persons") * (col("event_persons") / col("persons"))
    return join_lookup(pairs, baseline_counts, [DRUG, EVENT]).select(
        *pairs.columns,
        expected.alias("expected"),
        shrinkage_ratio(col("observed"), expected).alias("shrunk_ratio"),
    )
