"""2x2 contingency tables and the measures derived from them, shared by all screens.

Cell ``a`` counts persons with both the drug and the event, ``b`` the drug only, ``c`` the event
only and ``d`` neither. Cells are multiplied as doubles to avoid integer overflow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exp,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    size,
    sqrt,
    try_divide,
    when,
)

from casebridge.operators.persons import DRUG, EVENT, collect_concept_sets
from casebridge.operators.relational import explode_with_counts, join_lookup
from casebridge.sources.tables import Tables
from casebridge.workspace import materialize

Z_95 = 1.96
MIN_PERSONS = 3


def build_cohort(cdm: Tables) -> DataFrame:
    """Return the screening cohort: persons with non-empty ``drugs`` and ``events`` arrays."""
    persons = collect_concept_sets(cdm, "drugs", "events")
    return persons.filter((size("drugs") > 0) & (size("events") > 0))


def append_total_marker(items: str | Column) -> Column:
    """Append a null to the array ``items`` so that exploding it also yields a row for the total."""
    return concat(items, array(lit(None)))


class Tally:
    """Person counts per drug-event pair, with all marginal totals, grouped by the ``by`` columns.

    In ``counts``, a null drug or event marks the total over that dimension. All counts therefore
    come from a single pass with map-side aggregation, and the vocabularies bound the result size.
    """

    def __init__(self, counts: DataFrame, by: Sequence[str] = ()):
        self.counts = counts
        self.by = list(by)

    @classmethod
    def of(
        cls, persons: DataFrame, by: Sequence[str] = (), min_count: int = 1
    ) -> "Tally":
        """Build a tally from rows with ``drugs`` and ``events`` array columns.

        Counts below ``min_count`` are dropped. This never drops the marginals of a retained pair,
        because they are at least as large as its count.
        """
        per_drug = persons.select(
            *by,
            explode(append_total_marker("drugs")).alias(DRUG),
            append_total_marker("events").alias("events")
        )
        grouped_pairs = explode_with_counts(per_drug, "events", EVENT).groupBy(
            *by, DRUG, EVENT
        )
        counts = grouped_pairs.agg(F.sum("copies").alias("count"))
        return cls(materialize(counts.filter(col("count") >= min_count)), by)

    def per(self, *keys: str, name: str) -> DataFrame:
        """Return the counts by ``keys`` (drug, event, both or neither) in the column ``name``."""
        drug_filter, event_filter = (
            isnotnull(key) if key in keys else isnull(key) for key in (DRUG, EVENT)
        )
        return self.counts.filter(drug_filter & event_filter).select(
            *self.by, *keys, col("count").alias(name)
        )

    def pairs(self) -> DataFrame:
        """Return each pair's ``observed`` count with ``drug_persons``, ``event_persons`` and ``persons``."""
        pairs = self.per(DRUG, EVENT, name="observed")
        pairs = pairs.join(
            self.per(DRUG, name="drug_persons"), [*self.by, DRUG], "left"
        )
        pairs = pairs.join(
            self.per(EVENT, name="event_persons"), [*self.by, EVENT], "left"
        )
        totals = self.per(name="persons")
        if self.by:
            return join_lookup(pairs, totals, self.by)
        return pairs.withColumn("persons", totals.scalar())


def contingency_cells() -> dict[str, Column]:
    """Derive cells ``a`` to ``d`` from a pair's observed count and marginal totals."""
    a = col("observed")
    drug_total = col("drug_persons")
    event_total = col("event_persons")
    return {
        "a": a,
        "b": drug_total - a,
        "c": event_total - a,
        "d": col("persons") - drug_total - event_total + a,
    }


def cells_as_doubles() -> list[Column]:
    """Return columns ``a`` to ``d`` cast to double so that their products don't overflow."""
    return [col(cell).cast("double") for cell in "abcd"]


def expected_pair_count() -> Column:
    """Return a pair's expected person count if drug and event were independent."""
    return col("drug_persons").cast("double") * col("event_persons") / col("persons")


def shrinkage_ratio(observed: Column, expected: Column) -> Column:
    """Return the observed-to-expected ratio, shrunk toward 1 when both counts are small."""
    return (observed + 0.5) / (expected + 0.5)


def ic_lower_bound(observed: Column, expected: Column) -> Column:
    """Return the lower 95% bound of the information component (log2 of the shrinkage ratio)."""
    smoothed_count = observed + 0.5
    return (
        log2(shrinkage_ratio(observed, expected))
        - 3.3 * smoothed_count**-0.5
        - 2 * smoothed_count**-1.5
    )


def odds_ratio(
    a: Column, b: Column, c: Column, d: Column
) -> tuple[Column, Column, Column]:
    """Return the odds ratio and its 95% confidence bounds; all are null if any cell is 0."""
    ratio = when(least(a, b, c, d) > 0, try_divide(a * d, b * c))
    error_factor = exp(Z_95 * sqrt(a**-1 + b**-1 + c**-1 + d**-1))
    return ratio, ratio / error_factor, ratio * error_factor
