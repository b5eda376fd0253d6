"""Standard disproportionality analysis of all drug-event pairs, overall and cumulatively by quarter."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    log2,
    lpad,
    try_divide,
    when,
    year,
)

from casebridge.functions.dates import partial_date
from casebridge.operators.cleaning import derive_person_key
from casebridge.operators.persons import DRUG, EVENT, PERSON_KEY
from casebridge.operators.standardize import dedup_retained_reports
from casebridge.plans.analysis import get_analysis_tables, derive_fact_tables
from casebridge.plans.standardize import standard_tables
from casebridge.signals import contingency
from casebridge.signals.contingency import MIN_PERSONS, Tally
from casebridge.sources.inputs import read_inputs
from casebridge.workspace import materialize


def screen_pairs(persons: DataFrame, min_persons: int = MIN_PERSONS) -> DataFrame:
    """Compute disproportionality measures for each pair with at least ``min_persons`` persons.

    The measures are the proportional reporting ratio (PRR), the reporting odds ratio (ROR) with its
    confidence interval, Yates's chi-square and the information component (IC). A pair is flagged as
    a signal when the lower bound of its ROR exceeds 1.
    """
    a, b, c, d = contingency.cells_as_doubles()
    total = a + b + c + d
    ror, ror_low, ror_high = contingency.odds_ratio(a, b, c, d)
    corrected_diff = greatest(F.abs(a * d - b * c) - total / 2, lit(0.0))
    chi_square = try_divide(
        total * corrected_diff * corrected_diff, (a + b) * (c + d) * (a + c) * (b + d)
    )
    contingency_df = (
        Tally.of(persons, min_count=min_persons)
        .pairs()
        .withColumns(contingency.contingency_cells())
    )
    return contingency_df.select(
        DRUG,
        EVENT,
        *"abcd",
        when(c > 0, (a / (a + b)) / (c / (c + d))).alias("prr"),
        ror.alias("ror"),
        ror_low.alias("ror_low"),
        ror_high.alias("ror_high"),
        chi_square.alias("chi_square"),
        log2(contingency.shrinkage_ratio(a, contingency.expected_pair_count())).alias(
            "ic"
        ),
        coalesce(ror_low > 1, lit(False)).alias("is_signal"),
    )


def disproportionality_signals(spark: SparkSession, source: str) -> DataFrame:
    """Screen all drug-event pairs with the standard disproportionality measures."""
    return screen_pairs(contingency.build_cohort(get_analysis_tables(spark, source)))


def screen_by_quarter(
    persons: DataFrame, reports: DataFrame, min_persons: int = MIN_PERSONS
) -> DataFrame:
    """Compute each pair's cumulative IC lower bound for every quarter in which its count increased.

    Whenever a pair's count increases, so do its drug, event and overall totals. All four running
    counts can therefore be equi-joined on the quarter, which avoids a range join.
    """
    first_receipt = F.min(partial_date(col("fda_dt")))
    quarter = concat(
        lpad(year(first_receipt).cast("string"), 4, "0"),
        lit("Q"),
        F.quarter(first_receipt),
    )
    receipt_quarters = (
        derive_person_key(reports)
        .groupBy(*PERSON_KEY)
        .agg(quarter.alias("receipt_quarter"))
    )
    quarterly_tally = Tally.of(
        persons.join(receipt_quarters.dropna(), PERSON_KEY), ["receipt_quarter"]
    )

    cumulative_window = Window.partitionBy(DRUG, EVENT).orderBy("receipt_quarter")
    running_counts = quarterly_tally.counts.withColumn(
        "count", F.sum("count").over(cumulative_window)
    )
    history = Tally(
        materialize(running_counts.filter(col("count") >= min_persons)),
        quarterly_tally.by,
    ).pairs()

    expected = contingency.expected_pair_count()
    is_signal = col("ic_low") > 0
    return history.select(
        DRUG,
        EVENT,
        "receipt_quarter",
        "observed",
        expected.alias("expected"),
        contingency.ic_lower_bound(col("observed"), expected).alias("ic_low"),
    ).withColumn(
        "first_signal", is_signal & (count_if(is_signal).over(cumulative_window) == 1)
    )


def signal_history(spark: SparkSession, source: str) -> DataFrame:
    """Track each drug-event pair by receipt quarter and flag when it first became a signal."""
    inputs = read_inputs(spark, source)
    persons = contingency.build_cohort(derive_fact_tables(standard_tables(inputs)))
    return screen_by_quarter(
        persons, dedup_retained_reports(inputs["demo"], inputs["unique_all_case"])
    )
