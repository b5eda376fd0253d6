"""Subgroup screens by demographic stratum, indication or gender."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, least, struct, try_divide, when

from casebridge.concepts import GENDERS
from casebridge.functions.demographics import decade
from casebridge.operators.persons import (
    DRUG,
    EVENT,
    PERSON_KEY,
    collect_concept_sets,
    get_demographics,
)
from casebridge.operators.relational import join_lookup
from casebridge.plans.analysis import get_analysis_tables
from casebridge.signals import contingency
from casebridge.signals.contingency import MIN_PERSONS, Tally

_COMPARED_GENDERS = {"female": GENDERS["F"], "male": GENDERS["M"]}


def stratified_signals(spark: SparkSession, source: str) -> DataFrame:
    """Screen pairs with the Mantel-Haenszel odds ratio, stratified by gender and decade of birth.

    A stratum contributes to a pair's sums if it contains both the drug and the event, even when no
    single person has both.
    """
    cdm = get_analysis_tables(spark, source)
    stratum = struct(
        "gender_concept_id", decade(col("year_of_birth")).alias("birth_decade")
    )
    persons = contingency.build_cohort(cdm).join(
        get_demographics(cdm["person"]), PERSON_KEY, "left"
    )
    tally = Tally.of(persons.withColumn("stratum", stratum), ["stratum"])

    stratum_pair_counts = tally.per(DRUG, EVENT, name="observed")
    pair_totals = stratum_pair_counts.groupBy(DRUG, EVENT).agg(
        F.sum("observed").alias("overall")
    )
    strata = (
        pair_totals.filter(col("overall") >= MIN_PERSONS)
        .join(tally.per(DRUG, name="drug_persons"), DRUG)
        .join(tally.per(EVENT, name="event_persons"), ["stratum", EVENT])
        .join(stratum_pair_counts, ["stratum", DRUG, EVENT], "left")
        .fillna(0, "observed")
    )
    a, b, c, d = contingency.cells_as_doubles()
    stratum_size = col("persons")
    return (
        join_lookup(strata, tally.per(name="persons"), ["stratum"])
        .withColumns(contingency.contingency_cells())
        .groupBy(DRUG, EVENT)
        .agg(
            F.sum("observed").alias("observed"),
            F.sum(contingency.expected_pair_count()).alias("expected"),
            try_divide(F.sum(a * d / stratum_size), F.sum(b * c / stratum_size)).alias(
                "adjusted_ror"
            ),
        )
    )


def indication_restricted_signals(spark: SparkSession, source: str) -> DataFrame:
    """Compare drugs given for the same condition, to control for confounding by indication."""
    cdm = get_analysis_tables(spark, source)
    condition_col = "condition_concept_id"
    treatments = (
        cdm["treatment"]
        .groupBy(*PERSON_KEY, condition_col)
        .agg(collect_set(DRUG).alias("drugs"))
    )
    tally = Tally.of(
        treatments.join(collect_concept_sets(cdm, "events"), PERSON_KEY),
        [condition_col],
        MIN_PERSONS,
    )
    ror, ror_low, _ = contingency.odds_ratio(*contingency.cells_as_doubles())
    return (
        tally.pairs()
        .withColumns(contingency.contingency_cells())
        .select(
            condition_col,
            DRUG,
            EVENT,
            *"abcd",
            ror.alias("ror"),
            ror_low.alias("ror_low"),
        )
    )


def _counts_by_gender(suffix: str) -> list[Column]:
    gender = col("gender_concept_id")
    return [
        F.sum(when(gender == concept_id, col("count")).otherwise(0)).alias(
            f"{name}_{suffix}"
        )
        for name, concept_id in _COMPARED_GENDERS.items()
    ]


def gender_difference_signals(spark: SparkSession, source: str) -> DataFrame:
    """Compare the odds of each event between women and men exposed to the same drug."""
    cdm = get_analysis_tables(spark, source)
    is_compared_gender = col("gender_concept_id").isin(*_COMPARED_GENDERS.values())
    persons = contingency.build_cohort(cdm).join(
        get_demographics(cdm["person"]).filter(is_compared_gender), PERSON_KEY
    )
    tally = Tally.of(persons, ["gender_concept_id"])

    drug_totals = (
        tally.per(DRUG, name="count").groupBy(DRUG).agg(*_counts_by_gender("takers"))
    )
    pairs = (
        tally.per(DRUG, EVENT, name="count")
        .groupBy(DRUG, EVENT)
        .agg(*_counts_by_gender("with"))
    )
    female_cases = col("female_with")
    male_cases = col("male_with")
    cells = {
        "female_with": female_cases,
        "female_without": col("female_takers") - female_cases,
        "male_with": male_cases,
        "male_without": col("male_takers") - male_cases,
    }
    odds_ratio_cols = contingency.odds_ratio(*[count + 0.5 for count in cells.values()])
    output_cols = cells | dict(
        zip(["odds_ratio", "odds_low", "odds_high"], odds_ratio_cols)
    )
    return (
        join_lookup(
            pairs.filter(female_cases + male_cases >= MIN_PERSONS), drug_totals, [DRUG]
        )
        .filter(least("female_takers", "male_takers") > 0)
        .select(
            DRUG, EVENT, *[column.alias(name) for name, column in output_cols.items()]
        )
    )
