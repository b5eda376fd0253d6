"""Database characterization: the descriptive statistics shown by CDM browsers, in long format.

Each row holds one analysis and up to four strata, in the order listed in the analysis name. Counts
populate only ``count_value``; distributions also populate the columns from ``min_value`` onward.
The hundreds of ``analysis_id`` identify the table, and the remainder identifies the analysis.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    transform,
    trunc,
    when,
    year,
)

from casebridge.analytics.periods import (
    DATED_TABLES,
    build_condition_eras,
    build_drug_eras,
    build_observation_periods,
    load_dated_facts,
)
from casebridge.functions.codes import decode
from casebridge.operators.persons import PERSON_KEY, get_demographics
from casebridge.operators.quantiles import describe_groups
from casebridge.operators.relational import join_lookup, prevent_broadcast, union_all
from casebridge.schemas import CDM_TABLES, TEXT
from casebridge.sources.tables import Tables, overwrite_stage
from casebridge.workspace import run_in_parallel, materialize

COUNT_MEASURES = ("records", "persons")
STRATUM_COLUMNS = ["stratum_1", "stratum_2", "stratum_3", "stratum_4"]
# Sentinel for a null month, because collect_set drops nulls. No real date has month 0.
UNDATED = 0
QUANTILES = {
    "p10_value": 0.1,
    "p25_value": 0.25,
    "median_value": 0.5,
    "p75_value": 0.75,
    "p90_value": 0.9,
}


class Domain(NamedTuple):
    """A domain table's base analysis id and its concept, date and type columns."""

    base_id: int
    concept: str
    date: str
    kind: str | None


class Analysis(NamedTuple):
    """An analysis definition. ``measure`` is "records", "persons" or a column to summarize."""

    number: int
    name: str
    measure: str
    strata: Sequence[str] = ()


DOMAINS = {
    "condition_occurrence": Domain(
        400, "condition_concept_id", "condition_start_date", "condition_type_concept_id"
    ),
    "death": Domain(
        500, "death_type_concept_id", "death_date", "death_type_concept_id"
    ),
    "drug_exposure": Domain(
        700, "drug_concept_id", "drug_exposure_start_date", "drug_type_concept_id"
    ),
    "observation": Domain(
        800, "observation_concept_id", "observation_date", "observation_type_concept_id"
    ),
    "drug_era": Domain(900, "drug_concept_id", "era_start", None),
    "condition_era": Domain(1000, "condition_concept_id", "era_start", None),
    "measurement": Domain(
        1800,
        "measurement_concept_id",
        "measurement_date",
        "measurement_type_concept_id",
    ),
}

PERSON_ANALYSES = [
    Analysis(1, "persons", "records"),
    Analysis(2, "persons by gender", "records", ["gender"]),
    Analysis(3, "persons by year of birth", "records", ["year_of_birth"]),
    Analysis(4, "persons by race", "records", ["race"]),
    Analysis(5, "persons by ethnicity", "records", ["ethnicity"]),
    Analysis(
        10, "persons by year of birth, gender", "records", ["year_of_birth", "gender"]
    ),
    Analysis(12, "persons by race, ethnicity", "records", ["race", "ethnicity"]),
    Analysis(1100, "persons by country", "records", ["country"]),
]
PERIOD_ANALYSES = [
    Analysis(101, "persons by age at first observation", "records", ["age"]),
    Analysis(
        102, "persons by gender, age at first observation", "records", ["gender", "age"]
    ),
    Analysis(103, "age at first observation", "age"),
    Analysis(104, "age at first observation by gender", "age", ["gender"]),
    Analysis(105, "days observed", "period_days"),
    Analysis(106, "days observed by gender", "period_days", ["gender"]),
    Analysis(107, "days observed by age decile", "period_days", ["age_decile"]),
    Analysis(108, "persons by 30-day periods observed", "records", ["months_observed"]),
    Analysis(111, "persons by first month observed", "records", ["month"]),
    Analysis(112, "persons by last month observed", "records", ["last_month"]),
]

# Persons observed per calendar unit, as (analysis, unit, whether full coverage is required).
COVERAGE_ANALYSES = [
    (
        Analysis(109, "persons observed throughout a year", "records", ["year"]),
        "year",
        True,
    ),
    (
        Analysis(110, "persons observed throughout a month", "records", ["month"]),
        "month",
        True,
    ),
    (Analysis(116, "persons observed in a year", "records", ["year"]), "year", False),
    (
        Analysis(117, "persons observed in a month", "records", ["month"]),
        "month",
        False,
    ),
]

# Run for every domain; each number is an offset from the domain's base id.
RECORD_ANALYSES = [
    Analysis(0, "persons by concept", "persons", ["concept"]),
    Analysis(1, "records by concept", "records", ["concept"]),
    Analysis(2, "persons by concept, month", "persons", ["concept", "month"]),
    Analysis(
        4,
        "persons by concept, year, gender, age decile",
        "persons",
        ["concept", "year", "gender", "age_decile"],
    ),
    Analysis(5, "records by concept, type", "records", ["concept", "kind"]),
    Analysis(9, "records by whether their person is known", "records", ["is_known"]),
    Analysis(
        10,
        "records by whether outside the observation period",
        "records",
        ["is_outside"],
    ),
    Analysis(20, "records by month", "records", ["month"]),
]
CONCEPTS_PER_PERSON = Analysis(3, "distinct concepts per person", "concepts")
AGE_AT_FIRST_RECORD = Analysis(
    6, "age at first record by concept, gender", "age", ["concept", "gender"]
)

TABLE_ANALYSES = {
    "drug_exposure": [
        Analysis(
            711,
            "records by whether they end before they start",
            "records",
            ["is_reversed"],
        ),
        Analysis(715, "days of supply by concept", "days_supply", ["drug_concept_id"]),
        Analysis(718, "records by route", "records", ["route_concept_id"]),
    ],
    "observation": [
        Analysis(823, "records by qualifier", "records", ["qualifier_concept_id"])
    ],
    "drug_era": [
        Analysis(907, "days per era by concept", "era_days", ["drug_concept_id"])
    ],
    "condition_era": [
        Analysis(1007, "days per era by concept", "era_days", ["condition_concept_id"])
    ],
    "measurement": [
        Analysis(1807, "records by unit", "records", ["unit_concept_id"]),
        Analysis(1815, "values by unit", "value_as_number", ["unit_concept_id"]),
    ],
}

ANALYSIS_NAMES = (
    {analysis.number: analysis.name for analysis in PERSON_ANALYSES + PERIOD_ANALYSES}
    | {analysis.number: analysis.name for analysis, _, _ in COVERAGE_ANALYSES}
    | {
        domain.base_id + analysis.number: f"{table}: {analysis.name}"
        for table, domain in DOMAINS.items()
        for analysis in [*RECORD_ANALYSES, CONCEPTS_PER_PERSON, AGE_AT_FIRST_RECORD]
    }
    | {
        analysis.number: f"{table}: {analysis.name}"
        for table, analyses in TABLE_ANALYSES.items()
        for analysis in analyses
    }
)


def _year_month(date_column: str) -> Column:
    return year(date_column) * 100 + F.month(date_column)


def _join_demographics(
    df: DataFrame, persons: DataFrame, date_column: str
) -> DataFrame:
    """Join person demographics and derive the year, month and age from ``date_column``."""
    age = year(date_column) - col("year_of_birth")
    return join_lookup(
        df, prevent_broadcast(persons.withColumn("is_known", lit(True))), PERSON_KEY
    ).withColumns(
        {
            "is_known": isnotnull("is_known"),
            "year": year(date_column),
            "month": _year_month(date_column),
            "age": age,
            "age_decile": floor(age / 10),
        }
    )


def _select_analysis_columns(cdm: Tables, name: str) -> DataFrame:
    """Select a table's analysis columns, dropping row ids, text and rows with a null person key."""
    if name == "person":
        # Reports include neither race nor ethnicity, but CDM browsers expect analyses of both.
        null_columns = dict.fromkeys(["race", "ethnicity"], lit(None).cast("int"))
        persons = get_demographics(cdm[name]).withColumns(null_columns)
        return persons.withColumnRenamed("gender_concept_id", "gender")
    table = CDM_TABLES[name]
    columns = [
        f.name for f in table.schema if f.dataType != TEXT and f.name != table.id_column
    ]
    return cdm[name].dropna(subset=PERSON_KEY).select(*columns)


def _expand_covered_periods(
    periods: DataFrame, unit: str, full_coverage: bool
) -> DataFrame:
    """Explode periods into the years or months that they overlap or fully cover.

    Identical ranges are aggregated into a count before the explode.
    """
    step = expr(f"INTERVAL 1 {unit}")
    start = col("period_start")
    end = col("period_end")
    first = trunc(start - 1, unit) + step if full_coverage else trunc(start, unit)
    last = trunc(end + 1, unit) - step if full_coverage else trunc(end, unit)
    ranges = (
        periods.filter(first <= last)
        .groupBy(first.alias("first"), last.alias("last"))
        .count()
    )
    unit_starts = ranges.select(
        explode(sequence("first", "last", step)).alias("day"), "count"
    )
    return unit_starts.select(year("day"), _year_month("day"), "count").toDF(
        "year", "month", "copies"
    )


def _deduplicate_person_strata(
    first_records: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Expand each person-concept row's ``months`` into one row per person and ``strata`` combination.

    A plain row count then gives distinct persons, so a task keeps one counter per group and no
    per-person state.
    """
    months = transform("months", lambda month: when(month != UNDATED, month))
    if "month" in strata:
        return first_records.withColumn("month", explode(months))
    if "year" in strata:
        years = array_distinct(transform(months, lambda month: floor(month / 100)))
        decile = floor((col("year") - col("year_of_birth")) / 10)
        return first_records.withColumn("year", explode(years)).withColumn(
            "age_decile", decile
        )
    return first_records


def _build_analysis_inputs(
    spark: SparkSession, cdm: Tables
) -> list[tuple[DataFrame, Sequence[Analysis]]]:
    """Build the input DataFrames, each paired with the analyses to run on it."""
    tables = run_in_parallel(
        spark,
        lambda name: materialize(_select_analysis_columns(cdm, name)),
        ["person", *DATED_TABLES],
    )
    persons = tables["person"]
    eras = {
        "drug_era": build_drug_eras(tables["drug_exposure"]),
        "condition_era": build_condition_eras(tables["condition_occurrence"]),
    }
    era_days = datediff("era_end", "era_start") + 1
    tables |= run_in_parallel(
        spark,
        lambda name: materialize(eras[name].withColumn("era_days", era_days)),
        eras,
    )
    tables["drug_exposure"] = tables["drug_exposure"].withColumn(
        "is_reversed", col("drug_exposure_end_date") < col("drug_exposure_start_date")
    )
    periods = materialize(build_observation_periods(tables)).withColumns(
        {
            "months_observed": floor(col("period_days") / 30),
            "last_month": _year_month("period_end"),
        }
    )
    records = union_all(
        tables[name].select(
            lit(domain.base_id).alias("base_id"),
            *PERSON_KEY,
            col(domain.concept).alias("concept"),
            col(domain.date).alias("date"),
            (col(domain.kind) if domain.kind else lit(None)).alias("kind"),
        )
        for name, domain in DOMAINS.items()
    )
    person_concepts = records.groupBy("base_id", *PERSON_KEY, "concept").agg(
        F.min("date").alias("date"),
        collect_set(coalesce(_year_month("date"), lit(UNDATED))).alias("months"),
    )
    first_records = materialize(
        _join_demographics(person_concepts, persons, "date").select(
            "base_id",
            *PERSON_KEY,
            "concept",
            "months",
            "gender",
            "year_of_birth",
            "age",
        )
    )
    concept_counts = first_records.groupBy("base_id", *PERSON_KEY).agg(
        count("concept").alias("concepts")
    )
    is_inside = col("date").between(col("period_start"), col("period_end"))
    is_outside = when(isnotnull("date"), ~coalesce(is_inside, lit(False)))
    person_periods = persons.join(
        periods.select(*PERSON_KEY, "period_start", "period_end"), PERSON_KEY, "left"
    )
    daily_counts = records.groupBy("base_id", *PERSON_KEY, "date").agg(
        count("*").alias("copies")
    )
    count_analyses = [a for a in RECORD_ANALYSES if a.measure == "records"]
    person_join_analyses = [
        a for a in count_analyses if {"is_known", "is_outside"} & set(a.strata)
    ]
    return [
        (persons, PERSON_ANALYSES),
        (_join_demographics(periods, persons, "period_start"), PERIOD_ANALYSES),
        *[
            (_expand_covered_periods(periods, *args), [analysis])
            for analysis, *args in COVERAGE_ANALYSES
        ],
        (
            _join_demographics(daily_counts, person_periods, "date").withColumn(
                "is_outside", is_outside
            ),
            person_join_analyses,
        ),
        (
            records.withColumn("month", _year_month("date")),
            [a for a in count_analyses if a not in person_join_analyses],
        ),
        *[
            (_deduplicate_person_strata(first_records, a.strata), [a])
            for a in RECORD_ANALYSES
            if a.measure == "persons"
        ],
        (first_records, [AGE_AT_FIRST_RECORD]),
        (concept_counts, [CONCEPTS_PER_PERSON]),
        *[(tables[name], analyses) for name, analyses in TABLE_ANALYSES.items()],
    ]


def _explode_analyses(df: DataFrame, analyses: Sequence[Analysis]) -> DataFrame:
    """Explode each row into one row per analysis, with its strata and measured value."""
    base_id = col("base_id") if "base_id" in df.columns else lit(0)
    weight = col("copies") if "copies" in df.columns else lit(1).cast("long")

    def build_struct(analysis: Analysis) -> Column:
        strata = dict.fromkeys(STRATUM_COLUMNS, "NULL") | dict(
            zip(STRATUM_COLUMNS, analysis.strata)
        )
        measure_sql = (
            "NULL"
            if analysis.measure in COUNT_MEASURES
            else f"double({analysis.measure})"
        )
        return struct(
            (base_id + analysis.number).alias("analysis_id"),
            *[
                expr(f"string({column})").alias(stratum)
                for stratum, column in strata.items()
            ],
            expr(measure_sql).alias("measured"),
            weight.alias("copies"),
        )

    return df.select(inline(array(*map(build_struct, analyses))))


def characterize(spark: SparkSession, cdm: Tables) -> DataFrame:
    """Run all analyses on the dated analysis tables.

    All counts share one aggregation, and all distributions share another.
    """
    count_dfs, distribution_dfs = [], []
    for df, analyses in _build_analysis_inputs(spark, cdm):
        if count_analyses := [a for a in analyses if a.measure in COUNT_MEASURES]:
            count_dfs.append(_explode_analyses(df, count_analyses))
        if distribution_analyses := [a for a in analyses if a not in count_analyses]:
            distribution_dfs.append(_explode_analyses(df, distribution_analyses))

    keys = ["analysis_id", *STRATUM_COLUMNS]
    totals = (
        union_all(count_dfs).groupBy(*keys).agg(F.sum("copies").alias("count_value"))
    )
    distributions = describe_groups(
        union_all(distribution_dfs), keys, "measured", QUANTILES
    ).toDF(
        *keys,
        "count_value",
        "min_value",
        "max_value",
        "avg_value",
        "stdev_value",
        *QUANTILES,
    )
    results = union_all([totals, distributions])
    analysis_name = decode(col("analysis_id"), ANALYSIS_NAMES).alias("analysis_name")
    return results.select("analysis_id", analysis_name, *results.columns[1:])


def cdm_characterization(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the standard counts and distributions for persons, periods and every fact table."""
    results = characterize(spark, load_dated_facts(spark, source))
    return overwrite_stage(results, output, "characterization")
