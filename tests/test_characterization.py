"""Validate each characterization analysis against a reference SQL query."""

import pytest

from casebridge.analytics import characterization
from casebridge.specs import expand_sql
from tests.support import assert_matches_sql

PERSONS_SQL = (
    "(SELECT *, gender_concept_id AS gender, NULL AS unstated FROM person_demographics)"
)
PERIODS_SQL = f"""(
    SELECT *, year(period_start) - year_of_birth AS age
    FROM spans JOIN {PERSONS_SQL} USING (person_id))"""
AGE_DECILE_SQL = "floor(age / 10)::INT"

# Maps each domain's base analysis ID to its relation and its concept, date and type expressions.
DOMAINS = {
    400: "condition_facts condition_concept_id condition_start_date condition_type_concept_id",
    500: "death_facts death_type_concept_id death_date death_type_concept_id",
    700: "exposure_facts drug_concept_id drug_exposure_start_date drug_type_concept_id",
    800: "observation_facts observation_concept_id observation_date observation_type_concept_id",
    900: "drug_eras drug_concept_id era_start::DATE NULL",
    1000: "condition_eras condition_concept_id era_start::DATE NULL",
    1800: "measurement_facts measurement_concept_id measurement_date measurement_type_concept_id",
}


def month_sql(date_expr: str) -> str:
    return f"year({date_expr}) * 100 + month({date_expr})"


def count_sql(
    relation: str, *strata: str, measures: str = "count(*) AS count_value"
) -> str:
    stratum_columns = [
        f"({stratum})::VARCHAR AS stratum_{n}, " for n, stratum in enumerate(strata, 1)
    ]
    return f"SELECT {''.join(stratum_columns)}{measures} FROM {relation} WHERE person_id IS NOT NULL GROUP BY ALL"


def distribution_sql(relation: str, value_expr: str, *strata: str) -> str:
    measures = """count(*) AS count_value, min(x) AS min_value, max(x) AS max_value,
        avg(x) AS avg_value, stddev(x) AS stdev_value, quantile_cont(x, 0.9) AS p90_value"""
    values_sql = (
        f"(SELECT *, ({value_expr})::DOUBLE AS x FROM {relation} WHERE x IS NOT NULL)"
    )
    return count_sql(values_sql, *strata, measures=measures)


def observed_persons_sql(unit: str, join_condition: str) -> str:
    calendar_sql = f"""(
        SELECT range::DATE AS opens, (range + INTERVAL 1 {unit})::DATE - 1 AS closes
        FROM range(DATE '1900-01-01', DATE '2100-01-01', INTERVAL 1 {unit}))"""
    stratum = "year(opens)" if unit == "year" else month_sql("opens")
    return count_sql(f"{PERIODS_SQL} JOIN {calendar_sql} ON {join_condition}", stratum)


def person_analyses() -> dict[int, str]:
    covers_interval = "period_start <= opens AND period_end >= closes"
    overlaps_interval = "period_start <= closes AND period_end >= opens"
    return {
        1: count_sql(PERSONS_SQL),
        2: count_sql(PERSONS_SQL, "gender"),
        3: count_sql(PERSONS_SQL, "year_of_birth"),
        4: count_sql(PERSONS_SQL, "unstated"),
        5: count_sql(PERSONS_SQL, "unstated"),
        10: count_sql(PERSONS_SQL, "year_of_birth", "gender"),
        12: count_sql(PERSONS_SQL, "unstated", "unstated"),
        101: count_sql(PERIODS_SQL, "age"),
        102: count_sql(PERIODS_SQL, "gender", "age"),
        103: distribution_sql(PERIODS_SQL, "age"),
        104: distribution_sql(PERIODS_SQL, "age", "gender"),
        105: distribution_sql(PERIODS_SQL, "period_days"),
        106: distribution_sql(PERIODS_SQL, "period_days", "gender"),
        107: distribution_sql(PERIODS_SQL, "period_days", AGE_DECILE_SQL),
        108: count_sql(PERIODS_SQL, "period_days // 30"),
        109: observed_persons_sql("year", covers_interval),
        110: observed_persons_sql("month", covers_interval),
        111: count_sql(PERIODS_SQL, month_sql("period_start")),
        112: count_sql(PERIODS_SQL, month_sql("period_end")),
        116: observed_persons_sql("year", overlaps_interval),
        117: observed_persons_sql("month", overlaps_interval),
        1100: count_sql(PERSONS_SQL, "country"),
    }


def record_analyses(
    relation: str, concept_expr: str, date_expr: str, type_expr: str
) -> dict[int, str]:
    records_sql = f"""(
        SELECT r.person_id, {concept_expr} AS concept, {date_expr} AS dated, {type_expr} AS kind, gender,
               year(dated) - year_of_birth AS age, p.person_id IS NOT NULL AS is_known,
               if(dated IS NULL, NULL, (dated BETWEEN period_start AND period_end) IS NOT true) AS outside
        FROM {relation} r
        LEFT JOIN {PERSONS_SQL} p ON p.person_id = r.person_id
        LEFT JOIN spans o ON o.person_id = r.person_id)"""
    first_occurrences_sql = f"(SELECT person_id, concept, gender, min(age) AS age FROM {records_sql} GROUP BY ALL)"
    person_count = "count(DISTINCT person_id) AS count_value"
    return {
        0: count_sql(records_sql, "concept", measures=person_count),
        1: count_sql(records_sql, "concept"),
        2: count_sql(records_sql, "concept", month_sql("dated"), measures=person_count),
        3: distribution_sql(
            f"(SELECT person_id, count(concept) AS n FROM {first_occurrences_sql} GROUP BY ALL)",
            "n",
        ),
        4: count_sql(
            records_sql,
            "concept",
            "year(dated)",
            "gender",
            AGE_DECILE_SQL,
            measures=person_count,
        ),
        5: count_sql(records_sql, "concept", "kind"),
        6: distribution_sql(first_occurrences_sql, "age", "concept", "gender"),
        9: count_sql(records_sql, "is_known"),
        10: count_sql(records_sql, "outside"),
        20: count_sql(records_sql, month_sql("dated")),
    }


def table_analyses() -> dict[int, str]:
    era_days = "era_end::DATE - era_start::DATE + 1"
    return {
        711: count_sql(
            "exposure_facts", "drug_exposure_end_date < drug_exposure_start_date"
        ),
        715: distribution_sql("exposure_facts", "days_supply", "drug_concept_id"),
        718: count_sql("exposure_facts", "route_concept_id"),
        823: count_sql("observation_facts", "qualifier_concept_id"),
        907: distribution_sql("drug_eras", era_days, "drug_concept_id"),
        1007: distribution_sql("condition_eras", era_days, "condition_concept_id"),
        1807: count_sql("measurement_facts", "unit_concept_id"),
        1815: distribution_sql(
            "measurement_facts", "value_as_number", "unit_concept_id"
        ),
    }


ANALYSIS_GROUPS = {"persons": person_analyses(), "tables": table_analyses()} | {
    domain.split()[0]: {
        base_id + offset: sql
        for offset, sql in record_analyses(*domain.split()).items()
    }
    for base_id, domain in DOMAINS.items()
}


@pytest.fixture(scope="module")
def described(spark, reports):
    return characterization.cdm_characterization(spark, reports)


def test_every_analysis_has_rows_name_and_reference_query(described):
    analysis_names = dict(
        described.select("analysis_id", "analysis_name").distinct().collect()
    )
    assert analysis_names == characterization.ANALYSIS_NAMES
    assert set(analysis_names) == {
        analysis_id for analyses in ANALYSIS_GROUPS.values() for analysis_id in analyses
    }


@pytest.mark.parametrize("group", ANALYSIS_GROUPS)
def test_analyses_match_reference_sql(described, reports, group):
    queries = [
        f"SELECT {analysis_id} AS analysis_id, * FROM ({sql})"
        for analysis_id, sql in ANALYSIS_GROUPS[group].items()
    ]
    columns = [column for column in described.columns if column in " ".join(queries)]
    sql = expand_sql(f"""
        WITH spans AS (
            SELECT * REPLACE (period_start::DATE AS period_start, period_end::DATE AS period_end)
            FROM observation_periods
        )
        SELECT {", ".join(columns)} FROM ({" UNION ALL BY NAME ".join(queries)})""")
    actual_df = described.filter(
        described.analysis_id.isin(*ANALYSIS_GROUPS[group])
    ).select(columns)
    assert_matches_sql(actual_df, reports, sql)
