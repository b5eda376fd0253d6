"""Validate jobs expressible in SQL against reference queries, on realistic and edge-case reports."""

import pytest

from casebridge.analytics import patients, vocabulary
from casebridge.linkage import clusters
from casebridge.models import combinations
from casebridge.operators.shaping import format_dates_as_strings
from casebridge.options import CORRECTIONS, Options
from casebridge.plans import stage, standardize
from casebridge.quality import (
    corrections,
)
from casebridge.sources.inputs import read_inputs
from casebridge.specs import expand_sql, load_spec
from tests.support import assert_matches_sql, run_sql


@pytest.mark.parametrize(
    ("option", "table"),
    [
        ("fill_missing_only", "person"),
        ("keep_2020s_dates", "person"),
        ("repair_all_event_dates", "measurement"),
        ("convert_day_unit", "drug_exposure"),
        ("null_negative_supply", "drug_exposure"),
        ("ignore_route_case", "drug_exposure"),
        ("join_on_key_pair", "condition_occurrence"),
        ("isolate_reports", "death"),
    ],
)
def test_each_option_changes_output_and_matches_sql(spark, reports, option, table):
    options = Options(**{option: True})
    standardized_tables = standardize.standard_tables(
        read_inputs(spark, reports), options
    )
    staged_df = format_dates_as_strings(
        stage.build_staging_tables(standardized_tables, options)[table]
    )
    option_sql = load_spec(f"staged_{table}", options)
    baseline_sql = load_spec(f"staged_{table}")
    assert_matches_sql(staged_df, reports, option_sql)
    assert set(run_sql(reports, option_sql)[1]) != set(
        run_sql(reports, baseline_sql)[1]
    )


def test_correction_impact_matches_diff_against_baseline(spark, reports):
    field_values_sql = """
        SELECT ingest_order, unnest(['gender_concept_id', 'year_of_birth', 'event_date']) AS field,
               unnest([gender_concept_id::TEXT, year_of_birth::TEXT, event_date::TEXT]) AS value
        FROM dated_reports LEFT JOIN gender_concepts USING (sex)
        UNION ALL
        SELECT ingest_order, unnest(['route_concept_id', 'start_date', 'end_date', 'days_supply']),
               unnest([route_concept_id::TEXT, start_date::TEXT, end_date::TEXT, days_supply::TEXT])
        FROM standard_drug d
        LEFT JOIN drug_lines l ON l.primaryid = d.primaryid AND l.seq = d.drug_seq
        LEFT JOIN line_periods USING (line)
        LEFT JOIN route_readings USING (route)
    """
    diff_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS correction, field AS field_name,
                   count(*) FILTER (a.value IS NULL) AS filled,
                   count(a.value || b.value) AS changed,
                   count(*) FILTER (b.value IS NULL) AS erased
            FROM ({expand_sql(field_values_sql)}) a
            JOIN ({expand_sql(field_values_sql, Options(**{name: True}))}) b USING (ingest_order, field)
            WHERE a.value IS DISTINCT FROM b.value
            GROUP BY field""" for name in CORRECTIONS
    )
    assert_matches_sql(corrections.correction_impact(spark, reports), reports, diff_sql)
