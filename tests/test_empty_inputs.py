"""Tests that jobs accept empty input and that their summaries still list every table."""

import pytest

from casebridge.linkage import clusters
from casebridge.models import combinations, mortality
from casebridge.plans import stage
from casebridge.quality import integrity, validation
from casebridge.schemas import CDM_TABLES, INPUT_SCHEMAS
from casebridge.signals import empirical_bayes
from tests.support import rows


def test_validation_lists_every_input_column(spark, no_reports):
    expected = [
        (name, c, 0, 0, 0)
        for name, schema in INPUT_SCHEMAS.items()
        for c in schema.names
    ]
    assert rows(validation.validate_input_tables(spark, no_reports)) == sorted(expected)


def test_staging_has_every_cdm_column(spark, no_reports):
    expected = [
        (name, column, 0, 0, None)
        for name, table in CDM_TABLES.items()
        for column in table.staging_schema.names
    ]
    assert rows(stage.stage_cdm_tables(spark, no_reports)) == sorted(expected)


def test_empty_conversion_passes_all_integrity_checks(spark, no_reports):
    checks_df = integrity.cdm_integrity(spark, no_reports)
    assert rows(checks_df, "checked_rows violations") == [(0, 0)] * 15


@pytest.mark.parametrize(
    "job",
    [
        clusters.linked_case_clusters,
        combinations.frequent_drug_combinations,
        empirical_bayes.empirical_bayes_signals,
        mortality.adjusted_death_odds,
    ],
)
def test_iterative_jobs_return_empty_results(spark, no_reports, job):
    assert job(spark, no_reports).isEmpty()
