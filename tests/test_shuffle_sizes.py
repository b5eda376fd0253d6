"""Tests for the conversion's shuffle write sizes, in bytes and records. All reports are synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casebridge.operators import cdm, key_list, numbering, relational, standardize
from casebridge.plans.standardize import standard_tables
from casebridge.schemas import INPUT_SCHEMAS
from casebridge.workspace import materialize
from tests.support import rows

NUM_ROWS = 60_000
# Each value repeats often, but too far apart to occur twice in one compression block of unsorted rows.
TEXT_BYTES = 128
TEXT_EXPR = "sha2(string(id % 997), 512)"


@pytest.fixture(autouse=True)
def fixed_plans(settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"}
    )


@pytest.fixture
def materialized(monkeypatch):
    """Return a function that patches a module to record the DataFrames it materializes."""

    def spy_on(module) -> list[DataFrame]:
        captured_dfs = []
        monkeypatch.setattr(
            module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
        )
        return captured_dfs

    return spy_on


def table(spark, name: str, size: int = NUM_ROWS, **column_exprs: str) -> DataFrame:
    """Materialize an input table with one report per row; other columns not in ``column_exprs`` are null."""
    null_exprs = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
        for field in INPUT_SCHEMAS[name]
    }
    columns = [
        expr(e).alias(c)
        for c, e in (null_exprs | {"primaryid": "string(id)"} | column_exprs).items()
    ]
    return materialize(spark.range(size, numPartitions=2).select(*columns))


def get_shuffle_write_sizes(executed_df: DataFrame, unit: str = "Bytes") -> list[int]:
    """Return the bytes or records written by each shuffle of an already executed DataFrame."""
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    sizes = []
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            sizes.append(node.metrics().apply(f"shuffle{unit}Written").value())
    return sizes


def standard_drug(spark, drug: DataFrame) -> DataFrame:
    cases = standardize.RetainedCases.of(table(spark, "unique_all_case"))
    mapping = table(
        spark,
        "standard_combined_drug_mapping",
        1,
        drug_seq="'1'",
        standard_concept_id="7",
    )
    return standardize.standard_drug(drug, cases, mapping)


def test_repeated_drug_names_compress_in_shuffle(spark):
    drug_df = standard_drug(
        spark,
        table(spark, "drug", ingest_order="id", drug_seq="'1'", drugname=TEXT_EXPR),
    )
    assert materialize(drug_df).count() == NUM_ROWS
    assert 0 < max(get_shuffle_write_sizes(drug_df)) < NUM_ROWS * TEXT_BYTES / 2


def test_duplicate_drug_rows_are_dropped_before_shuffle(spark):
    drug_df = standard_drug(
        spark, table(spark, "drug", ingest_order="id", primaryid="'0'", drug_seq="'1'")
    )
    assert rows(materialize(drug_df), "ingest_order standard_concept_id") == [
        (NUM_ROWS - 1, 7)
    ]
    assert max(get_shuffle_write_sizes(drug_df, "Records")) == 2


def test_drug_exposure_shuffles_compress_repeated_text(spark, materialized):
    captured_dfs = materialized(numbering)
    drug = table(
        spark,
        "drug",
        caseid="string(id)",
        drug_seq="'1'",
        drugname=TEXT_EXPR,
        standard_concept_id="7",
    )
    exposures = cdm.build_drug_exposure(
        drug, table(spark, "ther", 1, dsg_drug_seq="'1'")
    )
    actual = rows(exposures, "drug_exposure_id person_id drug_exposure_source_id")
    assert actual == [(n + 1, n, 10 * n + 1) for n in range(NUM_ROWS)]
    assert 0 < max(get_shuffle_write_sizes(*captured_dfs)) < NUM_ROWS * TEXT_BYTES / 2


def test_large_key_list_checks_each_key_once_per_task(spark, materialized, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 500)
    keys = key_list.KeyList.of(table(spark, "demo", 100), "primaryid")
    captured_dfs = materialized(key_list)
    splits = keys.split(table(spark, "drug", primaryid="string(id % 200)"))
    assert [df.count() for df in splits] == [NUM_ROWS / 2, NUM_ROWS / 2]
    assert 0 < max(get_shuffle_write_sizes(*captured_dfs, "Records")) <= 2 * 200


@pytest.mark.parametrize(
    ("raw", "coded", "term"),
    [
        ("reac", "standard_case_outcome", "pt"),
        ("indi", "standard_case_indication", "indi_pt"),
    ],
)
def test_repeated_terms_compress_in_report_join_shuffle(spark, raw, coded, term):
    inputs = {
        name: table(spark, name, 1, caseid="'5'") for name in ("unique_all_case", raw)
    }
    inputs[coded] = table(spark, coded, **{term: TEXT_EXPR})
    standard_df = standard_tables(inputs, together=True)[f"standard_{raw}"]
    assert rows(materialize(standard_df).groupBy("caseid").count()) == [
        ("5", 1),
        (None, NUM_ROWS - 1),
    ]
    assert 0 < max(get_shuffle_write_sizes(standard_df)) < NUM_ROWS * TEXT_BYTES / 2


def test_condition_occurrence_shuffles_compress_repeated_text(spark, materialized):
    captured_dfs = materialized(numbering)
    indi = table(
        spark,
        "standard_case_indication",
        caseid="string(id)",
        indi_drug_seq="'1'",
        indi_pt=TEXT_EXPR,
    )
    conditions = cdm.build_condition_occurrence(
        indi, table(spark, "ther", 1, dsg_drug_seq="'1'")
    )
    actual = rows(
        conditions, "condition_occurrence_id person_id condition_occurrence_source_id"
    )
    assert actual == [(n + 1, n, 10 * n + 1) for n in range(NUM_ROWS)]
    assert 0 < max(get_shuffle_write_sizes(*captured_dfs)) < NUM_ROWS * TEXT_BYTES / 2


def test_observation_shuffles_compress_repeated_text(spark, materialized):
    captured_dfs = materialized(numbering)
    reac = table(spark, "standard_case_outcome", caseid="string(id)", pt=TEXT_EXPR)
    outc = table(spark, "standard_case_outcome_category", 1, caseid="'0'")
    observations = cdm.build_observation(
        reac, outc, table(spark, "demo", 1, caseid="'0'")
    )
    assert rows(observations, "observation_id person_id") == [
        (n + 1, n) for n in range(NUM_ROWS)
    ]
    assert 0 < max(get_shuffle_write_sizes(*captured_dfs)) < NUM_ROWS * TEXT_BYTES / 2
