"""Tests for broadcast, shuffle and storage volumes, which determine whether jobs scale to a large archive."""

import re
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame

from casebridge.analytics import characterization, periods
from casebridge.operators import edges, facts, imputation, key_list, relational
from casebridge.plans import batches, load, stage
from casebridge.plans.standardize import standard_tables
from casebridge.quality import corrections, integrity
from casebridge.schemas import EDGE_TABLE
from casebridge.signals import interactions
from casebridge.sources.inputs import read_inputs
from casebridge.sources.tables import read_stage
from casebridge.sources.target import CdmTarget
from casebridge.streaming import jobs, loading
from casebridge.workspace import materialize
from tests.support import make_df, rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("broadcast_bytes", [0, 15_000])
def test_large_key_list_is_exact_with_saturated_bloom_filter(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(key_list, "MAX_BLOCKS", 1)
    records = [(str(n % 2000), n) for n in range(2500)] + [
        (None, -1),
        ("", -2),
        ("01", -3),
    ]
    included_keys = {str(n) for n in range(2000) if n % 10}
    keys = key_list.KeyList.of(
        make_df(spark, "key string", zip([*included_keys, "1", None])), "key"
    )

    matched_df, unmatched_df = keys.split(make_df(spark, "key string, n int", records))

    assert ("Exchange hashpartitioning" in get_executed_plan(matched_df)) == (
        broadcast_bytes == 0
    )
    assert rows(matched_df, "n key") == sorted(
        (n, key) for key, n in records if key in included_keys
    )
    assert rows(unmatched_df, "n key") == sorted(
        (n, key) for key, n in records if key not in included_keys
    )


def test_large_table_is_not_broadcast_despite_low_size_estimate(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 100)
    lookup_df = relational.broadcast_if_small(materialize(spark.range(100)))
    assert "Broadcast" not in get_executed_plan(
        relational.join_lookup(spark.range(1000), lookup_df, ["id"])
    )


def test_deleted_ids_above_threshold_are_not_broadcast(target, staged, monkeypatch):
    load.merge_batch(target, staged["followup"])
    expected = {name: rows(target.tables()[name]) for name in ("person", EDGE_TABLE)}
    monkeypatch.setattr("casebridge.sources.target.BROADCAST_IDS", 0)
    for name, expected_rows in expected.items():
        assert "Broadcast" not in get_executed_plan(target.tables()[name])
        assert rows(target.tables()[name]) == expected_rows


@pytest.mark.parametrize(
    ("impute", "build", "source", "dates"),
    [
        (imputation.impute_condition_start, facts.conditions, "indi", "ther"),
        (imputation.impute_death_date, facts.deaths, "outc", "ther"),
        (imputation.impute_exposure_period, facts.exposures, "drug", "ther"),
        (
            imputation.attach_observation_date,
            facts.outcome_observations,
            "outc",
            "demo",
        ),
    ],
)
def test_date_lookups_are_not_broadcast_despite_small_files(
    spark, staged, impute, build, source, dates
):
    tables = read_stage(spark, staged["first"].removesuffix("staging") + "standard")
    imputed_df = impute(
        build(tables[f"standard_{source}"]), tables[f"standard_{dates}"]
    )
    assert "Broadcast" not in get_executed_plan(imputed_df)


def test_edge_endpoints_join_to_matching_facts_without_broadcast(spark):
    index = spark.range(-40, 40).selectExpr(
        "13 AS domain_concept_id", "id AS fact_id", "2 * id AS person_id"
    )
    schema = "domain_concept_id_1 int, fact_id_1 long, domain_concept_id_2 int, fact_id_2 long"
    edge_rows = [
        (13, 15, 13, 16),
        (13, 15, 13, 16),
        (13, -3, 13, 40),
        (13, 3, 27, 3),
        (13, None, 13, 0),
    ]
    joined_df = edges.join_edge_endpoints(make_df(spark, schema, edge_rows), index)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert rows(joined_df, "person_id_1 person_id_2") == [
        (-6, None),
        (6, None),
        (30, 32),
        (30, 32),
        (None, 0),
    ]


def test_large_batch_broadcasts_only_bloom_filters(spark, example, monkeypatch):
    def standardize_batch() -> dict[str, DataFrame]:
        inputs = read_inputs(spark, example)
        batch = batches.filter_by_reports(
            inputs, inputs["demo"].filter("caseid != '200'")
        )
        return dict(standard_tables(batch, together=True))

    expected = {name: rows(table) for name, table in standardize_batch().items()}
    monkeypatch.setattr(relational, "BROADCAST_BYTES", -1)
    for name, table in standardize_batch().items():
        assert all(
            "_block" in join
            for join in re.findall("BroadcastHashJoin.*", get_executed_plan(table))
        )
        assert rows(table) == expected[name]


@pytest.fixture
def drug_shuffles(monkeypatch, settings):
    """Return a function that patches a module to record the shuffle count of each standard drug table it builds."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_counts = []

    def standard_tables_spy(*args, **kwargs):
        tables = standard_tables(*args, **kwargs)
        shuffle_counts.append(
            get_executed_plan(tables["standard_drug"]).count(
                "Exchange hashpartitioning"
            )
        )
        return tables

    def spy_on(module) -> list[int]:
        monkeypatch.setattr(module, "standard_tables", standard_tables_spy)
        return shuffle_counts

    return spy_on


def test_micro_batch_shuffles_drugs_and_concepts_once(
    spark, example, tmp_path, drug_shuffles
):
    shuffle_counts = drug_shuffles(loading)
    inputs = read_inputs(spark, example)
    loading.load_reports(
        inputs["unique_all_case"], inputs, CdmTarget(spark, str(tmp_path)), "all"
    )
    assert shuffle_counts == [2]


def test_staging_selected_tables_shuffles_drugs_and_concepts_once(
    spark, example, tmp_path, drug_shuffles
):
    shuffle_counts = drug_shuffles(stage)
    stage.stage_batch(
        spark, read_inputs(spark, example), str(tmp_path), names=["drug_exposure"]
    )
    assert shuffle_counts == [2]


def test_key_checks_do_not_shuffle_full_fact_rows(target, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    violations = integrity.integrity_violations(target.tables())
    joins = re.findall(
        "SortMergeJoin.*Left(?:Semi|Anti)", get_executed_plan(violations)
    )
    assert all("location_id" in join for join in joins)


def test_characterization_counts_persons_without_count_distinct(spark, example):
    results = characterization.characterize(
        spark, periods.load_dated_facts(spark, example)
    )
    assert "count(distinct" not in get_executed_plan(results)


def test_staging_edges_shuffles_drugs_and_concepts_once(spark, example, drug_shuffles):
    shuffle_counts = drug_shuffles(stage)
    stage.transform_fact_relationship(spark, example)
    assert shuffle_counts == [2]


def get_fact_id_encodings(folder: str) -> set[tuple[str, bool]]:
    """Return the (codec, is dictionary-encoded) pairs for ``fact_id_1`` in the edge table's Parquet files."""
    footers = [
        pyarrow.parquet.read_metadata(path)
        for path in Path(folder, EDGE_TABLE).rglob("*.parquet")
    ]
    chunks = [
        f.row_group(0).column(f.schema.names.index("fact_id_1"))
        for f in footers
        if f.num_rows
    ]
    return {
        (chunk.compression, "DICTIONARY" in str(chunk.encodings)) for chunk in chunks
    }


def test_loaded_ids_use_zstd_without_dictionary_encoding(target):
    assert get_fact_id_encodings(target.path) == {("ZSTD", False)}


def test_staged_ids_use_zstd_without_dictionary_encoding(staged):
    assert get_fact_id_encodings(staged["first"]) == {("ZSTD", False)}


def test_large_batches_are_split_without_shuffling_drug_rows(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 5_000)
    demo = spark.range(1000).selectExpr(
        "string(id) AS primaryid", "if(id < 600, '2018', '2020') AS fda_dt"
    )
    drug = spark.range(2200).selectExpr("string(id div 2) AS primaryid")
    splits = [
        batch["drug"]
        for batch in batches.split_by_receipt_date({"demo": demo, "drug": drug}, "2019")
    ]
    assert not any(
        "Exchange hashpartitioning" in get_executed_plan(df) for df in splits
    )
    assert [df.count() for df in splits] == [1200, 1000]


def test_partial_drug_pair_counts_sum_correctly_across_tasks(spark, monkeypatch):
    person_rows = [
        (n, [1, 2, 3, 4][: 1 + n % 4], [7, 8][: 1 + n % 3 // 2]) for n in range(24)
    ]
    persons = make_df(
        spark, "person_id long, drugs array<int>, events array<int>", person_rows
    )
    monkeypatch.setattr(interactions, "CELL_PERSONS", 6)
    monkeypatch.setattr(interactions, "TASK_ROWS", 10)
    result = interactions.screen_interactions(persons)
    assert rows(result, "drug_a drug_b event_concept_id observed exposed") == [
        *[(1, 2, 7, 18, 18), (1, 2, 8, 6, 18), (1, 3, 7, 12, 12), (1, 4, 7, 6, 6)],
        *[(2, 3, 7, 12, 12), (2, 4, 7, 6, 6), (3, 4, 7, 6, 6)],
    ]


def test_correction_impact_shuffles_drugs_and_concepts_once(
    spark, example, drug_shuffles
):
    shuffle_counts = drug_shuffles(corrections)
    corrections.correction_impact(spark, example)
    assert shuffle_counts[0] == 2


def test_streamed_drugs_and_index_use_zstd_compression(spark, example, tmp_path):
    read_inputs(spark, example)["drug"].write.parquet(f"{tmp_path}/feeds/drug")
    jobs.stream_standardize_drug(
        spark, f"{tmp_path}/feeds", f"{tmp_path}/output", example
    )
    footers = [
        pyarrow.parquet.read_metadata(path)
        for path in (tmp_path / "output").rglob("*.parquet")
    ]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }
