"""Tests for CDM conversion against hand-computed results, and for loading batches into a target."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, element_at, lit, raise_error

from casebridge.plans import load
from casebridge.plans.export import export_cdm
from casebridge.quality.integrity import integrity_violations
from casebridge.schemas import CDM_TABLES, EDGE_TABLE
from casebridge.sources import staging
from casebridge.sources.tables import read_stage, require_stage_paths, write_stage
from casebridge.sources.target import CdmTarget
from tests.support import get_file_mtimes, make_df, rows

UNKNOWN_DATE = date(1, 1, 1)


def collect_tables(target: CdmTarget) -> dict[str, list[tuple]]:
    return {name: rows(df) for name, df in target.tables().items()}


def collect_edges_to(target: CdmTarget, domain_concept_id: int) -> list[tuple]:
    edges_df = target.tables()[EDGE_TABLE]
    forward_edges = rows(
        edges_df.filter(col("domain_concept_id_2") == domain_concept_id),
        "fact_id_1 fact_id_2",
    )
    reverse_edges = rows(
        edges_df.filter(col("domain_concept_id_1") == domain_concept_id),
        "fact_id_2 fact_id_1",
    )
    assert forward_edges == reverse_edges
    return forward_edges


def test_rejects_reused_load_name_with_different_rows(target, staged):
    with pytest.raises(load.LoadError, match="different rows"):
        load.append_batch(target, staged["others"], name=target.loads()[0].name)


def test_interrupted_load_is_not_visible_and_resumes_without_rewriting_tables(
    spark, target, staged, tmp_path, monkeypatch
):
    before = collect_tables(target)
    append_table = CdmTarget.append_table

    def fail_on_edges(self, table, folder, batch):
        if folder == EDGE_TABLE:
            table = table.withColumn("batch", raise_error("lost"))
        return append_table(self, table, folder, batch)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(CdmTarget, "append_table", fail_on_edges)
        load.append_batch(target, staged["others"])
    assert collect_tables(target) == before

    person_mtimes = get_file_mtimes(f"{target.path}/person")
    load.finish_interrupted_load(spark, target.path)
    assert get_file_mtimes(f"{target.path}/person") == person_mtimes
    assert [Path(folder).parent.name for folder in target.unused_folders()] == [
        EDGE_TABLE
    ]

    uninterrupted_target = CdmTarget(spark, str(tmp_path / "uninterrupted"))
    for batch in ("first", "others"):
        load.append_batch(uninterrupted_target, staged[batch])
    assert collect_tables(target) == collect_tables(uninterrupted_target)


def test_abandoned_load_does_not_consume_ids(target, staged):
    load.write_tables(
        target, load.begin_load(target, staged["followup"]), ["drug_exposure"]
    )
    load.abandon_load(target)
    load.append_batch(target, staged["others"])
    exposures = rows(
        target.tables()["drug_exposure"], "drug_exposure_id drug_source_value"
    )
    assert exposures == list(enumerate("ABCAABCA", 1))


def test_merge_replaces_updated_persons_and_writes_only_their_rows(target, staged):
    load.append_batch(target, staged["others"])
    snapshot = target.tables()
    mtimes_before = get_file_mtimes(target.path)
    pending_load = load.begin_load(target, staged["followup"], merge=True)
    load.write_tables(target, pending_load, ["person", "drug_exposure"])
    assert target.tables()["drug_exposure"].count() == 8
    merge_load = load.resume_load(CdmTarget(target.spark, target.path))

    cdm = target.tables()
    new_files = [
        str(path)
        for path in get_file_mtimes(target.path).keys() - mtimes_before
        if path.suffix == ".parquet"
    ]
    written_ids = duckdb.execute(
        "SELECT person_id, fact_id_1 FROM read_parquet(?, union_by_name = true)",
        [new_files],
    )
    assert set(written_ids.fetchall()) == {(100, None), (None, None)}
    assert mtimes_before.items() <= get_file_mtimes(target.path).items()
    assert rows(cdm["drug_exposure"], "drug_exposure_id person_id") == [
        *[(3, 200), (4, 300), (5, 9100), (6, 9100), (7, 9200), (8, 9300), (9, 100)]
    ]
    assert rows(cdm["death"], "person_id") == [(300,), (9100,), (9300,)]
    assert [edge for edge in collect_edges_to(target, 27) if edge[0] < 5] == [(3, 4)]
    assert cdm["location"].count() == 5
    assert all(
        merge_load.stored[name].target_rows == cdm[name].count() for name in CDM_TABLES
    )
    assert integrity_violations(cdm).isEmpty()
    assert snapshot["drug_exposure"].count() == 8

    repeated_load = load.merge_batch(target, staged["followup"], name="sent again")
    assert repeated_load.removed_rows["drug_exposure"] == 1
    assert rows(target.tables()["drug_exposure"], "drug_exposure_id")[-2:] == [
        (8,),
        (10,),
    ]


def test_merge_applies_and_reverts_date_only_change(spark, target, staged, tmp_path):
    columns = ["drug_exposure_start_date", "drug_exposure_end_date"]
    new_date = date(2020, 1, 2)
    tables = dict(read_stage(spark, staged["followup"]))
    for column in columns:
        updated_df = tables["drug_exposure"].withColumn(column, lit(new_date))
        write_stage(
            spark, tables | {"drug_exposure": updated_df}, f"{tmp_path}/{column}"
        )

    states = []
    for column in (columns[0], columns[1], columns[0], columns[0]):
        load.merge_batch(target, f"{tmp_path}/{column}")
        states += rows(
            target.tables()["drug_exposure"].filter("person_id = 100"),
            " ".join(columns),
        )
    assert states == [
        (new_date, UNKNOWN_DATE),
        (UNKNOWN_DATE, new_date),
        (new_date, UNKNOWN_DATE),
        (new_date, UNKNOWN_DATE),
    ]
    assert len(target.loads()) == 4


def test_compaction_applies_deletes_and_preserves_rows_and_id_offsets(target, staged):
    load.append_batch(target, staged["others"])
    load.merge_batch(target, staged["followup"])
    before = collect_tables(target)
    offsets = target.next_offsets()
    load.compact_target(target.spark, target.path)
    [compaction] = target.live_loads()
    assert (collect_tables(target), target.next_offsets()) == (before, offsets)
    for name, table in compaction.stored.items():
        parquet_df = target.spark.read.parquet(f"{target.path}/{table.folder}")
        assert (
            parquet_df.count() == table.rows == table.target_rows == len(before[name])
        )


def test_profiles_collected_during_staging_match_full_scan(
    spark, staged, tmp_path, monkeypatch
):
    def get_profiles(staging_dir: str) -> dict:
        profiles = staging.profile_batch(spark, require_stage_paths(spark, staging_dir))
        return {name: replace(profile, path="") for name, profile in profiles.items()}

    write_stage(spark, read_stage(spark, staged["others"]), str(tmp_path))
    scanned_profiles = get_profiles(str(tmp_path))
    monkeypatch.delattr(staging, "read_staged")
    assert get_profiles(staged["others"]) == scanned_profiles


def test_importing_existing_database_preserves_ids(spark, staged, tmp_path):
    schema = "location_id long, location_source_value string"
    existing_df = make_df(spark, schema, [(5, "SE"), (40, "NO")])
    write_stage(spark, {"location": existing_df}, str(tmp_path / "existing"))
    target = CdmTarget(spark, str(tmp_path / "cdm"))
    for staging_dir in (str(tmp_path / "existing"), staged["first"]):
        load.append_batch(target, staging_dir)
    assert rows(target.tables()["location"], "location_id") == [
        (5,),
        (40,),
        (41,),
        (42,),
    ]


def test_rejects_batches_that_would_corrupt_target(spark, staged, tmp_path):
    target = CdmTarget(spark, str(tmp_path / "cdm"))
    tables = read_stage(spark, staged["others"])
    write_stage(spark, tables, str(tmp_path / "persons"), ["person"])
    with pytest.raises(load.LoadError, match="lacks location"):
        load.append_batch(target, str(tmp_path / "persons"))

    name = "condition_occurrence"
    id_column = "condition_occurrence_id"
    write_stage(
        spark,
        {name: tables[name].withColumn(id_column, 4 - col(id_column))},
        f"{tmp_path}/turned",
    )
    with pytest.raises(load.LoadError, match="lack a person last"):
        load.append_batch(target, f"{tmp_path}/turned")
    assert not target.loads()


def test_csv_export_round_trips(spark, staged, tmp_path):
    # Synthetic drug names that exercise CSV quoting and escaping edge cases.
    drug_names = lit(["", ' a,"b"\\ ', "two\r\nlines", "#\\N é"])
    exposures_df = read_stage(spark, staged["first"])["drug_exposure"].withColumn(
        "drug_source_value", element_at(drug_names, col("drug_exposure_id").cast("int"))
    )
    write_stage(spark, {"drug_exposure": exposures_df}, f"{tmp_path}/staging")
    load.load_staged_batch(spark, f"{tmp_path}/staging", f"{tmp_path}/cdm")

    summary_df = export_cdm(spark, f"{tmp_path}/cdm", f"{tmp_path}/export")

    assert ("drug_exposure", 4) in rows(summary_df)
    loaded_df = (
        CdmTarget(spark, f"{tmp_path}/cdm").tables()["drug_exposure"].drop("batch")
    )
    csv_result = duckdb.execute(
        "FROM read_csv(?, header = true, allow_quoted_nulls = false, columns = ?) ORDER BY 1",
        [f"{tmp_path}/export/drug_exposure/*.csv", dict(loaded_df.dtypes)],
    )
    assert csv_result.fetchall() == rows(loaded_df)


def test_integrity_checks_detect_each_violation_type(target):
    cdm = dict(target.tables())
    cdm["location"] = cdm["location"].filter("location_id = 1")
    cdm["person"] = cdm["person"].filter("person_id < 300")
    cdm["observation"] = cdm["observation"].filter("observation_id <> 4")
    cdm["measurement"] = cdm["measurement"].withColumn("measurement_id", lit(1))
    cdm["death"] = (
        cdm["death"].union(cdm["death"]).union(cdm["death"]).filter("person_id = 100")
    )
    cdm["condition_occurrence"] = cdm["condition_occurrence"].withColumn(
        "person_id", lit(200)
    )

    violation_counts_df = (
        integrity_violations(cdm).groupBy("table_name", "check_name").sum("copies")
    )
    assert rows(violation_counts_df) == [
        ("death", "repeated_key", 2),
        ("drug_exposure", "unknown_person", 1),
        ("fact_relationship", "cross_person", 4),
        ("fact_relationship", "unknown_fact", 2),
        ("measurement", "repeated_key", 1),
        ("observation", "unknown_person", 1),
        ("person", "unknown_location", 1),
    ]
