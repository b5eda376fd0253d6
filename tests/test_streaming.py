"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

import random
import shutil
from collections import defaultdict
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from casebridge.options import Options
from casebridge.quality.integrity import integrity_violations
from casebridge.sources.report_index import MIN_BUCKETS, ReportIndex
from casebridge.sources.target import CdmTarget
from casebridge.specs import expand_sql, load_spec
from casebridge.streaming import feeds, jobs, monitors
from casebridge.streaming.upsert import UpsertTable
from tests.odd_reports import generate_edge_case_reports
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    make_df,
    make_records,
    rows,
    write_inputs,
    write_table,
)

INPUT_TABLES = generate_edge_case_reports()


@pytest.fixture(scope="module")
def static(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("static"), **INPUT_TABLES)


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job on randomly ordered rows in two batches, simulating a crash after the first is written."""

    def run(job, *table_names: str):
        feeds_dir = tmp_path / "feeds"
        output_dir = tmp_path / "output"
        rng = random.Random(1)
        shuffled = {
            name: rng.sample(INPUT_TABLES[name], len(INPUT_TABLES[name]))
            for name in table_names
        }
        for part in (0, 1):
            for name, records in shuffled.items():
                write_table(
                    feeds_dir / name / f"{part}.parquet", name, records[part::2]
                )
            result = job(spark, str(feeds_dir), str(output_dir))
            if part == 0:
                delete_last_commit(output_dir)
        return result

    return run


def delete_last_commit(output_dir: Path) -> None:
    """Delete the checkpoint's commit files to simulate a crash right after the first batch was written."""
    commits = list((output_dir / "checkpoint/commits").iterdir())
    assert commits
    for path in commits:
        path.unlink()


def test_upsert_compacts_layers_and_ignores_replayed_batches(spark, tmp_path):
    total = F.sum("n").alias("n")
    table = UpsertTable(
        spark, str(tmp_path), lambda changes: changes.groupBy("key").agg(total)
    )
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 5]:
        table.upsert(
            make_df(spark, "key int, n long", [(0, 1), (batch_id % 2 + 1, 10)]),
            batch_id,
        )
    assert rows(table.read()) == [(0, 6), (1, 30), (2, 30)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert len(table.unused_folders()) == 4


def test_stream_is_deduplicated_across_consecutive_batches(spark, tmp_path):
    for part in range(5):
        records = [{"primaryid": "hot"}] * 100 + [{"primaryid": str(part // 2)}]
        write_table(tmp_path / f"rpsr/{part}.parquet", "rpsr", records)
    stream_df = feeds.read_feed(spark, str(tmp_path), "rpsr", batch_bytes=1).select(
        "primaryid"
    )
    batches = []
    feeds.start(
        feeds.deduplicate_stream(stream_df),
        lambda batch, _: batches.append(rows(batch)),
        str(tmp_path),
    ).awaitTermination()
    assert len(batches) == 5
    assert sorted(primaryid for batch in batches for (primaryid,) in batch) == [
        "0",
        "1",
        "2",
        "hot",
    ]


def test_streamed_drugs_match_standard_drug_spec(deliver, static):
    result = deliver(partial(jobs.stream_standardize_drug, static=static), "drug")
    assert_matches_sql(result, static, load_spec("standard_drug"))


def test_backlog_is_processed_in_multiple_micro_batches(spark, static, tmp_path):
    for part in range(3):
        write_table(
            tmp_path / f"drug/{part}.parquet", "drug", INPUT_TABLES["drug"][part::3]
        )
    output_dir = tmp_path / "output"
    result = jobs.stream_standardize_drug(
        spark, str(tmp_path), str(output_dir), static, batch_bytes=1
    )
    assert len(list(output_dir.glob("versions/*.json"))) == 3
    assert_matches_sql(result, static, load_spec("standard_drug"))


def test_streaming_load_converts_each_report_exactly_once_in_isolation(
    spark, deliver, static, tmp_path
):
    row_counts = deliver(
        partial(jobs.stream_load_cdm, static=static), "unique_all_case"
    )

    options = Options(isolate_reports=True)
    expected_sql = expand_sql("SELECT * FROM retaining(retained_demo, census)", options)
    assert_matches_sql(row_counts, static, expected_sql)
    cdm = CdmTarget(spark, str(tmp_path / "output")).tables()
    person_locations = cdm["person"].join(cdm["location"], "location_id", "left")
    assert_matches_sql(
        person_locations.select(
            "person_id", col("location_source_value").alias("occr_country")
        ),
        static,
        expand_sql(
            "SELECT person_id, occr_country FROM dated_reports WHERE person_id IS NOT NULL"
        ),
    )
    key_check_filter = "check_name = 'unknown_fact' OR check_name = 'repeated_key'"
    violating_tables = set(
        rows(integrity_violations(cdm).filter(key_check_filter), "table_name")
    )
    assert violating_tables <= {("person",), ("death",)}


def test_late_arriving_older_versions_do_not_replace_current(deliver):
    def parse_version(row: dict) -> int | None:
        text = row["caseversion"] or ""
        return int(text) if text.isdigit() and len(text) <= 9 else None

    records_by_case = defaultdict(list)
    for row in INPUT_TABLES["demo"]:
        records_by_case[row["caseid"]].append(row)
    expected = []
    for caseid, records in sorted(records_by_case.items()):
        row = max(
            records, key=lambda row: (parse_version(row) or -1, row["ingest_order"])
        )
        counts = len({record["primaryid"] for record in records}), len(records)
        current = row["primaryid"], parse_version(row), row["fda_dt"], row["filename"]
        expected.append((caseid, *current, *counts))

    assert rows(deliver(jobs.stream_current_case_versions, "demo")) == expected


def test_drugs_and_reactions_are_joined_across_batches(deliver, static):
    expected_sql = expand_sql("""
        SELECT as_name(drugname) AS drug_name, as_name(pt) AS reaction,
               count(DISTINCT primaryid) AS reports
        FROM drug JOIN reac USING (primaryid)
        WHERE role_cod = 'PS' AND drug_name IS NOT NULL AND reaction IS NOT NULL
        GROUP BY ALL
    """)
    assert_matches_sql(
        deliver(jobs.stream_drug_event_counts, "drug", "reac"), static, expected_sql
    )


def test_late_arriving_reports_are_counted_in_their_receipt_week(
    spark, deliver, tmp_path
):
    reports_by_week = defaultdict(lambda: (set(), set()))
    expected_undated = []
    for row in INPUT_TABLES["demo"]:
        if len(row["fda_dt"] or "") != 8:
            expected_undated.append((row["ingest_order"],))
            continue
        day = date.fromisoformat(row["fda_dt"])
        reports, expedited = reports_by_week[
            str(day - timedelta(day.weekday())), row["occr_country"]
        ]
        reports.add(row["primaryid"])
        if row["rept_cod"] == "EXP":
            expedited.add(row["primaryid"])

    counts = rows(deliver(jobs.stream_weekly_report_counts, "demo"))

    assert len(counts) == len(reports_by_week)
    assert set(counts) == {
        (*key, *map(len, reports)) for key, reports in reports_by_week.items()
    }
    undated_df = monitors.read_undated_reports(spark, str(tmp_path / "output"))
    assert rows(undated_df, "ingest_order") == sorted(expected_undated)


@pytest.mark.parametrize(
    ("job", "has_static"),
    [
        (jobs.stream_load_cdm, True),
        (jobs.stream_standardize_drug, True),
        (jobs.stream_current_case_versions, False),
        (jobs.stream_drug_event_counts, False),
        (jobs.stream_weekly_report_counts, False),
    ],
)
def test_existing_output_with_new_checkpoint_raises(
    spark, no_reports, tmp_path, job, has_static
):
    for name in ("unique_all_case", "demo", "drug", "reac"):
        write_table(tmp_path / f"{name}/0.parquet", name, INPUT_TABLES[name][:5])
    job = partial(job, static=no_reports) if has_static else job
    job(spark, str(tmp_path), f"{tmp_path}/first")
    shutil.copytree(
        tmp_path / "first",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(
        feeds.CheckpointMismatchError, match="not written from its present checkpoint"
    ):
        job(spark, str(tmp_path), f"{tmp_path}/copy")


def test_state_store_defaults_to_rocksdb(spark, settings, tmp_path):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    settings({provider_key: "restored after the test"})
    spark.conf.unset(provider_key)
    write_table(tmp_path / "rpsr/0.parquet", "rpsr", [{"primaryid": "1"}])
    stream_df = feeds.deduplicate_stream(feeds.read_feed(spark, str(tmp_path), "rpsr"))
    query = feeds.start(stream_df, lambda batch, _: batch.collect(), str(tmp_path))
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get(provider_key, None) is None


def test_report_index_prunes_static_table_to_matching_bucket(spark, tmp_path):
    def build_index(num_reports: int) -> ReportIndex:
        write_inputs(
            tmp_path / "static",
            rpsr=make_records("primaryid", *[(str(n),) for n in range(num_reports)]),
        )
        return ReportIndex(spark, f"{tmp_path}/static", f"{tmp_path}/index", ["rpsr"])

    batch = make_df(spark, "primaryid string", [("4000",)])
    assert ("4000",) not in rows(build_index(4000).around(batch)["rpsr"], "primaryid")
    pruned_df = build_index(4001).around(batch)["rpsr"]
    assert ("4000",) in rows(pruned_df, "primaryid")
    assert pruned_df.count() < 2 * 4000 / MIN_BUCKETS
    assert pruned_df.select(input_file_name()).distinct().count() == 1

    mtimes_before = get_file_mtimes(tmp_path / "index")
    ReportIndex(spark, f"{tmp_path}/static", f"{tmp_path}/index", ["rpsr"])
    assert get_file_mtimes(tmp_path / "index") == mtimes_before
