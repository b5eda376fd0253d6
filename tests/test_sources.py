"""Tests for reading input tables and raw report files, and for overwriting stored tables."""

import gzip
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from casebridge.plans.ingest import QUARANTINE_TABLE, ingest_report_files
from casebridge.schemas import RAW_SCHEMAS
from casebridge.session import build_session
from casebridge.sources import inputs
from casebridge.sources.filesystem import Journal
from casebridge.sources.report_files import get_required_columns, read_report_files
from casebridge.sources.tables import (
    read_stage,
    list_stale_runs,
    require_stage_paths,
    write_stage,
)
from casebridge.workspace import new_scratch_path, get_shared_folder
from tests.support import rows


def test_input_errors_report_missing_tables_columns_and_type_mismatches(
    spark, example, tmp_path
):
    with pytest.raises(inputs.InputError, match="Table demo is missing"):
        inputs.read_input(spark, str(tmp_path), "demo")

    rpsr = inputs.read_input(spark, example, "rpsr")
    rpsr.drop("caseid").withColumn("rpsr_cod", lit(1)).write.parquet(
        str(tmp_path / "rpsr")
    )
    with pytest.raises(
        inputs.InputError, match="caseid is missing.*rpsr_cod is int, not string"
    ):
        inputs.read_input(spark, str(tmp_path), "rpsr")


def test_inputs_support_orc_separate_sources_and_extra_columns(
    spark, example, tmp_path
):
    rpsr = inputs.read_input(spark, example, "rpsr")
    rpsr.select(lit("x").alias("note"), *reversed(rpsr.columns)).write.orc(
        f"{tmp_path}/rpsr.orc"
    )
    tables = inputs.read_inputs(spark, str(tmp_path), curated_source=example)
    assert rows(tables["rpsr"]) == [(*row, "x") for row in rows(rpsr)]
    assert tables["unique_all_case"].count() == 3


def test_catalog_inputs_drop_varchar_length_metadata(spark):
    spark.sql(
        "CREATE TABLE unique_all_case (primaryid VARCHAR(4), caseid STRING) USING parquet"
    )
    spark.sql("INSERT INTO unique_all_case VALUES ('1001', '100')")
    cases = inputs.read_catalog_inputs(spark, "default")["unique_all_case"]
    assert rows(cases) == [("1001", "100")]
    assert not cases.schema["primaryid"].metadata


def test_write_stage_is_atomic(spark, tmp_path):
    folder = str(tmp_path)
    one_row_df = spark.range(1)
    two_row_df = spark.range(2)
    write_stage(spark, {"a": one_row_df, "b": one_row_df}, folder)
    initial_paths = require_stage_paths(spark, folder)

    with pytest.raises(Exception, match="lost"):
        write_stage(
            spark,
            {"a": two_row_df, "b": two_row_df.filter(raise_error("lost").isNull())},
            folder,
        )
    assert require_stage_paths(spark, folder) == initial_paths

    write_stage(spark, {"a": two_row_df}, folder)
    assert {name: df.count() for name, df in read_stage(spark, folder).items()} == {
        "a": 2,
        "b": 1,
    }
    assert initial_paths["a"] in list_stale_runs(spark, folder)
    assert initial_paths["b"] not in list_stale_runs(spark, folder)


def test_journal_rejects_duplicate_version(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.write(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        journal.write(1, {"by": "second"})
    assert journal.latest() == (1, {"by": "first"})


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    for folder in (str(tmp_path), original_dir):
        session = build_session(settings={"spark.checkpoint.dir": folder})
        assert new_scratch_path(session, "test").startswith(f"file:{folder}/")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    # Synthetic files with deliberately malformed lines.
    (tmp_path / "RPSR 15+Q2%.txt").write_bytes(
        '\ufeffRPSR_COD$note$caseid$primaryid\r\n"H\\P$$007$ 1 \r\n$n$é$2\r\n\r\nHP$1$2\r\n'.encode()
    )
    (tmp_path / "RPSR15Q3.txt.gz").write_bytes(
        gzip.compress(b"primaryid$caseid$rpsr_cod\n3$4$HP\n3$4$HP\n3$4$H$P\n")
    )
    valid_df, malformed_df = read_report_files(spark, str(tmp_path), "rpsr")
    assert valid_df.columns == [*RAW_SCHEMAS["rpsr"].names, "note"]
    assert rows(valid_df) == [
        (" 1 ", "007", '"H\\P', "RPSR 15+Q2%.txt", None),
        ("2", "é", None, "RPSR 15+Q2%.txt", "n"),
        *[("3", "4", "HP", "RPSR15Q3.txt.gz", None)] * 2,
    ]
    assert rows(malformed_df, "line reason") == [
        ("", "1 fields instead of 4"),
        ("3$4$H$P", "4 fields instead of 3"),
        ("HP$1$2", "3 fields instead of 4"),
    ]


def test_file_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "RPSR15Q1.txt").write_text("primaryid$caseid\n1$2\n")
    with pytest.raises(
        inputs.InputError, match="RPSR15Q1.txt lacks the columns rpsr_cod"
    ):
        read_report_files(spark, str(tmp_path), "rpsr")


def test_ingest_preserves_line_order_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name in RAW_SCHEMAS:
        columns = get_required_columns(name)
        (tmp_path / name).mkdir()
        for quarter, ids in ((2, range(300, 400)), (1, range(300))):
            lines = [
                "$".join(columns),
                *[str(n) + "$" * (len(columns) - 1) for n in ids],
                "x",
            ]
            (tmp_path / name / f"15Q{quarter}.txt").write_text("\n".join(lines))

    summary = ingest_report_files(spark, str(tmp_path), str(tmp_path / "raw"))

    assert ("rpsr", "15Q2.txt", 100, 1, 200, 300) in rows(summary)
    drug_rows = rows(
        inputs.read_input(spark, str(tmp_path / "raw"), "drug"),
        "ingest_order primaryid",
    )
    assert [int(primaryid) for _, primaryid in drug_rows] == list(range(400))
    assert len(dict(drug_rows)) == 400
    assert read_stage(spark, str(tmp_path / "raw"))[QUARANTINE_TABLE].count() == 12


def test_incremental_ingest_matches_full_ingest(spark, tmp_path):
    def write_report_files(filename: str, ids: range, extra_columns: list[str]) -> None:
        for name in RAW_SCHEMAS:
            columns = get_required_columns(name) + extra_columns
            lines = [
                "$".join(columns),
                *["$".join([str(n)] * len(columns)) for n in ids],
            ]
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / filename).write_text(
                "\n".join([lines[0], "broken", *lines[1:], "broken"])
            )

    source = str(tmp_path)
    incremental_dir = f"{tmp_path}/stepwise"
    full_dir = f"{tmp_path}/together"
    write_report_files("15Q1.txt", range(3), [])
    ingest_report_files(spark, source, incremental_dir)
    write_report_files("15Q2.txt", range(3, 5), ["dose.amt", "line", "Filename"])
    assert set(
        rows(ingest_report_files(spark, source, incremental_dir), "filename")
    ) == {("15Q2.txt",)}
    assert ingest_report_files(spark, source, incremental_dir).isEmpty()
    ingest_report_files(spark, source, full_dir)

    for name, table in read_stage(spark, full_dir).items():
        assert rows(read_stage(spark, incremental_dir)[name]) == rows(table)
    drug = inputs.read_input(spark, incremental_dir, "drug")
    assert rows(drug, "ingest_order primaryid `dose.amt` line filename_13") == [
        *[(2 + n, str(n), None, None, None) for n in range(3)],
        *[(4 + n, *[str(n)] * 4) for n in range(3, 5)],
    ]
    write_report_files("15Q1.txt", range(4), [])
    with pytest.raises(inputs.InputError, match="another size: 15Q1.txt"):
        ingest_report_files(spark, source, incremental_dir)
