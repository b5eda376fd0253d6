"""Shared fixtures for the Spark session and test inputs."""

import os
from pathlib import Path

import pyarrow.parquet
import pytest

from casebridge.plans.load import append_batch
from casebridge.plans.stage import stage_batch
from casebridge.schemas import AUXILIARY_SCHEMAS
from casebridge.session import build_session
from casebridge.sources.inputs import read_inputs
from casebridge.sources.target import CdmTarget
from tests.odd_reports import generate_edge_case_reports
from tests.support import make_records, write_inputs
from tests.worked_example import build_example_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests plan thousands of tiny jobs, which run fastest with only the JVM's C1 compiler.
    jvm_options = "-Xmx6g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
    os.environ.setdefault("_JAVA_OPTIONS", jvm_options)
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def reports(data_dir, tmp_path_factory) -> str:
    """Input directory with the smallest realistic dataset plus edge-case reports."""
    tables = generate_edge_case_reports() | {name: [] for name in AUXILIARY_SCHEMAS}
    for name, records in tables.items():
        records += pyarrow.parquet.read_table(
            data_dir / f"sf0.001/{name}.parquet"
        ).to_pylist()
    return write_inputs(tmp_path_factory.mktemp("reports"), **tables)


@pytest.fixture(scope="session")
def example(tmp_path_factory) -> str:
    """Input directory with three cases that are small enough to convert by hand."""
    return write_inputs(tmp_path_factory.mktemp("example"), **build_example_inputs())


@pytest.fixture(scope="session")
def no_reports(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def staged(spark, tmp_path_factory) -> dict[str, str]:
    """Staging directories for the example, a copy with different ids, and a follow-up to one case."""
    other_inputs = build_example_inputs("9")
    other_inputs["standard_case_indication"] += make_records(
        "primaryid indi_drug_seq", ("93001", "1")
    )
    followup_inputs = {
        "demo": make_records(
            "primaryid caseid sex occr_country", ("1003", "100", "F", "FR")
        ),
        "unique_all_case": make_records("primaryid caseid", ("1003", "100")),
        "drug": make_records(
            "primaryid caseid drug_seq drugname", ("1003", "100", "1", "NEW")
        ),
    }
    staging_dirs = {}
    for name, tables in {
        "first": build_example_inputs(),
        "others": other_inputs,
        "followup": followup_inputs,
    }.items():
        batch_dir = tmp_path_factory.mktemp(name)
        inputs = read_inputs(spark, write_inputs(batch_dir / "inputs", **tables))
        staging_dirs[name] = stage_batch(spark, inputs, str(batch_dir))
    return staging_dirs


@pytest.fixture
def target(spark, staged, tmp_path) -> CdmTarget:
    """A CDM target preloaded with the example batch."""
    cdm_target = CdmTarget(spark, str(tmp_path / "cdm"))
    append_batch(cdm_target, staged["first"])
    return cdm_target
