"""Tests for the command-line interface."""

import pytest

from casebridge import cli
from tests.support import rows


def test_correct_option_is_passed_to_job(spark, example, tmp_path):
    result_path = str(tmp_path / "routes")
    cli.main(
        [
            "map_route",
            example,
            "--correct",
            "ignore_route_case",
            "--result",
            result_path,
        ]
    )
    assert ("oral", 4128794) in rows(
        spark.read.parquet(result_path), "route route_concept_id"
    )


def test_pipeline_stages_run_as_separate_commands(spark, example, tmp_path, capsys):
    standard_dir, staging_dir, cdm_dir = (
        str(tmp_path / name) for name in ("standard", "staging", "cdm")
    )
    cli.main(["standardize_reports", example, "--output", standard_dir])
    cli.main(["stage_standard_tables", standard_dir, "--output", staging_dir])
    cli.main(["load_staged_batch", staging_dir, "--output", cdm_dir])
    capsys.readouterr()
    cli.main(["top_indications_per_drug", cdm_dir, "--places", "1"])
    assert "|901|501|1|1.0|1|" in capsys.readouterr().out.replace(" ", "")
