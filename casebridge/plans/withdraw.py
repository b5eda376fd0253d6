"""Delete cases withdrawn by the regulator from a loaded CDM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from casebridge.operators.cleaning import derive_person_key
from casebridge.plans.convert import convert
from casebridge.plans.load import remove_persons
from casebridge.plans.summaries import census
from casebridge.sources.inputs import read_input
from casebridge.sources.tables import get_published_paths, read_stage, write_stage
from casebridge.sources.target import CdmTarget
from casebridge.workspace import new_scratch_path

DELETED_CASES_TABLE = "deleted_cases"


def read_invalid_withdrawals(target: CdmTarget) -> DataFrame:
    """Read all withdrawal records quarantined for an invalid ``caseid``, with their source file."""
    return read_stage(target.spark, f"{target.path}/quarantine")[DELETED_CASES_TABLE]


def withdraw_cases(target: CdmTarget, deleted_cases: DataFrame) -> DataFrame:
    """Delete the listed cases with their facts and edges, and return deleted and remaining row counts.

    ``caseid`` is parsed as a number, so leading zeros are ignored; records that fail to parse are
    quarantined. Locations and all other rows are preserved with their IDs. Unknown cases and
    duplicate entries have no effect, and reapplying a list is idempotent.
    """
    spark = target.spark
    quarantine_path = f"{target.path}/quarantine"
    withdrawals_df = derive_person_key(deleted_cases)
    invalid_df = withdrawals_df.filter(isnull("person_id")).select(
        "caseid", "filename", lit("caseid is not a number").alias("reason")
    )
    if get_published_paths(spark, quarantine_path):
        invalid_df = invalid_df.exceptAll(read_invalid_withdrawals(target))
    write_stage(spark, {DELETED_CASES_TABLE: invalid_df}, quarantine_path, append=True)

    join_keys = ["table_name", "concept_id"]
    before_df = census(remove_persons(target, withdrawals_df)).select(
        *join_keys, col("row_count").alias("before")
    )
    counts_df = before_df.join(census(target.tables()), join_keys, "left").fillna(0)
    removed_rows = (col("before") - col("row_count")).alias("removed_rows")
    return counts_df.select(
        *join_keys, removed_rows, "row_count", "persons", "undated", "latest_date"
    )


def withdraw_deleted_cases(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the cases listed in the ``deleted_cases`` table of ``source`` from a loaded CDM.

    If ``target`` is omitted, do a dry run against a temporary conversion of ``source``.
    """
    if target is None:
        target = new_scratch_path(spark, "cdm")
        convert(spark, source, target)
    return withdraw_cases(
        CdmTarget.existing(spark, target),
        read_input(spark, source, DELETED_CASES_TABLE),
    )
