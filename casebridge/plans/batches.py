"""Split the input tables into batches, keeping all rows of a report together."""

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from casebridge.operators.key_list import KeyList
from casebridge.operators.standardize import REPORT_KEY, get_latest_case_versions
from casebridge.sources.tables import LazyTables, OnceCache, Tables
from casebridge.workspace import materialize


def filter_by_reports(inputs: Tables, reports: DataFrame) -> Tables:
    """Filter each table to the report IDs in ``reports``."""
    report_keys = KeyList.of(reports, *REPORT_KEY)
    return LazyTables.of(inputs, lambda name: report_keys.keep(inputs[name]))


def build_report_batch(inputs: Tables, cases: DataFrame) -> Tables:
    """Build a batch of the reports in ``cases``, which also replaces the retained-case list."""
    return ChainMap({"unique_all_case": cases}, filter_by_reports(inputs, cases))


def build_latest_version_batch(inputs: Tables, condition: Column) -> Tables:
    """Build a batch of each case's latest version among the ``demo`` rows matching ``condition``."""
    return build_report_batch(
        inputs, materialize(get_latest_case_versions(inputs["demo"].filter(condition)))
    )


def is_received_before(cutoff: str) -> Column:
    """Return a predicate for rows with a non-null receipt date before ``cutoff`` (YYYYMMDD)."""
    return isnotnull("fda_dt") & (col("fda_dt") < cutoff)


def split_by_receipt_date(inputs: Tables, cutoff: str) -> tuple[Tables, Tables]:
    """Split the inputs into reports with any record received before ``cutoff`` and all other rows."""
    early_report_keys = KeyList.of(
        inputs["demo"].filter(is_received_before(cutoff)), *REPORT_KEY
    )
    splits = OnceCache.of(inputs, lambda name: early_report_keys.split(inputs[name]))
    return (
        LazyTables.of(inputs, lambda name: splits[name][0]),
        LazyTables.of(inputs, lambda name: splits[name][1]),
    )
