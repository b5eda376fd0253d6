"""Maintain the latest state of each drug line and case, regardless of the order deliveries arrive in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from casebridge.functions.keys import parse_case_version
from casebridge.operators.standardize import RetainedCases, dedup_drug, standard_drug
from casebridge.plans.batches import filter_by_reports
from casebridge.sources.report_index import ReportIndex
from casebridge.streaming.feeds import deduplicate_stream, start
from casebridge.streaming.upsert import UpsertTable

STATIC_TABLES = ("unique_all_case", "standard_combined_drug_mapping")


def start_standard_drug(
    drug: DataFrame, static: ReportIndex, output: str, interval: str | None = None
) -> StreamingQuery:
    """Standardize a stream of drug rows against the static retained cases and drug mapping.

    The output table is the only state: for each drug line, the row with the highest ``ingest_order`` is
    kept. Each micro-batch reads only the static table buckets that contain its reports.
    """
    table = UpsertTable(drug.sparkSession, output, dedup_drug)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        lookup_tables = filter_by_reports(static.around(batch_df), batch_df)
        cases, mapping = (lookup_tables[name] for name in STATIC_TABLES)
        table.upsert(
            standard_drug(batch_df, RetainedCases.of(cases), mapping), batch_id
        )

    return start(drug, upsert_batch, output, interval)


def read_standard_drug(spark: SparkSession, output: str) -> DataFrame:
    """Read the standard drug table that ``start_standard_drug`` maintains in ``output``."""
    return UpsertTable(spark, output, dedup_drug).read()


def _combine_cases(changes: DataFrame) -> DataFrame:
    return changes.groupBy("caseid").agg(
        F.max("current").alias("current"),
        F.sum("reports").alias("reports"),
        F.sum("deliveries").alias("deliveries"),
    )


def start_case_versions(
    demo: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track each case's highest version, and count its reports and deliveries.

    State is keyed by report instead of holding a set per case, so the state per key stays bounded.
    """
    version = parse_case_version(col("caseversion")).alias("current_version")
    current = struct(version, "ingest_order", "primaryid", "fda_dt", "filename")
    deliveries = demo.select(
        "caseid", current.alias("current"), lit(1).alias("deliveries")
    )
    new_reports = deduplicate_stream(demo.select("caseid", "primaryid"))
    changes = deliveries.unionByName(
        new_reports.select("caseid", lit(1).alias("reports")), allowMissingColumns=True
    )
    table = UpsertTable(demo.sparkSession, output, _combine_cases)
    return start(changes, table.upsert, output, interval)


def read_case_versions(spark: SparkSession, output: str) -> DataFrame:
    """Read the case table that ``start_case_versions`` maintains in ``output``."""
    current_cols = [
        f"current.{name}"
        for name in ("primaryid", "current_version", "fda_dt", "filename")
    ]
    cases = UpsertTable(spark, output, _combine_cases).read()
    return cases.select("caseid", *current_cols, "reports", "deliveries")
