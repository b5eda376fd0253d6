"""Entry points that run the streaming jobs on source and output directories.

``source`` has one subdirectory per streamed table, such as ``source/demo``, where Parquet files arrive.
Without ``interval``, a job processes the data added since its last run and returns the current result.
"""

from pyspark.sql import DataFrame, SparkSession

from casebridge.options import STANDARD_OPTIONS, Options
from casebridge.plans.summaries import census
from casebridge.sources.report_index import ReportIndex
from casebridge.sources.target import CdmTarget
from casebridge.streaming import current, loading, monitors
from casebridge.streaming.feeds import MAX_BATCH_BYTES, read_feed


def stream_load_cdm(
    spark: SparkSession,
    source: str,
    output: str,
    static: str,
    options: Options = STANDARD_OPTIONS,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Convert each report in ``static`` and append it to the CDM once it appears in the retained-case feed."""
    retained = read_feed(spark, source, "unique_all_case", batch_bytes)
    report_index = ReportIndex(spark, static, f"{output}/static", loading.STATIC_TABLES)
    target = CdmTarget(spark, output)
    loading.start_cdm_load(
        retained, report_index, target, options, interval
    ).awaitTermination()
    return census(target.tables())


def stream_standardize_drug(
    spark: SparkSession,
    source: str,
    output: str,
    static: str,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update the standard drug table, using the curated tables in ``static``."""
    drug = read_feed(spark, source, "drug", batch_bytes)
    report_index = ReportIndex(spark, static, f"{output}/static", current.STATIC_TABLES)
    current.start_standard_drug(drug, report_index, output, interval).awaitTermination()
    return current.read_standard_drug(spark, output)


def stream_current_case_versions(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Track the current version of every case as initial and follow-up reports arrive."""
    demo = read_feed(spark, source, "demo", batch_bytes)
    current.start_case_versions(demo, output, interval).awaitTermination()
    return current.read_case_versions(spark, output)


def stream_drug_event_counts(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Count primary-suspect drug and reaction pairs from the raw feeds."""
    drug, reac = (
        read_feed(spark, source, name, batch_bytes) for name in ("drug", "reac")
    )
    monitors.start_drug_event_counts(drug, reac, output, interval).awaitTermination()
    return monitors.read_drug_event_counts(spark, output)


def stream_weekly_report_counts(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Count reports by receipt week and country, assigning late arrivals to their original week."""
    demo = read_feed(spark, source, "demo", batch_bytes)
    monitors.start_weekly_report_counts(demo, output, interval).awaitTermination()
    return monitors.read_weekly_report_counts(spark, output)
