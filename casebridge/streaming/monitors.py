"""Running counts over the raw feeds, for monitoring ahead of curation.

Structured Streaming doesn't support distinct counts, so each count deduplicates and then sums new rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    weekday,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from casebridge.functions.dates import is_plausible_date, partial_date
from casebridge.functions.text import normal_name
from casebridge.operators.relational import build_pushdown_filter, pair_join, union_all
from casebridge.operators.shaping import format_dates_as_strings
from casebridge.operators.standardize import REPORT_KEY
from casebridge.plans.batches import filter_by_reports
from casebridge.streaming.feeds import deduplicate_stream, start
from casebridge.streaming.upsert import UpsertTable
from casebridge.workspace import materialize

_WEEKLY_COUNT_KEY = ["week_start", "occr_country"]


def _combine_pairs(changes: DataFrame) -> DataFrame:
    return changes.groupBy("drug_name", "reaction").agg(
        F.sum("reports").alias("reports")
    )


def compute_new_pairs(new_names: DataFrame, existing_names: DataFrame) -> DataFrame:
    """Return the drug-reaction pairs each report gains when ``new_names`` is added to ``existing_names``.

    Both inputs have ``primaryid``, ``name`` and ``is_drug`` columns. Large reports use a tiled join.
    """

    def build_pairs(drugs: DataFrame, reactions: DataFrame) -> DataFrame:
        return pair_join(
            drugs.filter("is_drug").select(*REPORT_KEY, col("name").alias("drug_name")),
            reactions.filter("NOT is_drug").select(
                *REPORT_KEY, col("name").alias("reaction")
            ),
            REPORT_KEY,
        )

    return build_pairs(new_names, new_names.unionByName(existing_names)).unionByName(
        build_pairs(existing_names, new_names)
    )


def start_drug_event_counts(
    drug: DataFrame, reac: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count reports per primary suspect drug and reaction, no matter how late either row arrives.

    The only state is a persisted table of each report's distinct drug and reaction names. It is sorted
    by report, so a micro-batch scans little more than the key range of its own reports.
    """
    spark = drug.sparkSession
    keys = [*REPORT_KEY, "name", "is_drug"]
    counts_table = UpsertTable(spark, output, _combine_pairs)
    names_table = UpsertTable(
        spark, f"{output}/names", combine=lambda df: df.orderBy(*keys)
    )

    def extract_names(df: DataFrame, column: str, is_drug: bool) -> DataFrame:
        return (
            df.select(*REPORT_KEY, normal_name(col(column)), lit(is_drug))
            .toDF(*keys)
            .dropna()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_names = materialize(batch_df.distinct())
        existing_names = new_names.limit(0)
        if batch_id:
            # Read earlier batches only: a replayed batch may have already written its names.
            stored_names = names_table.read().filter(
                (col("batch") < batch_id)
                & build_pushdown_filter(new_names, *REPORT_KEY)
            )
            existing_names = materialize(
                filter_by_reports({"names": stored_names.select(*keys)}, new_names)[
                    "names"
                ]
            )
            new_names = materialize(new_names.join(existing_names, keys, "left_anti"))
        names_table.upsert(
            new_names.withColumn("batch", lit(batch_id).cast("long")), batch_id
        )
        pairs = compute_new_pairs(new_names, existing_names).select(
            "drug_name", "reaction", lit(1).alias("reports")
        )
        counts_table.upsert(pairs, batch_id)

    suspect_drugs = extract_names(
        drug.filter(col("role_cod") == "PS"), "drugname", True
    )
    return start(
        suspect_drugs.union(extract_names(reac, "pt", False)),
        process_batch,
        output,
        interval,
    )


def read_drug_event_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts that ``start_drug_event_counts`` writes to ``output``."""
    return UpsertTable(spark, output, _combine_pairs).read()


def _combine_weeks(changes: DataFrame) -> DataFrame:
    aggregations = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("reports", "expedited")
    ]
    return changes.groupBy(*_WEEKLY_COUNT_KEY).agg(*aggregations)


def _open_quarantine_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/quarantine", combine=lambda df: df)


def start_weekly_report_counts(
    demo: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count reports per week of receipt and country, and quarantine rows without a valid full date."""
    receipt_date = partial_date(col("fda_dt"))
    is_valid = (length("fda_dt") == 8) & is_plausible_date(receipt_date)
    with_week_df = demo.withColumn(
        "week_start", when(is_valid, date_sub(receipt_date, weekday(receipt_date)))
    )
    dated_df = with_week_df.filter(isnotnull("week_start"))

    def build_increments(reports: DataFrame, count_column: str) -> DataFrame:
        distinct_reports = deduplicate_stream(
            reports.select(*_WEEKLY_COUNT_KEY, *REPORT_KEY)
        )
        return distinct_reports.select(*_WEEKLY_COUNT_KEY, lit(1).alias(count_column))

    changes = union_all(
        [
            build_increments(dated_df, "reports"),
            build_increments(dated_df.filter(col("rept_cod") == "EXP"), "expedited"),
            with_week_df.filter(isnull("week_start")).select(
                struct(*demo.columns).alias("undated")
            ),
        ]
    )
    counts_table = UpsertTable(demo.sparkSession, output, _combine_weeks)
    quarantine_table = _open_quarantine_table(demo.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        undated_df = batch_df.filter(isnotnull("undated")).select("undated.*")
        quarantine_table.upsert(
            undated_df.withColumn("reason", lit("no valid fda_dt")), batch_id
        )
        counts_table.upsert(
            batch_df.filter(isnull("undated")).drop("undated"), batch_id
        )

    return start(changes, process_batch, output, interval)


def read_weekly_report_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts that ``start_weekly_report_counts`` writes to ``output``. Weeks start on Monday."""
    return format_dates_as_strings(UpsertTable(spark, output, _combine_weeks).read())


def read_undated_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows quarantined by ``start_weekly_report_counts``."""
    return _open_quarantine_table(spark, output).read()
