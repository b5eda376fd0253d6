"""Incrementally ingest the quarterly text files into the six raw tables, ahead of stage one."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, length, lit

from casebridge.operators.relational import union_all
from casebridge.schemas import RAW_SCHEMAS
from casebridge.sources.inputs import InputError
from casebridge.sources.report_files import (
    get_required_columns,
    list_deliveries,
    read_report_files,
)
from casebridge.sources.tables import (
    Tables,
    get_published_paths,
    read_stage,
    write_stage,
)
from casebridge.workspace import run_in_parallel

QUARANTINE_TABLE = "broken_lines"
INGESTED_FILES_TABLE = "ingested_files"


def _get_accepted_line_metrics(df: DataFrame, name: str) -> DataFrame:
    columns = get_required_columns(name)
    return df.select(
        lit(name).alias("table_name"),
        "filename",
        lit(1).alias("accepted"),
        reduce(add, [isnull(column).cast("int") for column in columns]).alias(
            "null_fields"
        ),
        length(concat_ws("", *columns)).alias("characters"),
    )


def _find_ingested_deliveries(
    delivered_df: DataFrame, ingested_df: DataFrame
) -> list[str]:
    """Return the names of already ingested quarterly files, raising if any has changed size."""
    matched_df = delivered_df.join(ingested_df, ["table_name", "filename"])
    matches = matched_df.select(
        "filename", delivered_df["bytes"] == ingested_df["bytes"]
    ).collect()
    if changed_files := sorted(
        filename for filename, is_same_size in matches if not is_same_size
    ):
        raise InputError(
            f"Already ingested, but with another size: {', '.join(changed_files)}"
        )
    return [filename for filename, _ in matches]


def _read_new_rows(
    spark: SparkSession, folder: str, name: str, stored: Tables
) -> dict[str, DataFrame]:
    """Read new files and return the rows to append to table ``name``, the quarantine and the file log."""
    delivered_df = list_deliveries(spark, folder).withColumn("table_name", lit(name))
    ingested_files, last_ingest_order = [], 0
    if name in stored:
        ingested_files = _find_ingested_deliveries(
            delivered_df, stored[INGESTED_FILES_TABLE]
        )
        quarantined_df = stored[QUARANTINE_TABLE].filter(col("table_name") == name)
        last_ingest_order = stored[name].count() + quarantined_df.count()
    accepted_df, malformed_df = read_report_files(
        spark, folder, name, ingested_files, last_ingest_order
    )
    return {
        name: accepted_df,
        QUARANTINE_TABLE: malformed_df.withColumn("table_name", lit(name)),
        INGESTED_FILES_TABLE: delivered_df.filter(
            ~col("filename").isin(ingested_files)
        ),
    }


def ingest_report_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest new files from ``source/demo``, ``source/drug``, etc. and return per-file line metrics.

    Rows are appended atomically to the raw tables in ``output``, where the conversion can read them.
    Already ingested files are skipped, and ``ingest_order`` continues from the existing lines. Lines with
    the wrong number of fields are quarantined in ``broken_lines`` with their filename and raw text.
    """
    stored = (
        read_stage(spark, output)
        if output and get_published_paths(spark, output)
        else {}
    )
    parsed = run_in_parallel(
        spark,
        lambda name: _read_new_rows(spark, f"{source}/{name}", name, stored),
        RAW_SCHEMAS,
    )
    tables = {
        table: union_all(
            new_rows[table] for new_rows in parsed.values() if table in new_rows
        )
        for table in [*RAW_SCHEMAS, QUARANTINE_TABLE, INGESTED_FILES_TABLE]
    }
    appended = write_stage(spark, tables, output, append=True)

    rejected_df = appended[QUARANTINE_TABLE].select(
        "table_name", "filename", lit(1).alias("rejected")
    )
    metrics_df = union_all(
        [
            rejected_df,
            *[_get_accepted_line_metrics(appended[name], name) for name in RAW_SCHEMAS],
        ]
    )
    metric_cols = ["accepted", "rejected", "null_fields", "characters"]
    totals = [coalesce(F.sum(metric), lit(0)).alias(metric) for metric in metric_cols]
    return metrics_df.groupBy("table_name", "filename").agg(*totals)
