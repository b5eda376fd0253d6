"""Publish the standard and CDM tables to the catalog so they can be queried with SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct

from casebridge.operators.relational import aggregate_to_rows, union_all
from casebridge.plans.backfill import CUTOFF
from casebridge.plans.batches import split_by_receipt_date
from casebridge.plans.convert import run_etl
from casebridge.schemas import CDM_TABLES
from casebridge.sources.catalog import quote_identifier
from casebridge.sources.inputs import read_inputs
from casebridge.sources.tables import get_published_paths, get_stage_views
from casebridge.sources.target import CdmTarget
from casebridge.workspace import materialize, new_scratch_path

DEFAULT_DATABASE = "casebridge"


def _profile_columns(spark: SparkSession, database: str, name: str) -> DataFrame:
    def build_column_profile(column: str, data_type: str) -> Column:
        return struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(quote_identifier(column)).alias("filled"),
        )

    df = spark.sql(
        f"SELECT * FROM {quote_identifier(database)}.{quote_identifier(name)}"
    )
    return aggregate_to_rows(
        df, [build_column_profile(*column) for column in df.dtypes]
    )


def publish_tables(
    spark: SparkSession,
    source: str,
    database: str = DEFAULT_DATABASE,
    stages: str | None = None,
) -> DataFrame:
    """Register the tables of the CDM target at ``source`` in the catalog and profile their columns.

    Standard tables are included if they were persisted under ``stages`` (default: ``source``).
    Later conversions, merges and withdrawals keep the catalog entries up to date. Rerun this to
    register the tables in a session with a separate catalog; no data is converted or copied.
    """
    standard_path = f"{stages or source}/standard"
    CdmTarget.existing(spark, source).names.publish(database)
    get_stage_views(spark, standard_path).publish(database)
    table_names = [*get_published_paths(spark, standard_path), *CDM_TABLES]
    return union_all(_profile_columns(spark, database, name) for name in table_names)


def publish_tables_by_name(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str = DEFAULT_DATABASE,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Convert an archive in two batches, publishing and profiling the tables after each run."""
    target = CdmTarget(spark, output or new_scratch_path(spark, "cdm"))
    profiles = []
    for run_number, batch in enumerate(
        split_by_receipt_date(read_inputs(spark, source), cutoff), 1
    ):
        run_etl(batch, target, stages=target.path)
        profile_df = publish_tables(spark, target.path, database)
        profiles.append(
            materialize(profile_df.select(lit(run_number).alias("run"), "*"))
        )
    return union_all(profiles)
