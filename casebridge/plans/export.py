"""Export a loaded CDM for file-based tools and relational databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from casebridge.operators.relational import union_all
from casebridge.sources.target import CdmTarget
from casebridge.workspace import run_in_parallel

# CSV dialect for bulk loaders: doubled quotes, unquoted nulls, quoted empty strings, no trimming.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_cdm(
    spark: SparkSession, source: str, output: str, file_format: str = "csv"
) -> DataFrame:
    """Export the current tables of the target at ``source`` to new directories and return row counts."""
    tables = CdmTarget.existing(spark, source).tables()
    write_options = _CSV_OPTIONS if file_format == "csv" else {}

    def export_table(name: str) -> DataFrame:
        tables[name].drop("batch").write.save(
            f"{output}/{name}", file_format, **write_options
        )
        return tables[name].agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )

    return union_all(run_in_parallel(spark, export_table, tables).values())
