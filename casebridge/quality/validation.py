"""Count missing and malformed input values, which a conversion would silently treat as null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, struct

from casebridge.functions.dates import partial_date
from casebridge.functions.text import DIGITS_PATTERN, DECIMAL_PATTERN, is_full_match
from casebridge.operators.relational import aggregate_to_rows, union_all
from casebridge.schemas import INPUT_SCHEMAS
from casebridge.sources.inputs import read_inputs
from casebridge.sources.tables import overwrite_stage
from casebridge.workspace import run_in_parallel


def is_well_formed(name: str) -> Column:
    """Check whether a non-null value matches the format implied by its column name."""
    value = col(name)
    if name in ("primaryid", "caseid", "caseversion") or name.endswith("drug_seq"):
        return is_full_match(value, DIGITS_PATTERN)
    if name.endswith("_dt"):
        return partial_date(value).isNotNull()
    if name in ("age", "wt", "dur"):
        return is_full_match(value, DECIMAL_PATTERN)
    if name.endswith("_concept_id"):
        return value > 0
    return lit(True)


def validate_table(df: DataFrame, name: str) -> DataFrame:
    """Count the rows, nulls and malformed values of each schema column in a single scan."""
    column_metrics = [
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
            count_if(isnotnull(column) & ~is_well_formed(column)).alias(
                "malformed_count"
            ),
        )
        for column in INPUT_SCHEMAS[name].names
    ]
    return aggregate_to_rows(df, column_metrics)


def validate_input_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate all twelve inputs against their schemas and write a data quality report."""
    inputs = read_inputs(spark, source)
    results = run_in_parallel(
        spark, lambda name: validate_table(inputs[name], name), inputs
    )
    return overwrite_stage(union_all(results.values()), output, "input_validation")
