"""Report volume by receipt year and report source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from casebridge.functions.dates import FULL_DATE_PATTERN
from casebridge.functions.text import is_full_match, normal_name
from casebridge.operators.standardize import REPORT_KEY, dedup_retained_reports
from casebridge.sources.inputs import read_inputs

TOTAL_LABEL = "all"


def report_volume_by_source(spark: SparkSession, source: str) -> DataFrame:
    """Count retained reports by receipt year and source; totals count each report once."""
    inputs = read_inputs(spark, source)
    receipt_date = col("fda_dt")
    year = when(
        is_full_match(receipt_date, FULL_DATE_PATTERN), receipt_date.substr(1, 4)
    ).otherwise("unknown")
    reports = dedup_retained_reports(inputs["demo"], inputs["unique_all_case"])
    source_codes = inputs["rpsr"].select(
        *REPORT_KEY, normal_name(col("rpsr_cod")).alias("source_code")
    )
    return (
        reports.join(source_codes.dropna().distinct(), REPORT_KEY, "left")
        .fillna("none", "source_code")
        .unionByName(reports.withColumn("source_code", lit(TOTAL_LABEL)))
        .withColumn("receipt_year", explode(array(year, lit(TOTAL_LABEL))))
        .groupBy("receipt_year", "source_code")
        .agg(
            count("*").alias("reports"),
            count_if(col("rept_cod") == "EXP").alias("expedited"),
        )
    )
