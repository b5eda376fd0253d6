"""Check the primary and foreign key constraints of a loaded CDM, which Parquet doesn't enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from casebridge.operators.edges import build_fact_index, join_edge_endpoints
from casebridge.operators.key_list import KeyList
from casebridge.operators.relational import (
    broadcast_if_small,
    anti_join,
    join_lookup,
    union_all,
)
from casebridge.plans.convert import convert
from casebridge.schemas import CDM_TABLES, EDGE_TABLE, PERSON_TABLES
from casebridge.sources.tables import Tables, overwrite_stage
from casebridge.sources.target import CdmTarget
from casebridge.workspace import run_in_parallel, materialize

# Maps each check to the tables it applies to.
CHECKS = {
    "repeated_key": [name for name in CDM_TABLES if name != EDGE_TABLE],
    "unknown_person": [name for name in PERSON_TABLES if name != "person"],
    "unknown_location": ["person"],
    "unknown_fact": [EDGE_TABLE],
    "cross_person": [EDGE_TABLE],
}


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct duplicate rows with their count in ``copies``, excluding each key's first row."""
    duplicate_keys_df = broadcast_if_small(
        materialize(df.groupBy(key).count().filter(col("count") > 1))
    )
    row_counts_df = (
        join_lookup(df, duplicate_keys_df, [key], "left_semi")
        .groupBy(*df.columns)
        .count()
    )
    row_struct = struct(*df.columns)
    first_rows_df = row_counts_df.groupBy(key).agg(F.min(row_struct).alias("first"))
    duplicate_count = col("count") - (row_struct == col("first")).cast("int")
    return (
        join_lookup(row_counts_df, first_rows_df, [key])
        .withColumn("copies", duplicate_count)
        .filter(col("copies") > 0)
    )


def _find_invalid_edges(cdm: Tables) -> DataFrame:
    grouped_facts = build_fact_index(cdm).groupBy("domain_concept_id", "fact_id")
    index_df = grouped_facts.agg(
        F.min("person_id").alias("person_id"), lit(True).alias("found")
    )
    failed_check = when(isnull("found_1") | isnull("found_2"), "unknown_fact").when(
        col("person_id_1") != col("person_id_2"), "cross_person"
    )
    return (
        join_edge_endpoints(cdm[EDGE_TABLE], index_df)
        .withColumn("check_name", failed_check)
        .dropna(subset="check_name")
    )


def integrity_violations(cdm: Tables) -> DataFrame:
    """Return each violating row as JSON, with its table, failed check and violation count (``copies``)."""

    def format_violations(
        name: str, df: DataFrame, check: str | None = None
    ) -> DataFrame:
        return df.select(
            lit(name).alias("table_name"),
            lit(check).alias("check_name") if check else "check_name",
            to_json(struct(*cdm[name].columns)).alias("row"),
            "copies" if "copies" in df.columns else lit(1).alias("copies"),
        )

    person_keys = KeyList.of(cdm["person"], "person_id")

    def find_table_violations(name: str) -> DataFrame:
        key = CDM_TABLES[name].id_column or "person_id"
        violations = [
            format_violations(
                name, _find_duplicate_keys(cdm[name], key), "repeated_key"
            )
        ]
        if name in CHECKS["unknown_person"]:
            _, orphaned_df = person_keys.split(cdm[name])
            violations.append(format_violations(name, orphaned_df, "unknown_person"))
        return union_all(violations)

    table_violations = run_in_parallel(
        cdm["person"].sparkSession, find_table_violations, CHECKS["repeated_key"]
    ).values()
    with_location_df = cdm["person"].dropna(subset="location_id")
    unknown_location_df = format_violations(
        "person",
        anti_join(with_location_df, cdm["location"], ["location_id"]),
        "unknown_location",
    )
    return union_all(
        [
            format_violations(EDGE_TABLE, _find_invalid_edges(cdm)),
            *table_violations,
            unknown_location_df,
        ]
    )


def summarize_integrity_checks(cdm: Tables, violations_df: DataFrame) -> DataFrame:
    """Count the checked rows and violations per table and check."""

    def count_checked_rows(name: str) -> DataFrame:
        check_names = lit([check for check, tables in CHECKS.items() if name in tables])
        row_count_df = cdm[name].agg(
            lit(name).alias("table_name"), count("*").alias("checked_rows")
        )
        return row_count_df.withColumn("check_name", explode(check_names))

    return (
        union_all([*map(count_checked_rows, CDM_TABLES), violations_df])
        .groupBy("table_name", "check_name")
        .agg(
            F.sum("checked_rows").alias("checked_rows"),
            coalesce(F.sum("copies"), lit(0)).alias("violations"),
        )
    )


def cdm_integrity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Check key constraints, write the violating rows and return a summary.

    ``source`` is either a loaded target or a set of inputs, which are converted first.
    """
    target = CdmTarget(spark, source)
    cdm = target.tables() if target.loads() else convert(spark, source)
    violations_df = overwrite_stage(
        integrity_violations(cdm), output, "integrity_violations"
    )
    return summarize_integrity_checks(cdm, violations_df)
