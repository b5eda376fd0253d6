"""Audit stage one for dropped rows, overwritten values and ambiguous join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from casebridge.operators import standardize
from casebridge.operators.cleaning import derive_source_key
from casebridge.operators.relational import join_lookup, union_all
from casebridge.operators.standardize import DRUG_LINE_KEY, REPORT_KEY
from casebridge.sources.inputs import read_inputs

# Maps each table filtered in stage one to its deduplication function, if it has one.
_DEDUP_FUNCTIONS = {
    "demo": standardize.dedup_demo,
    "drug": standardize.dedup_drug,
    "ther": None,
    "rpsr": None,
}

# Maps each stage-one lookup table to its (join keys, value columns).
_LOOKUPS = {
    "unique_all_casedemo": (REPORT_KEY, standardize.CURATED_DEMOGRAPHIC_COLUMNS),
    "reac": (REPORT_KEY, standardize.REACTION_DETAIL_COLUMNS),
    "indi": (REPORT_KEY, standardize.INDICATION_DETAIL_COLUMNS),
    "unique_all_case": (REPORT_KEY, ["caseid"]),
    "standard_combined_drug_mapping": (DRUG_LINE_KEY, ["standard_concept_id"]),
}


def standardization_attrition(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile row counts per input file: not retained, superseded by a later record, or kept."""
    inputs = read_inputs(spark, source)
    retained_keys_df = (
        inputs["unique_all_case"]
        .select(*REPORT_KEY)
        .distinct()
        .withColumn("listed", lit(True))
    )

    def count_by_file(df: DataFrame, name: str, **count_columns: str) -> DataFrame:
        grouped = join_lookup(df, retained_keys_df, REPORT_KEY).groupBy(
            lit(name).alias("table_name"), "filename"
        )
        return grouped.agg(
            *[count(column).alias(alias) for alias, column in count_columns.items()]
        )

    count_dfs = []
    for name, dedup in _DEDUP_FUNCTIONS.items():
        if dedup:
            count_dfs.append(
                count_by_file(inputs[name], name, input_rows="*", retained="listed")
            )
            count_dfs.append(count_by_file(dedup(inputs[name]), name, kept="listed"))
        else:
            count_dfs.append(
                count_by_file(
                    inputs[name], name, input_rows="*", retained="listed", kept="listed"
                )
            )
    input_count, retained_count, output_count = (
        F.sum(column) for column in ("input_rows", "retained", "kept")
    )
    return (
        union_all(count_dfs)
        .fillna(0)
        .groupBy("table_name", "filename")
        .agg(
            input_count.alias("input_rows"),
            (input_count - retained_count).alias("not_retained"),
            (retained_count - output_count).alias("superseded"),
            output_count.alias("kept"),
        )
    )


def ambiguous_lookups(spark: SparkSession, source: str) -> DataFrame:
    """List lookup keys with conflicting values, such as combination products that lose an ingredient."""
    inputs = read_inputs(spark, source)

    def find_conflicts(
        name: str, join_keys: list[str], value_columns: list[str]
    ) -> DataFrame:
        # A single-column lookup ignores nulls, whereas a null in a struct is copied like any other value.
        lookup_value = (
            struct(*value_columns) if len(value_columns) > 1 else col(value_columns[0])
        )
        return (
            inputs[name]
            .dropna(subset=join_keys)
            .groupBy(lit(name).alias("source_table"), *join_keys)
            .agg(
                count_distinct(lookup_value).alias("candidates"),
                count("*").alias("row_count"),
            )
            .filter(col("candidates") > 1)
        )

    conflicts_df = union_all(
        find_conflicts(name, *columns) for name, columns in _LOOKUPS.items()
    )
    return conflicts_df.select(
        "source_table", *DRUG_LINE_KEY, "candidates", "row_count"
    )


def _classify_overlay_effect(field: str) -> Column:
    reported = col(field)
    curated = col("curated")[field]
    effect = (
        when(col("curated").isNull(), "unmatched")
        .when(reported.eqNullSafe(curated), "same")
        .when(reported.isNull(), "filled")
        .when(curated.isNull(), "erased")
        .otherwise("changed")
    )
    return struct(lit(field).alias("field_name"), effect.alias("effect"))


def demographic_overlay_changes(spark: SparkSession, source: str) -> DataFrame:
    """Count how often the curated demographics fill, change or null out a reported value."""
    inputs = read_inputs(spark, source)
    reports_df = standardize.dedup_retained_reports(
        inputs["demo"], inputs["unique_all_case"]
    )
    effects = array(
        *map(_classify_overlay_effect, standardize.CURATED_DEMOGRAPHIC_COLUMNS)
    )
    return (
        standardize.attach_curated_demographics(
            reports_df, inputs["unique_all_casedemo"]
        )
        .select("filename", inline(effects))
        .groupBy("filename", "field_name", "effect")
        .agg(count("*").alias("reports"))
    )


def source_key_collisions(spark: SparkSession, source: str) -> DataFrame:
    """List drug lines whose ``line_key`` collides across reports, causing mismatched dates and edges."""
    inputs = read_inputs(spark, source)

    def select_line_keys(name: str, sequence_column: str) -> DataFrame:
        return inputs[name].select(*REPORT_KEY, col(sequence_column).alias("line_seq"))

    raw_df = select_line_keys("drug", "drug_seq").union(
        select_line_keys("ther", "dsg_drug_seq")
    )
    retained_df = standardize.filter_retained_cases(raw_df, inputs["unique_all_case"])
    distinct_df = retained_df.union(
        select_line_keys("standard_case_indication", "indi_drug_seq")
    ).distinct()
    lines_df = derive_source_key(distinct_df, "line_seq").dropna()
    report_counts_df = lines_df.groupBy("line_key").agg(
        count_distinct(*REPORT_KEY).alias("reports")
    )
    return join_lookup(
        lines_df, report_counts_df.filter(col("reports") > 1), ["line_key"], "inner"
    )
