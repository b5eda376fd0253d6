"""Measure the impact of each optional correction to the standard rules before enabling it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, greatest, lit, struct

from casebridge.operators import cleaning, imputation
from casebridge.operators.relational import (
    join_lookup,
    prevent_broadcast,
    aggregate_to_rows,
    union_all,
)
from casebridge.options import STANDARD_OPTIONS, Options
from casebridge.plans.standardize import standard_tables
from casebridge.sources.inputs import read_inputs
from casebridge.sources.tables import Tables, write_stage
from casebridge.workspace import run_in_parallel, materialize


def _derive_report_values(standard: Tables, options: Options) -> DataFrame:
    demo_df = imputation.with_event_date(
        cleaning.map_gender(standard["standard_demo"]), options
    )
    imputed_df = cleaning.impute_birth_year(demo_df, options.keep_2020s_dates)
    return imputed_df.select(
        "ingest_order", "gender_concept_id", "year_of_birth", "event_date"
    )


def _derive_drug_line_values(standard: Tables, options: Options) -> DataFrame:
    drug_df = cleaning.map_route(standard["standard_drug"], options.ignore_route_case)
    periods_df = imputation.build_exposure_periods(standard["standard_ther"], options)
    joined_df = join_lookup(
        cleaning.derive_source_key(drug_df, "drug_seq"), periods_df, options.line_keys
    )
    return joined_df.select(
        "ingest_order", "route_concept_id", "start_date", "end_date", "days_supply"
    )


# Maps each correction to the function that derives the values it can affect.
_VALUE_BUILDERS = {
    "fill_missing_only": _derive_report_values,
    "keep_2020s_dates": _derive_report_values,
    "repair_all_event_dates": _derive_report_values,
    "convert_day_unit": _derive_drug_line_values,
    "null_negative_supply": _derive_drug_line_values,
    "ignore_route_case": _derive_drug_line_values,
    "join_on_key_pair": _derive_drug_line_values,
}


def _diff_values(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    def count_changes(field: str) -> Column:
        old = col(f"before.{field}")
        new = col(f"after.{field}")
        return struct(
            lit(field).alias("field_name"),
            count_if(old.isNull() & new.isNotNull()).alias("filled"),
            count_if(old != new).alias("changed"),
            count_if(old.isNotNull() & new.isNull()).alias("erased"),
        )

    joined_df = (
        prevent_broadcast(before_df)
        .alias("before")
        .join(after_df.alias("after"), "ingest_order")
    )
    counts_df = aggregate_to_rows(joined_df, map(count_changes, before_df.columns[1:]))
    return counts_df.filter(greatest("filled", "changed", "erased") > 0)


def correction_impact(spark: SparkSession, source: str) -> DataFrame:
    """Count the converted values that each correction would fill, change or set to null in isolation."""
    inputs = read_inputs(spark, source)
    table_names = ["standard_demo", "standard_drug", "standard_ther"]
    persisted_tables = write_stage(
        spark, standard_tables(inputs, together=True), None, table_names
    )
    baselines = run_in_parallel(
        spark,
        lambda builder: materialize(builder(persisted_tables, STANDARD_OPTIONS)),
        set(_VALUE_BUILDERS.values()),
    )

    def measure_impact(correction: str) -> DataFrame:
        builder = _VALUE_BUILDERS[correction]
        options = Options(**{correction: True})
        standard = (
            standard_tables(inputs, options)
            if options.fill_missing_only
            else persisted_tables
        )
        diff_df = _diff_values(baselines[builder], builder(standard, options))
        return diff_df.select(lit(correction).alias("correction"), "*")

    return union_all(run_in_parallel(spark, measure_impact, _VALUE_BUILDERS).values())
