"""Stage one: transform the twelve inputs into seven deduplicated, concept-mapped standard tables."""

from pyspark.sql import DataFrame, SparkSession

from casebridge.operators import standardize
from casebridge.operators.relational import sort_for_compression
from casebridge.options import STANDARD_OPTIONS, Options
from casebridge.plans.summaries import standard_summary
from casebridge.sources.inputs import read_inputs
from casebridge.sources.tables import LazyTables, Tables, overwrite_stage, write_stage


def standard_tables(
    inputs: Tables, options: Options = STANDARD_OPTIONS, together: bool = False
) -> Tables:
    """Lazily build the seven standard tables, which are independent of each other.

    Set ``together`` if the tables will be computed together. The retained-case list is then computed
    once, eagerly, and shared. The term columns will also be shuffled in that case, so the reaction
    and indication inputs are sorted to compress well.
    """
    shared_cases = (
        standardize.RetainedCases.of(inputs["unique_all_case"]) if together else None
    )

    def get_retained_cases() -> standardize.Cases:
        return shared_cases or inputs["unique_all_case"]

    def get_coded_input(name: str, term_column: str) -> DataFrame:
        return (
            sort_for_compression(inputs[name], term_column)
            if together
            else inputs[name]
        )

    return LazyTables(
        standard_demo=lambda: standardize.standard_demo(
            inputs["demo"],
            get_retained_cases(),
            inputs["unique_all_casedemo"],
            options.fill_missing_only,
        ),
        standard_drug=lambda: standardize.standard_drug(
            inputs["drug"],
            get_retained_cases(),
            inputs["standard_combined_drug_mapping"],
        ),
        standard_reac=lambda: standardize.build_standard_reac(
            get_coded_input("standard_case_outcome", "pt"), inputs["reac"]
        ),
        standard_outc=lambda: standardize.build_standard_outc(
            inputs["standard_case_outcome_category"], get_retained_cases()
        ),
        standard_rpsr=lambda: standardize.build_standard_rpsr(
            inputs["rpsr"], get_retained_cases()
        ),
        standard_ther=lambda: standardize.standard_ther(
            inputs["ther"], get_retained_cases()
        ),
        standard_indi=lambda: standardize.build_standard_indi(
            get_coded_input("standard_case_indication", "indi_pt"), inputs["indi"]
        ),
    )


def standardize_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: Options = STANDARD_OPTIONS,
) -> DataFrame:
    """Write all seven standard tables and return the row, report and case counts of each."""
    inputs = read_inputs(spark, source)
    persisted_tables = write_stage(
        spark, standard_tables(inputs, options, together=True), output
    )
    return standard_summary(persisted_tables, inputs["unique_all_case"])


def _write_standard_table(
    spark: SparkSession, source: str, output: str | None, name: str
) -> DataFrame:
    return overwrite_stage(
        standard_tables(read_inputs(spark, source))[name], output, name
    )


def standardize_demo(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the latest record for each retained report, with curated demographics applied."""
    return _write_standard_table(spark, source, output, "standard_demo")


def standardize_drug(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the latest record for each retained drug line, with its drug concept."""
    return _write_standard_table(spark, source, output, "standard_drug")


def standardize_reac(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the coded reactions, with the case ID and source file of their report."""
    return _write_standard_table(spark, source, output, "standard_reac")


def standardize_outc(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the patient outcomes, such as death or hospitalization, with their case ID."""
    return _write_standard_table(spark, source, output, "standard_outc")


def standardize_rpsr(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the report sources of retained reports."""
    return _write_standard_table(spark, source, output, "standard_rpsr")


def standardize_ther(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the therapy episodes of retained reports."""
    return _write_standard_table(spark, source, output, "standard_ther")


def standardize_indi(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the coded indications, with the case ID and source file of their report."""
    return _write_standard_table(spark, source, output, "standard_indi")
