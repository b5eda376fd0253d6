"""Read the six raw and six curated input tables and validate them against their declared schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casebridge.operators.shaping import widen_text_columns
from casebridge.schemas import (
    CURATED_SCHEMAS,
    AUXILIARY_SCHEMAS,
    INPUT_SCHEMAS,
    RAW_SCHEMAS,
)
from casebridge.sources.catalog import quote_identifier
from casebridge.sources.filesystem import exists
from casebridge.sources.tables import LazyTables, Tables, get_published_paths, read_runs


class InputError(ValueError):
    """Raised when an input table is missing or doesn't match its declared schema."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` against the schema of table ``name`` and order declared columns before extras."""
    actual_types = dict(df.dtypes)
    schema = (INPUT_SCHEMAS | AUXILIARY_SCHEMAS)[name]
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"column {column} is missing"
        for column in expected_types
        if column not in actual_types
    ]
    errors += [
        f"column {column} is {actual_types[column]}, not {dtype}"
        for column, dtype in expected_types.items()
        if actual_types.get(column, dtype) != dtype
    ]
    if errors:
        raise InputError(f"Table {name}: {'; '.join(errors)}")
    return df.select(
        *expected_types,
        *[
            quote_identifier(column)
            for column in actual_types
            if column not in expected_types
        ],
    )


def find_table(spark: SparkSession, source: str, name: str) -> str | None:
    """Return the path of table ``name`` in the directory ``source``, or None if it doesn't exist."""
    if ingested_path := get_published_paths(spark, source).get(name):
        return ingested_path
    candidate_paths = (
        f"{source}/{name}{suffix}" for suffix in (".parquet", "", ".orc")
    )
    return next((path for path in candidate_paths if exists(spark, path)), None)


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an ingested table from ``source``, falling back to ``name.parquet``, ``name`` or ``name.orc``.

    The stored schema is read and then validated, because applying the declared schema on read would
    silently fill missing columns with nulls.
    """
    path = find_table(spark, source, name)
    if path is None:
        raise InputError(f"Table {name} is missing from {source}")
    df = spark.read.orc(path) if path.endswith(".orc") else read_runs(spark, path)
    return check_schema(df, name)


def scan_raw_tables(spark: SparkSession, source: str) -> Tables:
    """Lazily read the six raw tables provided by the regulator."""
    return LazyTables.of(RAW_SCHEMAS, partial(read_input, spark, source))


def scan_curated_tables(spark: SparkSession, source: str) -> Tables:
    """Lazily read the six curated tables produced by case deduplication and concept mapping."""
    return LazyTables.of(CURATED_SCHEMAS, partial(read_input, spark, source))


def read_inputs(
    spark: SparkSession, source: str, curated_source: str | None = None
) -> Tables:
    """Lazily read all twelve input tables, taking the curated ones from ``curated_source`` if given."""
    raw = scan_raw_tables(spark, source)
    curated = scan_curated_tables(spark, curated_source or source)
    return LazyTables.of(
        INPUT_SCHEMAS, lambda name: raw[name] if name in raw else curated[name]
    )


def read_catalog_inputs(spark: SparkSession, database: str) -> Tables:
    """Lazily read all twelve input tables from a database in any catalog available to the session."""

    def read_catalog_table(name: str) -> DataFrame:
        df = check_schema(spark.table(f"{database}.{name}"), name)
        return widen_text_columns(
            df, [c for c, dtype in df.dtypes if dtype == "string"]
        )

    return LazyTables.of(INPUT_SCHEMAS, read_catalog_table)
