"""Test helpers for building small inputs and comparing results with reference SQL."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casebridge.schemas import AUXILIARY_SCHEMAS, INPUT_SCHEMAS

SCHEMAS = INPUT_SCHEMAS | AUXILIARY_SCHEMAS


def make_df(spark: SparkSession, schema: str, data: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in data]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct))
    )


def make_records(columns: str, *data: Sequence) -> list[dict]:
    """Convert tuples to dicts keyed by column name; short tuples leave trailing columns null."""
    return [dict(zip(columns.split(), row)) for row in data]


def write_table(path: Path, table_name: str, records: Sequence[Mapping]) -> None:
    """Write an input table to Parquet, with defaults for ``ingest_order`` and ``filename``."""
    records_with_defaults = [
        {"ingest_order": order, "filename": f"{table_name.upper()}15Q1.txt", **row}
        for order, row in enumerate(records)
    ]
    table = pyarrow.Table.from_pylist(
        records_with_defaults, to_arrow_schema(SCHEMAS[table_name])
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(table, path)


def write_inputs(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write the given tables, plus an empty table for any of the twelve inputs not provided."""
    for name in {*INPUT_SCHEMAS, *tables}:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _row_sort_key(row: Sequence) -> list:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return [non_float_values, [value for value in row if isinstance(value, float)]]


def rows(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples, with nulls last."""
    table = df.select(*columns.split()).toArrow()
    row_tuples = zip(*[column.to_pylist() for column in table.columns])
    return sorted(row_tuples, key=lambda row: [(value is None, value) for value in row])


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(input_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``input_dir``; return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS.keys() & {path.stem for path in Path(input_dir).iterdir()}:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as ``sql`` returns, including duplicates."""
    columns, expected = run_sql(input_dir, sql)
    assert expected, "the input gives this comparison no rows"
    assert df.columns == columns, f"{df.columns} should be {columns}"
    actual = rows(df)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"
