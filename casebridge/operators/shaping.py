"""Schema and type conversions for storage and display."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from casebridge.schemas import TEXT


def widen_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove any ``varchar(n)`` limit that columns inherit from a catalog or database table."""
    widened_cols = {
        name: col(name).cast(TEXT).alias(name, metadata={}) for name in columns
    }
    return df.select(*[widened_cols.get(name, name) for name in df.columns])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, filling missing ones with null."""
    return df.to(schema)


def format_dates_as_strings(df: DataFrame) -> DataFrame:
    """Format date columns as ``yyyy-MM-dd``, because many clients can't represent year 1 as a date."""
    date_cols = [name for name, dtype in df.dtypes if dtype == "date"]
    return df.withColumns({name: col(name).cast(TEXT) for name in date_cols})
