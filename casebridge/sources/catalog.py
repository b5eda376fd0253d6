"""Expose stored tables as catalog views that can be queried with plain SQL.

The views reference the current files, so publishing copies no data. Each directory records the
databases it was published to, and every later write to it repoints their views at the new files.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from casebridge.sources.filesystem import Journal, qualify_path


def quote_identifier(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def parquet_relation_sql(spark: SparkSession, path_glob: str) -> str:
    """Return a SQL relation over the Parquet directories matching ``path_glob``."""
    return f"parquet.{quote_identifier(qualify_path(spark, path_glob))}"


def empty_relation_sql(schema: StructType) -> str:
    """Return an empty SQL relation with the given ``schema``."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return f"(SELECT {', '.join(columns)} WHERE false)"


def build_folder_glob(folder: str, subdirs: Sequence[str]) -> str:
    """Build a glob pattern matching the given subdirectories of ``folder``."""
    return (
        f"{folder}/{subdirs[0]}"
        if len(subdirs) == 1
        else f"{folder}/{{{','.join(subdirs)}}}"
    )


class CatalogViews:
    """Catalog views over one directory's tables; ``get_view_queries`` returns each view's current SQL."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        get_view_queries: Callable[[], Mapping[str, str]],
    ):
        self._spark = spark
        self._selects = get_view_queries
        self._journal = Journal(spark, f"{folder}/published")

    def publish(self, database: str) -> None:
        """Create or replace the views in ``database`` and register it for future refreshes."""
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
        self._point(database)
        version, record = self._journal.latest()
        if database not in (registered_databases := record.get("databases", [])):
            self._journal.write(
                version + 1, {"databases": [*registered_databases, database]}
            )

    def refresh(self) -> None:
        """Recreate the views in each registered database that exists in this session's catalog."""
        for database in self._journal.latest()[1].get("databases", []):
            if self._spark.catalog.databaseExists(quote_identifier(database)):
                self._point(database)

    def _point(self, database: str) -> None:
        for name, query in self._selects().items():
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{quote_identifier(name)} AS {query}"
            )
