"""Collections of named tables and their Parquet storage between pipeline stages.

A stage directory contains one ``<table>/run-<id>/`` per write and a manifest listing each table's current
runs. This makes updates atomic: if a run fails, the previous set of tables remains readable.
"""

import threading
import uuid
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from casebridge.sources.catalog import (
    CatalogViews,
    build_folder_glob,
    parquet_relation_sql,
)
from casebridge.sources.filesystem import Journal, list_names
from casebridge.workspace import run_in_parallel, materialize, new_scratch_path

Tables = Mapping[str, DataFrame]
Value = TypeVar("Value")

# Adjacent rows have similar ids, which compress better without dictionary encoding.
_ID_COLUMNS = ("primaryid", "caseid", "person_id", "fact_id_1", "fact_id_2")
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    **{f"parquet.enable.dictionary#{name}": "false" for name in _ID_COLUMNS},
}


class OnceCache(Mapping[str, Value]):
    """Thread-safe mapping that builds each table's value lazily and at most once."""

    def __init__(self, **builders: Callable[[], Value]):
        self._builders = builders
        self._locks = {name: threading.Lock() for name in builders}
        self._built: dict[str, Value] = {}
        self._errors: dict[str, Exception] = {}

    @classmethod
    def of(cls, names: Iterable[str], build: Callable[[str], Value]) -> "Once[Value]":
        """Create a cache that computes each value by calling ``build`` with the table name."""
        return cls(**{name: partial(build, name) for name in names})

    def __getitem__(self, name: str) -> Value:
        if name not in self:
            raise KeyError(f"There is no table {name}, only {', '.join(self)}")
        with self._locks[name]:
            if name in self._errors:
                raise self._errors[name]
            if name not in self._built:
                try:
                    self._built[name] = self._builders[name]()
                except Exception as error:
                    self._errors[name] = error
                    raise
            return self._built[name]

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


class LazyTables(OnceCache[DataFrame]):
    """Named DataFrames built on first access, so a job reads only the tables it needs."""


def materialize_tables(
    spark: SparkSession, tables: Tables, names: Iterable[str]
) -> Tables:
    """Return ``tables`` with those in ``names`` materialized in parallel."""
    return ChainMap(
        run_in_parallel(spark, lambda name: materialize(tables[name]), names), tables
    )


def _open_manifest_journal(spark: SparkSession, folder: str) -> Journal:
    return Journal(spark, f"{folder}/manifests")


def _read_current_runs(
    spark: SparkSession, folder: str
) -> tuple[int, dict[str, list[str]]]:
    version, manifest = _open_manifest_journal(spark, folder).latest()
    return version, {name: runs.split(",") for name, runs in manifest.items()}


@contextmanager
def publish(
    spark: SparkSession, folder: str | None, names: Iterable[str], append: bool = False
) -> Iterator[dict[str, str]]:
    """Yield a new output path per table and commit them all to the manifest if the block succeeds.

    The new runs replace the previous ones, or are added to them if ``append`` is set. Without
    ``folder``, the paths are in scratch space.
    """
    folder = folder or new_scratch_path(spark, "tables")
    run = f"run-{uuid.uuid4().hex}"
    paths = {name: f"{folder}/{name}/{run}" for name in names}
    yield paths
    version, runs = _read_current_runs(spark, folder)
    runs |= {name: [*runs.get(name, []), run] if append else [run] for name in paths}
    _open_manifest_journal(spark, folder).write(
        version + 1, {name: ",".join(runs[name]) for name in runs}
    )
    get_stage_views(spark, folder).refresh()


def write_stage(
    spark: SparkSession,
    tables: Tables,
    folder: str | None,
    names: Iterable[str] | None = None,
    append: bool = False,
) -> dict[str, DataFrame]:
    """Write all tables, or only those in ``names``, and read back the newly written data."""

    def write_table(name: str) -> None:
        tables[name].write.options(**PARQUET_WRITE_OPTIONS).parquet(paths[name])

    with publish(spark, folder, names or tables, append) as paths:
        run_in_parallel(spark, write_table, paths)
    return {
        name: spark.read.schema(tables[name].schema).parquet(paths[name])
        for name in paths
    }


def overwrite_stage(df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Overwrite table ``name`` in ``folder`` with ``df`` and read it back."""
    return write_stage(df.sparkSession, {name: df}, folder)[name]


def get_published_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the Parquet path of each table in ``folder``, as a glob if the table has multiple runs."""
    _, current_runs = _read_current_runs(spark, folder)
    return {
        name: build_folder_glob(f"{folder}/{name}", runs)
        for name, runs in current_runs.items()
    }


def get_stage_views(spark: SparkSession, folder: str) -> CatalogViews:
    """Return the catalog views that expose a stage's tables to SQL."""

    def build_view_queries() -> dict[str, str]:
        paths = get_published_paths(spark, folder)
        return {
            name: f"SELECT * FROM {parquet_relation_sql(spark, path)}"
            for name, path in paths.items()
        }

    return CatalogViews(spark, folder, build_view_queries)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, merging schemas if it consists of multiple runs."""
    return spark.read.parquet(path, mergeSchema=path.endswith("}"))


def require_stage_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Like ``get_published_paths``, but raise ``FileNotFoundError`` if ``folder`` has no tables."""
    if paths := get_published_paths(spark, folder):
        return paths
    raise FileNotFoundError(f"No tables have been written to {folder}")


def read_stage(spark: SparkSession, folder: str) -> Tables:
    """Return a snapshot of a stage's current tables, unaffected by later writes."""
    paths = require_stage_paths(spark, folder)
    return LazyTables.of(paths, lambda name: read_runs(spark, paths[name]))


def list_stale_runs(spark: SparkSession, folder: str) -> list[str]:
    """List the directories of superseded or failed runs, which are safe to delete while no job is running."""
    return [
        f"{folder}/{name}/{run}"
        for name, current_runs in _read_current_runs(spark, folder)[1].items()
        for run in list_names(spark, f"{folder}/{name}")
        if run.startswith("run-") and run not in current_runs
    ]
