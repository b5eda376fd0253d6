"""Staging tables and their profiles: the row counts, id range and checksum that identify them to a load.

A profile is computed while the table is written and stored alongside it, so loading needs no extra
pass over the data. Tables staged by other means are scanned instead.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    isnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from casebridge.operators.loading import is_rejected
from casebridge.schemas import CDM_TABLES, EDGE_TABLE, LINKED_TABLES
from casebridge.sources.filesystem import Journal
from casebridge.sources.tables import PARQUET_WRITE_OPTIONS, OnceCache, Tables, publish
from casebridge.sources.target import StagedTable
from casebridge.workspace import run_in_parallel


class LoadError(RuntimeError):
    """Raised when a batch cannot be loaded as is. None of its data is visible in the target."""


def read_staged(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read staging table ``name`` from its Parquet directory."""
    return spark.read.schema(CDM_TABLES[name].staging_schema).parquet(path)


def _profile_aggregates(name: str, last_accepted: Mapping[str, int]) -> list[Column]:
    table = CDM_TABLES[name]
    rejected = is_rejected(name, last_accepted)
    id_col = col(table.id_column) if table.id_column else lit(None).cast("long")
    # xxhash64 skips nulls, so include null flags to distinguish which column holds a value.
    columns = table.staging_schema.names
    row_hash = xxhash64(*columns, *map(isnull, columns))
    # Duplicate rows cancel out under XOR, so also sum the high bits; summing full hashes would overflow.
    checksum = xxhash64(bit_xor(row_hash), F.sum(shiftright(row_hash, 44)))
    return [
        count("*").alias("staged_rows"),
        count(when(rejected, 1)).alias("rejected_rows"),
        F.min(when(rejected, id_col)).alias("first_rejected_id"),
        F.min(when(~rejected, id_col)).alias("first_id"),
        F.max(when(~rejected, id_col)).alias("last_id"),
        checksum.alias("checksum"),
    ]


def _get_last_accepted_ids(name: str, profiles: Mapping[str, dict]) -> dict[str, int]:
    """Return each linked fact table's last accepted id if ``name`` is the edge table, for validation."""
    return {
        fact: profiles[fact]["last_id"] or 0
        for fact in LINKED_TABLES
        if name == EDGE_TABLE
    }


def write_staging(
    spark: SparkSession,
    tables: Tables,
    folder: str | None,
    names: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """Write staging tables with their profiles, replacing earlier versions, and read them back."""
    names = list(names or tables)

    def write_and_profile(name: str) -> dict:
        df, observation = tables[name], Observation()
        last_accepted = _get_last_accepted_ids(name, profiles)
        observed_df = df.observe(observation, *_profile_aggregates(name, last_accepted))
        observed_df.write.options(**PARQUET_WRITE_OPTIONS).parquet(paths[name])
        record = {"last_accepted": last_accepted, "profile": observation.get}
        Journal(spark, f"{paths[name]}/_profile").write(1, record)
        return record["profile"]

    profiles = OnceCache.of(names, write_and_profile)
    with publish(spark, folder, names) as paths:
        run_in_parallel(spark, lambda name: profiles[name], names)
    return {name: read_staged(spark, name, path) for name, path in paths.items()}


def profile_batch(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, StagedTable]:
    """Return the validated profile of each staging table in ``paths``, for the load record."""

    def get_or_compute_profile(name: str) -> dict:
        last_accepted = _get_last_accepted_ids(name, profiles)
        _, record = Journal(spark, f"{paths[name]}/_profile").latest()
        if record.get("last_accepted") == last_accepted:
            return record["profile"]
        df = read_staged(spark, name, paths[name])
        return df.agg(*_profile_aggregates(name, last_accepted)).first().asDict()

    def validate_profile(name: str) -> StagedTable:
        metrics = dict(profiles[name])
        first_rejected_id = metrics.pop("first_rejected_id")
        table = StagedTable(paths[name], **metrics)
        if table.first_id is not None:
            if (
                table.first_id < 1
                or (first_rejected_id or table.last_id) < table.last_id
            ):
                raise LoadError(
                    f"Ids of {name} must be positive, with rows that lack a person last"
                )
        return table

    profiles = OnceCache.of(paths, get_or_compute_profile)
    return run_in_parallel(spark, validate_profile, paths)
