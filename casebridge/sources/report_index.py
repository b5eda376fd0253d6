"""Hash-partitioned copies of the input tables, for looking up reports without a full scan.

Each table is copied once, partitioned by a hash bucket of ``primaryid``, and rewritten only when its
source files change. Partition pruning then limits a batch of reports to the buckets it needs.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from casebridge.schemas import INT
from casebridge.sources.filesystem import Journal
from casebridge.sources.inputs import find_table, read_input
from casebridge.sources.tables import PARQUET_WRITE_OPTIONS, LazyTables, Tables
from casebridge.workspace import run_in_parallel

BUCKET_COLUMN = "report_bucket"
BUCKET_BYTES = 32 * 2**20
MIN_BUCKETS, MAX_BUCKETS = 2**4, 2**16


def _bucket_id(num_buckets: int) -> Column:
    return pmod(xxhash64("primaryid"), lit(num_buckets)).cast("int")


class ReportIndex:
    """Bucketed copies of the input tables ``names`` from ``source``, stored under ``folder``."""

    def __init__(
        self, spark: SparkSession, source: str, folder: str, names: Iterable[str]
    ):
        self._spark = spark
        self._source = source
        self._folder = folder
        self._layouts = run_in_parallel(spark, self._lay_out, names)

    def _lay_out(self, name: str) -> tuple[DataFrame, int]:
        spark = self._spark
        df = read_input(self._spark, self._source, name)
        files = spark.read.load(find_table(spark, self._source, name), "binaryFile")
        fingerprint = bit_xor(xxhash64("path", "length", "modificationTime"))
        total_bytes, fingerprint = files.agg(F.sum("length"), fingerprint).first()

        journal = Journal(spark, f"{self._folder}/{name}/layouts")
        version, layout = journal.latest()
        if layout.get("state") != fingerprint:
            num_buckets = min(
                max(1 << (total_bytes // BUCKET_BYTES).bit_length(), MIN_BUCKETS),
                MAX_BUCKETS,
            )
            layout = {
                "state": fingerprint,
                "buckets": num_buckets,
                "run": f"run-{uuid.uuid4().hex}",
            }
            bucketed = df.withColumn(BUCKET_COLUMN, _bucket_id(num_buckets)).hint(
                "rebalance", BUCKET_COLUMN
            )
            writer = bucketed.write.options(**PARQUET_WRITE_OPTIONS).partitionBy(
                BUCKET_COLUMN
            )
            writer.parquet(f"{self._folder}/{name}/{layout['run']}")
            journal.write(version + 1, layout)
        reader = spark.read.schema(
            StructType([*df.schema, StructField(BUCKET_COLUMN, INT)])
        )
        return (
            reader.parquet(f"{self._folder}/{name}/{layout['run']}"),
            layout["buckets"],
        )

    def around(self, reports: DataFrame) -> Tables:
        """Prune each table to the buckets containing ``reports``; collects at most ``MAX_BUCKETS`` ids."""
        bucket_ids = [
            bucket
            for (bucket,) in reports.select(_bucket_id(MAX_BUCKETS))
            .distinct()
            .collect()
        ]

        def read_buckets(name: str) -> DataFrame:
            df, num_buckets = self._layouts[name]
            in_list = (
                ", ".join(map(str, {bucket % num_buckets for bucket in bucket_ids}))
                or "NULL"
            )
            return df.filter(f"{BUCKET_COLUMN} IN ({in_list})").drop(BUCKET_COLUMN)

        return LazyTables.of(self._layouts, read_buckets)
