"""Streaming sources for the input tables, and helpers for starting streaming queries."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from casebridge.schemas import INPUT_SCHEMAS
from casebridge.session import STATE_STORE_SETTINGS
from casebridge.sources.filesystem import Journal, list_names

# A backlog is processed in micro-batches of this size, which also bounds the rows per key in a batch.
MAX_BATCH_BYTES = 10 * 2**30


def read_feed(
    spark: SparkSession, source: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream input table ``name`` from the Parquet files arriving in ``source/name``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{source}/{name}")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. Each micro-batch has
    its own timestamp, which is stable on replay, so a row is new if its min and max timestamps are equal.
    """
    grouped = stream.withColumn("batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    return grouped.agg(is_new.alias("is_new")).filter("is_new").drop("is_new")


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match its stored output."""


def get_or_create_stream_id(spark: SparkSession, output: str) -> str:
    """Return the id linking a stream's output to its checkpoint, writing it to both on first start.

    Batch ids and deduplication state are valid only with the checkpoint that produced them. Resuming with
    only the output or only the checkpoint would lose or duplicate rows, so a mismatch raises
    ``CheckpointMismatchError``.
    """
    checkpoint_journal = Journal(spark, f"{output}/checkpoint/id")
    output_journal = Journal(spark, f"{output}/stream")
    has_offsets = bool(list_names(spark, f"{output}/checkpoint/offsets"))
    if not output_journal.numbers() and not has_offsets:
        if not checkpoint_journal.numbers():
            checkpoint_journal.write(1, {"id": uuid.uuid4().hex})
        output_journal.write(1, checkpoint_journal.read(1))
    if (
        not output_journal.numbers()
        or output_journal.latest() != checkpoint_journal.latest()
    ):
        raise CheckpointMismatchError(
            f"{output} was not written from its present checkpoint; "
            "restore the two together, or start over in a new folder"
        )
    return output_journal.read(1)["id"]


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, which must skip replayed batch ids.

    With a trigger ``interval`` such as "5 minutes", the query keeps running. Without one, it processes
    all available data and stops.
    """
    get_or_create_stream_id(stream.sparkSession, output)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _state_store_defaults(stream.sparkSession):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()
