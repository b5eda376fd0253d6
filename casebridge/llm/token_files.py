"""Parquet storage for a tokenized corpus, with random access by document or token range.

``tokens/`` holds one file per shard. A shard is a range of documents sorted by ascending ``doc_id``,
with each document's token ids in a list column. Small row groups, small pages and Parquet page indexes
enable data skipping, and length-only queries never read the ids. ``shards/`` stores each shard's start
offset in the global token stream. It is written last, so it also serves as the completion marker.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from casebridge.llm.batches import (
    lengths_to_offsets,
    limit_arrow_batch_size,
    slice_by_size,
    broadcast_model,
)
from casebridge.llm.shards import with_start_offsets
from casebridge.llm.text_encoder import TextEncoder
from casebridge.operators.relational import broadcast_if_small, join_lookup


@dataclass(frozen=True)
class FileLayout:
    """Parquet row group and page settings. The token id ``encoding`` is "dictionary" or "delta"."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding}")
        # Format version 2 delta-encodes every integer column that is not dictionary-encoded.
        return {
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 100,
        }


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    layout: FileLayout = FileLayout(),
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write the corpus to a new ``output_dir``.

    Null text is treated as empty and yields only the EOS token. Every row is written: null ``doc_id``
    values sort first, and ties are broken by a hash of the text. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    get_encoder = broadcast_model(tokenizer_file, TextEncoder)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for batch_slice in slice_by_size(pc.binary_length(batch["text"])):
                id_lists = get_encoder().encode(
                    batch["text"][batch_slice].cast(pa.string())
                )
                lengths = np.asarray(id_lists.value_lengths()).astype(np.int64)
                ids = np.insert(
                    np.asarray(id_lists.flatten()), np.cumsum(lengths), eos_id
                )
                offsets = lengths_to_offsets(lengths + 1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice],
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": lengths + 1,
                        "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                    }
                )
                tokens_written += offsets[-1]

    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    encoded = (
        texts.withColumn("origin", spark_partition_id())
        .withColumn("tie", xxhash64("text"))
        .orderBy("doc_id", "tie", "origin")
        .select("doc_id", "text")
        .mapInArrow(
            encode_shard, "doc_id long, offset long, n_tokens long, ids array<int>"
        )
        .withColumn("shard", spark_partition_id())
    )
    encoded.write.options(**layout.options()).parquet(f"{output_dir}/tokens")

    stored_tokens = docs.sparkSession.read.schema(encoded.schema).parquet(
        f"{output_dir}/tokens"
    )
    shards = stored_tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("size"), F.max("n_tokens").alias("longest")
    )
    with_start_offsets(shards).write.parquet(f"{output_dir}/shards")


def _assign_token_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    joined = join_lookup(
        tokens, broadcast_if_small(shards.select("shard", "start")), ["shard"]
    )
    start = (col("start") + col("offset")).alias("start")
    return joined.select("doc_id", start, "n_tokens", "ids")


def read_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and ``ids``.

    Column pruning and filters on ``doc_id`` or ``n_tokens`` are pushed down to the Parquet scan.
    """
    return _assign_token_offsets(
        spark.read.parquet(f"{corpus_dir}/tokens"),
        spark.read.parquet(f"{corpus_dir}/shards"),
    )


def read_token_range(
    spark: SparkSession, corpus_dir: str, range_start: int, range_end: int
) -> DataFrame:
    """Read the tokens in ``[range_start, range_end)``, as one slice per overlapping document."""
    shards = spark.read.parquet(f"{corpus_dir}/shards")
    start = col("start")
    shard = col("shard")
    offset = col("offset")
    overlapping_shards = shards.filter(
        (start < range_end) & (start + col("size") > range_start)
    )
    shard_info = struct("shard", "start", "longest")
    first_shard, last_shard = overlapping_shards.agg(
        F.min(shard_info), F.max(shard_info)
    ).first()
    predicate = lit(False)
    if first_shard:
        predicate = (
            shard.between(first_shard.shard, last_shard.shard)
            & (
                (shard > first_shard.shard)
                | (offset > range_start - first_shard.start - first_shard.longest)
            )
            & ((shard < last_shard.shard) | (offset < range_end - last_shard.start))
        )
    slice_start = greatest(start, lit(range_start))
    length = least(start + col("n_tokens"), lit(range_end)) - slice_start
    ids = F.slice("ids", (slice_start - start + 1).cast("int"), length.cast("int"))
    return (
        _assign_token_offsets(
            spark.read.parquet(f"{corpus_dir}/tokens").filter(predicate), shards
        )
        .filter(length > 0)
        .select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("ids"),
        )
    )
