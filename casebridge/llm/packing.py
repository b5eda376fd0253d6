"""Best-fit packing of documents into training sequences, under conflict constraints.

Only documents longer than a sequence are split, as in Ding et al., "Fewer Truncations Improve Language
Modeling" (2024). No sequence holds two members of a duplicate cluster, which would teach a model to
copy, or more than a configured number of chunks from one source.

Chunks are hash-partitioned into shards of bounded size that are packed independently. This spreads a
large source or cluster across all shards, alongside other chunks that it can be packed with.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from casebridge.llm.shards import with_start_offsets
from casebridge.operators.relational import join_lookup, repartition_by_keys
from casebridge.workspace import materialize

SEQUENCE_TOKENS = 2048
SHARD_CHUNKS = 8192


@dataclass(slots=True)
class _Bin:
    """A sequence being packed. ``sources[k]`` is a bitmap of the sources with more than k chunks in it."""

    number: int
    residual: int
    sources: list[int]
    clusters: int = 0

    def add(self, size: int, source_bit: int, cluster_bit: int) -> None:
        self.residual -= size
        self.clusters |= cluster_bit
        for level, bitmap in enumerate(self.sources):
            self.sources[level], source_bit = bitmap | source_bit, bitmap & source_bit


def _assign_conflict_bits(values: Sequence) -> list[int]:
    """Map each repeated value to its own bit. Nulls and unique values can't conflict, so they map to 0."""
    repeated = [
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    ]
    bit_by_value = {value: 1 << i for i, value in enumerate(repeated)}
    return [bit_by_value.get(value, 0) for value in values]


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence,
    clusters: Sequence,
    capacity: int,
    per_source: int,
) -> Iterator[tuple[int, int]]:
    """Pack items in the given order, yielding each item's bin number and offset within that bin.

    Bins are kept sorted by residual capacity. The search starts at the first bin with enough room
    and continues until it finds one without a conflict. Ties go to the older bin, and a new bin is
    opened if none qualifies.
    """
    bins: list[_Bin] = []
    n_bins = 0
    sort_key = attrgetter("residual", "number")
    for size, source_bit, cluster_bit in zip(
        sizes, _assign_conflict_bits(sources), _assign_conflict_bits(clusters)
    ):
        for i in range(bisect_left(bins, (size, 0), key=sort_key), len(bins)):
            target_bin = bins[i]
            if not (
                target_bin.sources[-1] & source_bit or target_bin.clusters & cluster_bit
            ):
                del bins[i]
                break
        else:
            target_bin = _Bin(n_bins, capacity, [0] * per_source)
            n_bins += 1
        yield target_bin.number, capacity - target_bin.residual
        target_bin.add(size, source_bit, cluster_bit)
        if target_bin.residual:
            insort(bins, target_bin, key=sort_key)


def _split_into_chunks(docs: DataFrame, capacity: int) -> DataFrame:
    length = greatest(col("n_tokens").cast("long"), lit(0)).alias("length")
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    size = least(col("length") - col("token_start"), lit(capacity))
    return (
        materialize(docs.select("doc_id", "source", "cluster", length))
        .withColumn("token_start", explode(starts))
        .select("doc_id", "source", "cluster", "token_start", size.alias("n_tokens"))
    )


def assign_shards_round_robin(chunks: DataFrame, n_shards: int) -> DataFrame:
    """Assign each distinct row to shards, with the number of ``copies`` for each ``shard``.

    Duplicates are distributed round-robin and shuffled as counts, so a row produces at most one output
    row per shard regardless of how often it is repeated.
    """
    base_shard = pmod(xxhash64(*chunks.columns), lit(n_shards))
    steps = sequence(lit(1), least("count", lit(n_shards)))
    chunk_counts = (
        chunks.groupBy(*chunks.columns).count().withColumn("step", explode(steps))
    )
    return chunk_counts.select(
        *chunks.columns,
        ((base_shard + col("step")) % n_shards).alias("shard"),
        expr(f"(count - step) div {n_shards} + 1").alias("copies"),
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    per_source: int = 1,
    shard_chunks: int = SHARD_CHUNKS,
) -> DataFrame:
    """Pack the ``n_tokens`` of each ``doc_id`` into bins of ``capacity``, longest chunk first.

    A bin holds at most ``per_source`` chunks per ``source`` and one chunk per ``cluster``; nulls never
    conflict. Returns one row per chunk: ``doc_id, source, cluster``, its ``token_start`` in the
    document, its ``n_tokens``, and its ``bin_id`` and ``bin_offset``. Bins are numbered consecutively
    from 0, regardless of input order or partitioning.

    Ties in size are broken by id. Duplicate rows and rows with a null id are all packed. A null, zero
    or negative length produces one row with no tokens and no bin. Other columns are ignored.
    """
    if min(capacity, per_source, shard_chunks) < 1:
        raise ValueError("capacity, per_source and shard_chunks must be positive")
    chunks = _split_into_chunks(docs, capacity)
    non_empty = chunks.filter("n_tokens > 0")
    sharded = assign_shards_round_robin(
        non_empty, max(1, math.ceil(non_empty.count() / shard_chunks))
    )
    sort_order = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in chunks.columns[:-1]),
    ]

    def pack_shard(shard: pa.Table) -> pa.Table:
        row_indices = np.repeat(np.arange(len(shard)), shard["copies"].to_numpy())
        shard = shard.drop_columns("copies").take(row_indices).sort_by(sort_order)
        item_columns = [
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        ]
        bins, offsets = np.array(
            list(pack_best_fit(*item_columns, capacity, per_source))
        ).T
        return shard.append_column("bin", [bins]).append_column("bin_offset", [offsets])

    schema = (
        sharded.drop("copies")
        .schema.toNullable()
        .add("bin", "long")
        .add("bin_offset", "long")
    )
    packed = materialize(
        repartition_by_keys(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    bin_counts = packed.groupBy("shard").agg((F.max("bin") + 1).alias("size"))
    assignments = join_lookup(packed, with_start_offsets(bin_counts), ["shard"]).select(
        *chunks.columns, (col("start") + col("bin")).alias("bin_id"), "bin_offset"
    )
    return assignments.unionByName(
        chunks.filter("n_tokens = 0"), allowMissingColumns=True
    )
