"""Exact substring deduplication with a distributed suffix array.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
Suffixes are range-partitioned by their leading bytes using sampled splitters, and each range is sorted
in one task with multikey quicksort. Ties between equal suffixes are broken by a hash to avoid skew, so
even a passage shared by a third of the corpus is spread evenly over many buckets.

Suffixes that match a splitter are then compared across bucket boundaries: they are repartitioned by
the bytes preceding their anchors, and the few that match a splitter in both directions are
repartitioned by anchor alone. All comparisons use the actual bytes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
)

from casebridge.llm.batches import (
    flatten_to_bytes,
    limit_arrow_batch_size,
    mix64,
    slice_by_size,
)
from casebridge.llm.rows import row_key, unpack_doc, join_by_row_key
from casebridge.llm.suffixes import Windows, identity_hashes
from casebridge.operators.numbering import number_rows
from casebridge.operators.relational import union_all
from casebridge.workspace import materialize, new_scratch_path

MATCH_BYTES = 200
BUCKET_SUFFIXES = 100_000
SAMPLES_PER_BUCKET = 64
# Size limit for collected and broadcast splitters. A corpus that needs more is sorted in partitions.
SPLITTER_BYTES = 32 * 2**20

MATCH_RESULT_SCHEMA = "id long, hash int, start int, end int, block binary, size long"

SuffixReader = Callable[[pa.RecordBatch], Iterator[np.ndarray]]


@dataclass(frozen=True)
class _SuffixOrder:
    """Sort order for range-partitioning suffixes. With ``anchors_only``, no match spans buckets."""

    windows: Windows
    backward: bool = False
    anchors_only: bool = False

    def keys(self, suffixes: np.ndarray) -> np.ndarray:
        strings = self.windows.strings(suffixes, self.backward)
        tiebreakers = (
            identity_hashes(suffixes).astype(">u8").view(np.uint8).reshape(-1, 8)
        )
        keys = (
            strings[:, : self.windows.anchor]
            if self.anchors_only
            else np.hstack([strings, tiebreakers])
        )
        return np.ascontiguousarray(keys).view(self.key_type).ravel()

    @property
    def key_type(self) -> str:
        return (
            f"S{self.windows.anchor if self.anchors_only else self.windows.length + 8}"
        )


def _make_text_reader(windows: Windows) -> SuffixReader:
    """Return a reader that extracts suffixes from batches of texts."""

    def read_suffixes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in slice_by_size(pc.binary_length(batch["text"])):
            ids, hashes = (np.asarray(batch[name][chunk]) for name in ("id", "hash"))
            yield from windows.suffixes(
                *flatten_to_bytes(batch["text"][chunk]), ids, hashes
            )

    return read_suffixes


def _make_block_reader(windows: Windows) -> SuffixReader:
    """Return a reader that deserializes suffixes from compressed blocks."""
    return lambda batch: (
        np.frombuffer(zstandard.decompress(block.as_py()), windows.dtype)
        for block in batch["block"]
    )


def _bucket_suffixes(
    source: DataFrame,
    reader: SuffixReader,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Group the suffixes of ``source`` into rows of a ``bucket`` id and a compressed ``block``."""

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            for suffixes in reader(batch):
                buckets = bucket_fn(suffixes).astype(np.int32)
                sort_idx = np.argsort(buckets, kind="stable")
                buckets, starts = np.unique(buckets[sort_idx], return_index=True)
                blocks = [
                    compress(suffixes[indices].tobytes())
                    for indices in np.split(sort_idx, starts[1:])
                ]
                yield pa.record_batch({"bucket": buckets, "block": blocks})

    return source.mapInArrow(bucket_batches, "bucket int, block binary")


def _partition_suffixes(
    texts: DataFrame, windows: Windows, n_partitions: int
) -> list[tuple[DataFrame, SuffixReader]]:
    """Hash-partition suffixes by anchor so no match spans partitions. Writes them in one pass if several."""
    if n_partitions == 1:
        return [(texts, _make_text_reader(windows))]
    weights = mix64(np.arange(1, windows.anchor + 1, dtype=np.uint64))

    def assign_partitions(suffixes: np.ndarray) -> np.ndarray:
        anchors = windows.strings(suffixes, backward=False)[:, : windows.anchor]
        return mix64(anchors @ weights) % n_partitions

    blocks = _bucket_suffixes(texts, _make_text_reader(windows), assign_partitions)
    scratch_path = new_scratch_path(texts.sparkSession, "suffixes")
    blocks.write.parquet(scratch_path, partitionBy="bucket", compression="none")
    stored = texts.sparkSession.read.schema(blocks.schema).parquet(scratch_path)
    return [
        (stored.filter(col("bucket") == i), _make_block_reader(windows))
        for i in range(n_partitions)
    ]


def _sample_splitters(
    source: DataFrame,
    reader: SuffixReader,
    order: _SuffixOrder,
    n_suffixes: int,
    n_buckets: int,
) -> np.ndarray:
    """Sample at most ``n_buckets - 1`` keys that split about ``n_suffixes`` suffixes into even ranges."""
    if n_buckets < 2:
        return np.array([], order.key_type)
    stride = max(1, n_suffixes // (n_buckets * SAMPLES_PER_BUCKET))

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for suffixes in reader(batch):
                keys = order.keys(suffixes[identity_hashes(suffixes) % stride == 0])
                yield pa.record_batch({"key": pa.array(keys.tolist(), pa.binary())})

    keys = materialize(source.mapInArrow(sample_keys, "key binary"))
    step = keys.count() // n_buckets + 1
    splitters = number_rows(keys, "rank", ["key"]).filter(col("rank") % step == 0)
    return np.sort(
        np.array([bytes(row.key) for row in splitters.collect()], order.key_type)
    )


def _compare_in_buckets(
    source: DataFrame, reader: SuffixReader, order: _SuffixOrder, splitters: np.ndarray
) -> DataFrame:
    """Return the spans matched within each bucket, plus a block of its unresolved suffixes."""
    splitters_bc = source.sparkSession.sparkContext.broadcast(splitters)
    windows = order.windows

    def compare_bucket(key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        boundaries = splitters_bc.value[max(bucket - 1, 0) : bucket + 1]
        boundaries = boundaries.view(np.uint8).reshape(-1, boundaries.itemsize)[
            :, : windows.length
        ]
        decompressed = bytearray()
        for block in blocks["block"]:
            decompressed += zstandard.decompress(block.as_py())
        suffixes = np.frombuffer(decompressed, windows.dtype)
        spans, unresolved = windows.compare(
            suffixes, [] if order.anchors_only else boundaries, order.backward
        )
        unresolved_table = pa.table(
            {
                "block": [zstandard.compress(unresolved.tobytes())],
                "size": [len(unresolved)],
            }
        )
        return pa.concat_tables(
            [pa.table(spans), unresolved_table], promote_options="default"
        )

    bucketed = _bucket_suffixes(
        source,
        reader,
        lambda suffixes: np.searchsorted(splitters_bc.value, order.keys(suffixes)),
    )
    bucketed = bucketed.repartitionById(len(splitters) + 1, "bucket")
    return materialize(
        bucketed.groupBy("bucket").applyInArrow(compare_bucket, MATCH_RESULT_SCHEMA)
    )


def _find_match_spans(
    texts: DataFrame, windows: Windows, bucket_suffixes: int, splitter_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of overlapping spans that together cover all repeated windows."""
    [(n_bytes,)] = texts.agg(F.sum(octet_length("text"))).collect()
    estimated_suffixes = 2 * (n_bytes or 0) // (windows.reach + 2) + 1
    max_buckets = max(1, splitter_bytes // (windows.length + 8))
    n_partitions = math.ceil(estimated_suffixes / bucket_suffixes / max_buckets)
    orders = (
        _SuffixOrder(windows),
        _SuffixOrder(windows, backward=True),
        _SuffixOrder(windows, anchors_only=True),
    )
    for source, reader in _partition_suffixes(texts, windows, n_partitions):
        n_suffixes = estimated_suffixes // n_partitions
        for order in orders:
            n_buckets = min(max_buckets, math.ceil(n_suffixes / bucket_suffixes))
            splitters = _sample_splitters(source, reader, order, n_suffixes, n_buckets)
            results = _compare_in_buckets(source, reader, order, splitters)
            yield results.filter(isnull("block"))
            if not len(splitters):
                break
            source = results.filter("size > 0").select("block")
            reader = _make_block_reader(windows)
            n_suffixes = results.agg(F.sum("size")).first()[0]


def find_repeated_spans(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    splitter_bytes: int = SPLITTER_BYTES,
) -> DataFrame:
    """Return each ``row`` key with repeats and its merged ``spans``, as ``start``/``end`` byte offsets."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.filter(octet_length("text") >= match_bytes).select(
        row_key("text"), "text"
    )
    texts = texts.select("row.*", "text")
    matches = union_all(
        _find_match_spans(texts, Windows(match_bytes), bucket_suffixes, splitter_bytes)
    )
    span_window = Window.partitionBy("id", "hash").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("id", "hash", "start", "end")
        .distinct()
        .withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("follows_gap").over(span_window))
        .groupBy("id", "hash", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("id", "hash")
        .agg(sort_array(collect_list("span")).alias("spans"))
        .select(struct("id", "hash").alias("row"), "spans")
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_from_bytes(data: bytes | None, row_spans: list[dict]) -> bytes | None:
        if not row_spans:
            return data
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), None]
        parts = [data[start:end] for start, end in zip(starts, ends)]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for chunk in slice_by_size(pc.binary_length(texts).fill_null(0)):
                yield pa.array(
                    map(
                        remove_from_bytes,
                        texts[chunk].to_pylist(),
                        span_lists[chunk].to_pylist(),
                    ),
                    "binary",
                )

    # Mark as nondeterministic so filters on the result aren't pushed down, which would run the UDF twice.
    return remove_spans_udf.asNondeterministic()(text.cast("binary"), spans)


def remove_repeats(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    splitter_bytes: int = SPLITTER_BYTES,
) -> DataFrame:
    """Remove from ``text`` every substring of ``match_bytes`` bytes that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within the same text; matches
    never span texts. Every row is returned with ``n_bytes`` (the original size), ``n_removed``,
    ``removed_spans`` and the exact ``kept_bytes``, replacing any existing columns of those names. The
    new ``text`` also drops the remaining bytes of any partially removed character.

    Null text counts as zero bytes and stays null. Ids may be null or duplicated; identical rows count
    as duplicates of each other. ``bucket_suffixes`` and ``splitter_bytes`` only tune performance and
    never change the result.
    """
    spans = find_repeated_spans(docs, match_bytes, bucket_suffixes, splitter_bytes)
    text = col("doc.text")
    removed_spans = coalesce("spans", array())
    n_removed = aggregate(
        removed_spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return unpack_doc(
        join_by_row_key(docs, row_key("text"), spans),
        text=_remove_spans(text, removed_spans, whole_characters=True).cast("string"),
        n_bytes=coalesce(octet_length(text), lit(0)).cast("long"),
        n_removed=n_removed,
        removed_spans=removed_spans,
        kept_bytes=_remove_spans(
            coalesce(text, lit("")), removed_spans, whole_characters=False
        ),
    )
