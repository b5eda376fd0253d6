"""Utilities for processing Arrow text batches on executors with bounded memory."""

import gc
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

Model = TypeVar("Model")

SLICE_BYTES = 4 * 2**20
CACHE_BYTES = 24 * 2**20
NEW_WORD_BYTES = 2**18


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(
    values: np.ndarray | pa.Array, offsets: np.ndarray | pa.Array
) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive ``offsets``."""
    return np.diff(lengths_to_offsets(np.asarray(values))[np.asarray(offsets)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes and each text's offsets into it."""
    _, offset_buffer, data = texts.cast(pa.binary()).buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with a bijective mixing function."""
    for _ in range(2):
        values = (values ^ (values >> 31)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> 29)


def slice_by_size(
    lengths: np.ndarray | pa.Array, target_size: int = SLICE_BYTES
) -> list[slice]:
    """Split items into contiguous slices, each totaling at most ``target_size`` plus its last item."""
    slice_ids = lengths_to_offsets(np.asarray(lengths))[:-1] // target_size
    boundaries = [
        *np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(),
        len(slice_ids),
    ]
    return list(map(slice, boundaries, boundaries[1:]))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless the session already configures a size.

    Batches default to 64 MB, and several copies of each are held, both off-heap and in Python.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, SLICE_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: str | Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column a few megabytes at a time, passing nulls as empty strings."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_size(pc.binary_length(texts), slice_bytes):
                yield func(texts[chunk].cast(pa.string()))
                pa.default_memory_pool().release_unused()

    return apply_in_slices(coalesce(text, lit("")))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = np.asarray(pc.binary_length(parts.values)) > 0
    return to_list_array(
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[np.asarray(parts.offsets)],
    )


def concat_lists(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class WordCache:
    """LFU cache that calls a vectorized per-word function only on cache misses.

    Caching is effective because a few words make up most of any corpus. When the cache exceeds
    ``capacity`` bytes, the least frequently used 20% of entries are evicted.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = CACHE_BYTES
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        # Build the hash table on the batch and probe it with the cache, as a smaller table is faster.
        batch_indices = np.asarray(
            pc.index_in(self._words, encoded.dictionary).fill_null(-1)
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        computed = [
            self._compute(misses[chunk])
            for chunk in slice_by_size(pc.binary_length(misses), NEW_WORD_BYTES)
        ]
        self._values = pa.concat_arrays([self._values, *computed])
        self._words = pa.concat_arrays([self._words, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += np.bincount(np.asarray(encoded.indices))
        values = self._values.take(cache_indices).take(encoded.indices)
        while self._words.nbytes + self._values.nbytes > self._capacity:
            num_retained = len(self._words) * 4 // 5
            retained = np.sort(
                np.argpartition(-self._uses, num_retained)[:num_retained]
            )
            self._words, self._values = self._words.take(retained), self._values.take(
                retained
            )
            self._uses = self._uses[retained]
        # Array sizes change on every call, so Arrow's pool would hold freed memory it cannot reuse.
        pa.default_memory_pool().release_unused()
        return values


def broadcast_model(
    path: str, build_model: Callable[[bytes], Model]
) -> Callable[[], Model]:
    """Broadcast a vocabulary file and return a getter that lazily builds a model from it.

    The file is read on the driver, so executors need no local copy. Each Python worker builds the
    model once and caches it for the lifetime of the broadcast variable.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"file": Path(path).read_bytes()}
    )

    def get_model() -> Model:
        state = broadcast.value
        if "model" not in state:
            # A previous job's model has a reference cycle through its cache, so only the GC frees it.
            gc.collect()
            state["model"] = build_model(state["file"])
        return state["model"]

    return get_model
