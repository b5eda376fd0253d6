"""Tests for the helpers shared by the corpus operators."""

import random

import pyarrow as pa
import pyarrow.compute as pc

from casebridge.llm.batches import (
    WordCache,
    flatten_to_bytes,
    slice_by_size,
    split_words,
)
from casebridge.llm.shards import with_start_offsets
from tests.llm.samples import EDGE_CASE_TEXTS, random_text
from tests.support import make_df, rows


def test_slice_by_size_covers_input_with_small_slices():
    assert slice_by_size([3, 3, 3, 20, 0, 1], 5) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 6),
    ]
    assert slice_by_size([], 5) == []


def test_split_words_and_flatten_to_bytes_handle_sliced_arrays():
    texts = pa.array(EDGE_CASE_TEXTS)[3:]
    assert split_words(texts).to_pylist() == [
        [word.decode() for word in text.encode().split()]
        for text in EDGE_CASE_TEXTS[3:]
    ]
    assert flatten_to_bytes(texts)[0].tobytes() == "".join(EDGE_CASE_TEXTS[3:]).encode()


def test_full_cache_returns_correct_results_and_retains_frequent_words():
    cache_misses, rng = [], random.Random(2)

    def upper_spy(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(upper_spy, capacity=600)
    for _ in range(20):
        words = random_text(rng, 100).split() + ["common"] * 9 + ["long" * 200]
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]
    assert cache_misses.count("common") == 1


def test_shard_offsets_accumulate_across_groups(spark):
    shards = make_df(
        spark, "shard int, size long", [(0, 5), (1, 1), (4, 7), (5, 0), (9, 2)]
    )
    offsets = rows(with_start_offsets(shards, group_shards=2), "shard start")
    assert offsets == [(0, 0), (1, 5), (4, 6), (5, 13), (9, 13)]
