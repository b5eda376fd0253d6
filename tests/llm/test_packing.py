"""Tests for conflict-constrained best-fit packing, validated against a brute-force search."""

import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from casebridge.llm import jobs
from casebridge.llm.packing import (
    SEQUENCE_TOKENS,
    pack_best_fit,
    assign_shards_round_robin,
    pack_documents,
)
from tests.support import make_df, rows

ITEM_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"


def brute_force_best_fit(items, capacity, per_source):
    bins = []
    for size, source, cluster in items:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_items in enumerate(bins)
            if (used := sum(other[0] for other in bin_items)) + size <= capacity
            and (
                source is None
                or sum(other[1] == source for other in bin_items) < per_source
            )
            and (cluster is None or all(other[2] != cluster for other in bin_items))
        ]
        used, bin_id = min(candidates, default=(0, len(bins)))
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append((size, source, cluster))
        yield bin_id, -used


def check_packing(
    packed_df, doc_lengths: dict[int, int], capacity: int, per_source: int
) -> float:
    """Assert that every token is packed exactly once without conflicts; return bin utilization."""
    bins, packed_tokens = defaultdict(list), Counter()
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.token_start):
        assert (
            chunk.token_start == packed_tokens[chunk.doc_id]
            and chunk.token_start % capacity == 0
        )
        packed_tokens[chunk.doc_id] += chunk.n_tokens
        bins[chunk.bin_id].append(chunk)
    assert packed_tokens == doc_lengths and sorted(bins) == list(range(len(bins)))
    for chunks in bins.values():
        end = 0
        for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
            assert chunk.bin_offset == end
            end += chunk.n_tokens
        assert end <= capacity and len({chunk.cluster for chunk in chunks}) == len(
            chunks
        )
        assert max(Counter(chunk.source for chunk in chunks).values()) <= per_source
    return packed_tokens.total() / capacity / len(bins)


@pytest.mark.parametrize("per_source", [1, 2, 50])
def test_successor_search_finds_tightest_compatible_bin(per_source):
    rng = random.Random(per_source)
    items = [
        (
            rng.randint(1, 40),
            rng.choice([None, *"aaabcde"]),
            rng.choice([None, 1, rng.randrange(200)]),
        )
        for _ in range(500)
    ]
    actual = pack_best_fit(*zip(*items), 64, per_source)
    assert list(actual) == list(brute_force_best_fit(items, 64, per_source))


def test_job_packs_every_token_exactly_once(spark, corpus, corpus_texts, piece_file):
    encoded = SentencePieceProcessor(model_file=piece_file).encode(corpus_texts)
    doc_lengths = {doc_id: len(ids) + 1 for doc_id, ids in enumerate(encoded)}
    assert (
        check_packing(
            jobs.best_fit_packing(spark, corpus), doc_lengths, SEQUENCE_TOKENS, 1
        )
        > 0.98
    )


def test_skewed_source_and_cluster_are_distributed_across_shards(spark):
    rng = random.Random(5)
    items = [
        (i, f"s{i % 20}" if i % 3 else "large", i if i % 5 else -1, rng.randint(1, 300))
        for i in range(3000)
    ]
    docs_df = make_df(spark, ITEM_SCHEMA, items)
    packed_df = pack_documents(docs_df, capacity=256, per_source=2, shard_chunks=500)
    assert check_packing(packed_df, {item[0]: item[3] for item in items}, 256, 2) > 0.95
    assert rows(pack_documents(docs_df.repartition(7), 256, 2, 500)) == rows(packed_df)


def test_duplicate_rows_are_sharded_evenly_as_counts(spark):
    chunks_df = spark.range(3003).selectExpr("if(id % 3 = 0, null, id) AS doc_id")
    sharded_df = assign_shards_round_robin(chunks_df, 10)
    shards, copies = zip(*rows(sharded_df.filter("doc_id IS NULL"), "shard copies"))
    assert shards == tuple(range(10)) and sorted(copies) == [100] * 9 + [101]
    assert rows(sharded_df.dropna(), "copies") == [(1,)] * 2002


def test_all_duplicate_rows_are_packed(spark):
    items = [(1, None, None, 4)] * 100 + [(i, None, None, 4) for i in range(2, 202)]
    packed_rows = rows(
        pack_documents(make_df(spark, ITEM_SCHEMA, items), 8, 1, 50),
        "doc_id bin_id bin_offset",
    )
    assert [chunk[0] for chunk in packed_rows] == [item[0] for item in items]
    assert len({chunk[1:] for chunk in packed_rows}) == len(items)


def test_handles_edge_case_rows(spark):
    items = [(1, None, None, 4), (1, None, None, 4), (None, "a", 1, 12), (2, "a", 2, 1)]
    items += [(3, "a", 3, None), (4, "a", 3, 0), (5, "a", 3, -1)]
    packed_df = pack_documents(make_df(spark, ITEM_SCHEMA, items), capacity=11)
    assert rows(packed_df, "doc_id token_start n_tokens bin_id bin_offset") == [
        (1, 0, 4, 1, 0),
        (1, 0, 4, 1, 4),
        (2, 0, 1, 1, 8),
        *[(doc_id, 0, 0, None, None) for doc_id in (3, 4, 5)],
        (None, 0, 11, 0, 0),
        (None, 11, 1, 2, 0),
    ]
