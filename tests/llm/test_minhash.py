"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import pytest

from casebridge.llm import jobs, minhash
from casebridge.llm.minhash import drop_near_duplicates, find_near_duplicates
from casebridge.llm.shingles import SimilarityConfig
from casebridge.operators import relational
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    reference_connected_components,
)
from tests.support import make_df, rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_dedup(texts, shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {" ".join(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    labels = reference_connected_components(len(texts), edges)
    return [
        (i, len(shingle_sets[i]), label, label == i) for i, label in enumerate(labels)
    ]


def test_job_matches_brute_force(spark, corpus, corpus_texts):
    assert rows(jobs.minhash_dedup(spark, corpus)) == brute_force_dedup(corpus_texts, 4)


def test_chains_hot_buckets_and_edge_cases_without_broadcast_joins(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(minhash, "CROWD", 5)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(6)
    base_text = random_text(rng, 170)
    template = random_text(rng, 90)
    long_text = random_text(rng, 20_000)
    chain = [random_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 200),
        apply_random_edits(rng, long_text, 900),
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(2, 4)) for _ in range(200)]
    texts += [f"{template} {random_text(rng, rng.randint(5, 30))}" for _ in range(100)]
    texts += [
        "One Two",
        "one\ttwo ",
        "one two three",
        "É",
        "é",
        *[random_text(rng, 50)] * 150,
    ]
    rng.shuffle(texts)
    assert rows(
        find_near_duplicates(make_documents_df(spark, texts))
    ) == brute_force_dedup(texts, 5)


def test_hot_bucket_from_shared_template_avoids_pairwise_comparison(spark, monkeypatch):
    rng, max_bucket_sizes = random.Random(15), []
    template = random_text(rng, 150)
    texts = [f"{template} {random_text(rng, 50)}" for _ in range(400)]

    def pair_join_spy(left, right, keys):
        max_bucket_sizes.append(
            max([0, *(row["count"] for row in right.groupBy(keys).count().collect())])
        )
        return relational.pair_join(left, right, keys)

    monkeypatch.setattr(minhash, "CROWD", 10)
    monkeypatch.setattr(minhash, "pair_join", pair_join_spy)
    assert (
        find_near_duplicates(make_documents_df(spark, texts))
        .filter("NOT kept")
        .isEmpty()
    )
    assert max(max_bucket_sizes) <= 10


def test_similarity_threshold_is_inclusive(spark):
    # Documents with 160 and 200 shingles have different bitmap sizes.
    doc_specs = [("a", 160), ("a", 200), ("b", 159), ("b", 200)]
    texts = [
        " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))
        for prefix, n_shingles in doc_specs
    ]
    result = find_near_duplicates(make_documents_df(spark, texts))
    assert rows(result, "doc_id component_id") == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    docs = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "A"),
        (None, "b"),
        (None, "c"),
        (3, None),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string", docs)
    )
    assert rows(deduplicated_df) == [
        (1, "a"),
        (1, "b"),
        (3, None),
        (4, None),
        (None, "c"),
    ]


def test_similarity_config_defaults_and_validation():
    assert SimilarityConfig().miss_probability() < 1e-6
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(half_keys=1)
