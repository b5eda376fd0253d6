"""Tests for suffix-array deduplication, validated against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from casebridge.llm import jobs
from casebridge.llm.suffix_dedup import remove_repeats
from casebridge.llm.suffixes import multikey_quicksort
from casebridge.operators import relational
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import make_df, rows


def brute_force_remove_repeats(texts, length: int) -> list[tuple]:
    """Return the index, removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in enumerate(encoded):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results


def test_multikey_quicksort_matches_builtin_sort():
    strings = np.random.default_rng(1).choice(
        np.array([0, 1, 255], np.uint8), (3000, 19)
    )
    strings[:, 2:12] = strings[::2] = 7
    sorted_strings = strings[multikey_quicksort(strings)]
    assert list(map(bytes, sorted_strings)) == sorted(map(bytes, strings))


def test_job_matches_brute_force(spark, corpus, corpus_texts):
    expected = []
    for doc_id, spans, kept_bytes in brute_force_remove_repeats(corpus_texts, 200):
        n_bytes = len(corpus_texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert rows(jobs.suffix_array_dedup(spark, corpus)) == expected


def test_removes_frequent_passages_spanning_many_buckets(spark):
    rng = random.Random(7)
    passage = random_text(rng, 60)
    original = random_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 100_000,
        "xyz" * 67,
        random_text(rng, 20_000) + passage,
        *[original] * 30,
    ]
    texts += [apply_random_edits(rng, original, 12) for _ in range(30)]
    for _ in range(300):
        start = rng.randrange(150)
        texts.append(
            random_text(rng, 30)
            + passage[start : start + rng.randint(120, 200)]
            + random_text(rng, 9)
        )
    deduped_df = remove_repeats(make_documents_df(spark, texts), bucket_suffixes=150)
    assert rows(
        deduped_df, "doc_id removed_spans kept_bytes"
    ) == brute_force_remove_repeats(texts, 200)


@pytest.mark.parametrize(
    ("length", "splitter_bytes"), [(2, 10**6), (17, 10**6), (33, 600)]
)
def test_binary_alphabet_repeats_match_across_bucket_boundaries(
    spark, length, splitter_bytes
):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("\0a", [1, 5], k=rng.randrange(300))) for _ in range(100)
    ]
    deduped_df = remove_repeats(
        make_documents_df(spark, texts), length, 1500 // length, splitter_bytes
    )
    assert rows(
        deduped_df, "doc_id removed_spans kept_bytes"
    ) == brute_force_remove_repeats(texts, length)


def test_removes_same_bytes_without_broadcast_join(spark, settings, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(8)
    original = random_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 300),
        *(apply_random_edits(rng, original, 4) for _ in range(5)),
    ]
    deduped_df = remove_repeats(make_documents_df(spark, texts))
    assert rows(
        deduped_df, "doc_id removed_spans kept_bytes"
    ) == brute_force_remove_repeats(texts, 200)


def test_removal_respects_document_boundaries_and_keeps_text_valid_utf8(spark):
    docs = [
        (1, "1abc"),
        (2, "def2"),
        (3, "abcdef"),
        (4, "<wxyzé!"),
        (4, ">wxyzè?"),
        (None, None),
    ]
    docs += [(5, "repeated row")] * 2
    deduped_df = remove_repeats(
        make_df(spark, "doc_id long, text string", docs).coalesce(1), 5
    )
    assert rows(deduped_df, "doc_id text n_bytes n_removed kept_bytes") == [
        (1, "1abc", 4, 0, b"1abc"),
        (2, "def2", 4, 0, b"def2"),
        (3, "abcdef", 6, 0, b"abcdef"),
        (4, "<!", 8, 5, b"<\xa9!"),
        (4, ">?", 8, 5, b">\xa8?"),
        *[(5, "", 12, 12, b"")] * 2,
        (None, None, 0, 0, b""),
    ]
