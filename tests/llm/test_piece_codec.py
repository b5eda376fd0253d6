"""Tests for the vectorized BPE codec, validated against the sentencepiece library."""

import hashlib
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from casebridge.llm import jobs, piece_codec
from casebridge.llm.piece_codec import PieceDecoder, PieceEncoder
from tests.llm.samples import make_documents_df, make_sample_texts
from tests.support import make_df, rows

PROTO_FIXTURES = ["piece_proto", "proto_without_bytes"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_job_digests_match_sentencepiece(spark, corpus, corpus_texts, piece_file):
    processor = SentencePieceProcessor(model_file=piece_file)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, ids in enumerate(processor.encode(corpus_texts))
    ]
    assert rows(jobs.sentencepiece_codec(spark, corpus)) == expected


def test_column_functions_handle_edge_case_texts(spark, piece_file):
    texts = make_sample_texts()
    processor = SentencePieceProcessor(model_file=piece_file)
    result_df = make_documents_df(spark, texts).withColumn(
        "ids", piece_codec.encode("text", piece_file)
    )
    result_df = result_df.withColumn("back", piece_codec.decode("ids", piece_file))
    expected_ids = processor.encode([text or "" for text in texts])
    assert rows(result_df, "doc_id ids back") == [
        (doc_id, ids, processor.decode(ids)) for doc_id, ids in enumerate(expected_ids)
    ]


@pytest.mark.parametrize("variant", PROTO_FIXTURES)
@pytest.mark.parametrize("long_word", [0, 10**6])
def test_stepwise_and_heap_merges_match_sentencepiece(
    request, monkeypatch, variant, long_word
):
    monkeypatch.setattr(piece_codec, "LONG_WORD", long_word)
    proto = request.getfixturevalue(variant)
    rng = random.Random(3)
    fragments = [piece.piece for piece in proto.pieces] + list(" \n-=*😀") * 2000
    texts = make_sample_texts()[1:] + [
        "".join(rng.choices(fragments, k=12)) for _ in range(3000)
    ]
    model_bytes = proto.SerializeToString()
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert PieceEncoder(model_bytes).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("variant", PROTO_FIXTURES)
def test_decoding_random_ids_matches_sentencepiece(request, variant):
    model_bytes = request.getfixturevalue(variant).SerializeToString()
    rng = random.Random(4)
    processor = SentencePieceProcessor(model_proto=model_bytes)
    id_pool = [
        *range(300),
        *[0, 1, 2, processor.piece_to_id("▁"), processor.piece_to_id("▁▁")] * 30,
    ]
    id_lists = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(5000)]
    expected = [processor.decode(ids) for ids in id_lists]
    assert PieceDecoder(model_bytes).decode(pa.array(id_lists)).to_pylist() == expected


def test_decode_skips_nulls_and_rejects_out_of_range_ids(
    spark, piece_file, piece_proto
):
    ids_df = make_df(spark, "ids array<int>", [(None,), ([None, 3 + ord("a")],)])
    assert rows(ids_df.select(piece_codec.decode("ids", piece_file).alias("text"))) == [
        ("",),
        ("a",),
    ]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        PieceDecoder(piece_proto.SerializeToString()).decode(pa.array([[32_000]]))
