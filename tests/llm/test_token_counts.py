"""Validate count-only Viterbi against the unigram models in ``tokenizers`` and ``sentencepiece``."""

import itertools

import pyarrow as pa
import pytest
import tokenizers
from sentencepiece import SentencePieceProcessor

from casebridge.llm import jobs
from casebridge.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.samples import make_documents_df, make_sample_texts
from tests.support import rows


def reference_token_counts(proto, texts) -> list[int]:
    """Count tokens with the ``tokenizers`` library, allowing only ``NORMAL`` pieces to match."""
    vocabulary = [
        (piece.piece, piece.score)
        for piece in proto.pieces
        if piece.type == piece.NORMAL
    ]
    model = tokenizers.models.Unigram([("￿", vocabulary[0][1]), *vocabulary], unk_id=0)
    normalize = SentencePieceProcessor(model_proto=proto.SerializeToString()).normalize
    tokenized = [model.tokenize(normalize(text or "")) for text in texts]
    return [
        sum(1 if token.id else len(token.value.encode()) for token in tokens)
        for tokens in tokenized
    ]


def assert_counts_match_sentencepiece(proto, texts):
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    model_bytes = proto.SerializeToString()
    expected = [
        len(ids)
        for ids in SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    ]
    assert UnigramCounter(model_bytes).count(pa.array(texts)).to_pylist() == expected


def test_job_counts_match_tokenizers_library(spark, corpus, corpus_texts, piece_proto):
    expected = reference_token_counts(piece_proto, corpus_texts)
    assert rows(jobs.token_counts(spark, corpus)) == list(enumerate(expected))


def test_handles_edge_case_texts(spark, piece_file, piece_proto):
    texts = make_sample_texts()
    counts_df = count_tokens(make_documents_df(spark, texts), piece_file)
    assert rows(counts_df, "doc_id n_tokens") == list(
        enumerate(reference_token_counts(piece_proto, texts))
    )


@pytest.mark.parametrize("variant", ["piece_proto", "proto_without_bytes"])
def test_counts_match_sentencepiece_when_float32_is_exact(request, variant):
    proto = request.getfixturevalue(variant)
    for piece in proto.pieces:
        piece.score = max(piece.score, -32_000)
    assert_counts_match_sentencepiece(proto, make_sample_texts()[1:])


def test_ties_are_broken_by_longest_final_piece(proto_without_bytes):
    # Score each piece as its negative length so all segmentations tie; "c" has no standalone piece.
    del proto_without_bytes.pieces[3:]
    for piece in ["▁", "a", "b", "ab", "ba", "aab", "bab", "abba", "▁a", "bc", "a▁b"]:
        proto_without_bytes.pieces.add(piece=piece, score=-len(piece))
    texts = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product("abc x", repeat=size)
    ]
    assert_counts_match_sentencepiece(proto_without_bytes, texts)


def test_rejects_user_defined_pieces(piece_proto):
    piece_proto.pieces[500].type = piece_proto.pieces[500].USER_DEFINED
    with pytest.raises(ValueError, match="user-defined"):
        UnigramCounter(piece_proto.SerializeToString())
