"""Fixtures for the tokenizer models and the sample corpus."""

from pathlib import Path

import pyarrow.parquet
import pytest
from sentencepiece import sentencepiece_model_pb2

from casebridge.llm import jobs


@pytest.fixture(scope="session")
def piece_file() -> str:
    return jobs.tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture
def piece_proto(piece_file):
    """A fresh copy of the SentencePiece model proto that a test can modify."""
    return sentencepiece_model_pb2.ModelProto.FromString(Path(piece_file).read_bytes())


@pytest.fixture
def proto_without_bytes(piece_proto):
    """A model variant that disables byte fallback and collapses repeated spaces."""
    non_byte_pieces = [
        piece for piece in piece_proto.pieces if piece.type != piece.BYTE
    ]
    piece_proto.ClearField("pieces")
    piece_proto.pieces.extend(non_byte_pieces)
    piece_proto.trainer_spec.byte_fallback = False
    piece_proto.normalizer_spec.remove_extra_whitespaces = True
    return piece_proto


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> list[str]:
    """The sample corpus texts, indexed by ``doc_id``."""
    table = pyarrow.parquet.read_table(f"{corpus}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()
