"""SentencePiece model loading, vocabulary access and pre-tokenization into words."""

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from casebridge.llm.batches import to_list_array, flatten_to_bytes

# SentencePiece represents a space with this character.
SPACE_MARKER = "▁"


class PieceModel:
    """Model data needed by encoders. ``ids`` and ``scores`` cover NORMAL pieces only."""

    def __init__(self, model_bytes: bytes):
        self.proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        pieces = self.proto.pieces
        if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in pieces):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        self.ids = {
            piece.piece: i
            for i, piece in enumerate(pieces)
            if piece.type == piece.NORMAL
        }
        self.scores = {piece: pieces[i].score for piece, i in self.ids.items()}
        self.byte_fallback = self.proto.trainer_spec.byte_fallback
        self.processor = SentencePieceProcessor(model_proto=model_bytes)
        self._crosses_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.ids
        )

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Normalize each text with the model's rules and split it before every run of spaces.

        If any piece in the vocabulary spans a word boundary, each text is returned as a single word.
        """
        normalized = pa.array(self.processor.normalize(texts.to_pylist()), pa.string())
        data, text_offsets = flatten_to_bytes(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if not self._crosses_words:
            byte0, byte1, byte2 = SPACE_MARKER.encode()
            space_pos = np.flatnonzero(data == byte0)
            space_pos = space_pos[
                (data[space_pos + 1] == byte1) & (data[space_pos + 2] == byte2)
            ]
            is_boundary[space_pos[np.diff(space_pos, prepend=-4) > 3]] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return to_list_array(words, np.searchsorted(word_offsets, text_offsets))
