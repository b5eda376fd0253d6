"""SentencePiece BPE encoding and decoding, vectorised over all the words of a batch.

The symbols of all words are stored in one flat array. Each merge step uses a segmented minimum to
find the best-ranked pair in every word (leftmost on ties), merges those pairs at once, and compacts
the array. A word is dropped from the array when it has no mergeable pairs left. The token ids match
those of the ``sentencepiece`` library.
"""

import codecs
import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from casebridge.llm.batches import (
    WordCache,
    to_list_array,
    lengths_to_offsets,
    flatten_to_bytes,
    concat_lists,
    map_texts,
    slice_by_size,
    broadcast_model,
)
from casebridge.llm.piece_model import SPACE_MARKER, PieceModel

# Vectorised merging takes one step per merge, so a heap is faster for words above this length.
LONG_WORD = 256
DECODE_BATCH_IDS = 2**20
ABSORBED = NO_PIECE = -1
# Control pieces decode to nothing but end a byte sequence. This invalid UTF-8 byte does the same.
CONTROL = b"\xff"


class PieceEncoder:
    """BPE encoder. A symbol is a piece id, or a code point offset by the vocabulary size."""

    def __init__(self, model_bytes: bytes):
        self._model = model = PieceModel(model_bytes)
        if model.proto.trainer_spec.model_type != model.proto.trainer_spec.BPE:
            raise ValueError("The model is not a BPE model")
        self._size = vocab_size = len(model.proto.pieces)
        scores = np.array([piece.score for piece in model.proto.pieces])
        # Equal scores share a rank. The last entry is the rank of NO_PIECE.
        self._ranks = np.append(np.unique(-scores, return_inverse=True)[1], vocab_size)

        symbols = model.ids | {
            char: vocab_size + ord(char) for char in set("".join(model.ids))
        }
        pairs = sorted(
            (symbols[piece[:split]] << 32 | symbols[piece[split:]], piece_id)
            for piece, piece_id in model.ids.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        )
        self._pairs, self._pair_pieces = np.array([*pairs, (2**62, NO_PIECE)]).T.copy()
        bigrams = {pair for piece in model.ids for pair in pairwise(piece)}
        self._neighbours = np.array([symbols[a] << 32 | symbols[b] for a, b in bigrams])
        self._symbol_ids = np.full(vocab_size + 0x110000, NO_PIECE, np.int32)
        self._symbol_ids[[symbols[piece] for piece in model.ids]] = list(
            model.ids.values()
        )
        byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)]
        self._byte_ids = np.array(model.processor.piece_to_id(byte_pieces), np.int32)
        self._encode_cached = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._model.words(texts)
        return concat_lists(self._encode_cached(words.values), words.offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(words)
        text = data.tobytes().decode()
        symbols = (
            np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
            + self._size
        )
        starts = self._cut_long_words(symbols, np.asarray(pc.utf8_length(words)))
        lengths = np.diff(starts)
        word_idx = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        is_short = (lengths <= LONG_WORD)[word_idx]
        symbols[is_short] = self._merge_in_steps(symbols[is_short], word_idx[is_short])
        for index in np.flatnonzero(lengths > LONG_WORD):
            span = slice(starts[index], starts[index + 1])
            self._merge_by_heap(text[span], symbols[span])
        return self._ids_of(symbols, data, offsets)

    def _cut_long_words(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return word offsets, splitting long words at character bigrams that no piece contains.

        This reduces text in scripts without spaces, such as Chinese, to short words.
        """
        positions = np.flatnonzero(np.repeat(lengths > LONG_WORD, lengths))
        is_known_bigram = np.isin(
            symbols[positions - 1] << 32 | symbols[positions], self._neighbours
        )
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[lengths_to_offsets(lengths)] = is_boundary[
            positions[~is_known_bigram]
        ] = True
        return np.flatnonzero(is_boundary)

    def _pieces_at(
        self, places: np.ndarray, symbols: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the piece each symbol at ``places`` forms with the next in its word, or NO_PIECE."""
        next_pos = np.minimum(places + 1, len(symbols) - 1)
        pairs = symbols[places] << 32 | symbols[next_pos]
        pair_idx = np.searchsorted(self._pairs, pairs)
        is_piece = (
            (self._pairs[pair_idx] == pairs)
            & (word_idx[places] == word_idx[next_pos])
            & (places < next_pos)
        )
        return np.where(is_piece, self._pair_pieces[pair_idx], NO_PIECE)

    def _merge_in_steps(self, symbols: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the final symbol starting at each character, or ABSORBED."""
        result, char_pos = np.full(len(symbols), ABSORBED), np.arange(len(symbols))
        pieces = self._pieces_at(char_pos, symbols, word_idx)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            best = np.minimum.reduceat(
                self._ranks[pieces] << 32 | np.arange(len(word_idx)), starts
            )
            has_pair = best >> 32 < self._size
            is_active = np.repeat(has_pair, np.diff(starts, append=len(word_idx)))
            result[char_pos[~is_active]] = symbols[~is_active]

            merge_pos = best[has_pair] & 0xFFFFFFFF
            symbols[merge_pos], is_active[merge_pos + 1] = pieces[merge_pos], False
            merge_pos = np.cumsum(is_active)[merge_pos] - 1
            symbols, word_idx, pieces, char_pos = (
                a[is_active] for a in (symbols, word_idx, pieces, char_pos)
            )
            changed_pos = np.concatenate([merge_pos[merge_pos > 0] - 1, merge_pos])
            pieces[changed_pos] = self._pieces_at(changed_pos, symbols, word_idx)
        return result

    def _merge_by_heap(self, word: str, symbols: np.ndarray) -> None:
        """Merge one word's ``symbols`` in place, in the same order as ``_merge_in_steps``."""
        ids, scores = self._model.ids, self._model.scores
        ends = list(range(1, len(word) + 1))
        prev_starts = list(range(-1, len(word)))
        heap: list[tuple[float, int, int, int]] = []

        def push_candidate(left: int) -> None:
            if left >= 0 and (right := ends[left]) < len(word):
                if (piece := word[left : ends[right]]) in ids:
                    heapq.heappush(heap, (-scores[piece], left, right, ends[right]))

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            _, left, right, end = heapq.heappop(heap)
            if ends[left] == right and ends[right] == end:
                symbols[left], symbols[right] = ids[word[left:end]], ABSORBED
                ends[left], ends[right], prev_starts[end] = end, ABSORBED, left
                push_candidate(prev_starts[left])
                push_candidate(left)

    def _ids_of(
        self, symbols: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return each word's token ids. Unknown characters use byte fallback, or one id per run."""
        is_final = symbols != ABSORBED
        starts = np.flatnonzero(data & 0xC0 != 0x80)[is_final]
        ids = np.repeat(
            self._symbol_ids[symbols[is_final]], np.diff(starts, append=len(data))
        )
        is_unknown = ids == NO_PIECE
        is_emitted = is_unknown.copy()
        if not self._model.byte_fallback:
            follows_unknown = np.append(False, is_unknown)
            follows_unknown[offsets] = False
            is_emitted &= ~follows_unknown[:-1]
        is_emitted[starts] |= ~is_unknown[starts]
        ids[is_unknown] = self._byte_ids[data[is_unknown]]
        return to_list_array(ids[is_emitted], lengths_to_offsets(is_emitted)[offsets])


def _replace_invalid_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "" if error.object[error.start] in CONTROL else "\ufffd", error.start + 1


class PieceDecoder:
    """Decodes lists of token ids to text."""

    def __init__(self, model_bytes: bytes):
        proto = PieceModel(model_bytes).proto
        if proto.denormalizer_spec.precompiled_charsmap:
            raise ValueError("Models with denormalization rules are not supported")
        strips_whitespace = proto.normalizer_spec.remove_extra_whitespaces
        dummy_prefix = (
            SPACE_MARKER
            if proto.normalizer_spec.add_dummy_prefix or strips_whitespace
            else ""
        )

        def to_surface(piece, prefix: str) -> bytes:
            if piece.type == piece.BYTE:
                return bytes.fromhex(piece.piece[3:5]).replace(
                    CONTROL, "\ufffd".encode()
                )
            special = {
                piece.CONTROL: CONTROL,
                piece.UNKNOWN: proto.trainer_spec.unk_surface.encode(),
            }
            return special.get(
                piece.type,
                piece.piece.removeprefix(prefix).replace(SPACE_MARKER, " ").encode(),
            )

        leading_surfaces = [to_surface(piece, dummy_prefix) for piece in proto.pieces]
        self._opens_text = [
            text != CONTROL and bool(text or not strips_whitespace)
            for text in leading_surfaces
        ]
        self._surfaces = pa.array(
            [to_surface(piece, "") for piece in proto.pieces] + leading_surfaces
        )
        codecs.register_error("replace_byte", _replace_invalid_byte)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._opens_text)
        ids = np.array(id_lists.flatten().fill_null(-1), np.int32)
        if ((ids < 0) | (ids >= vocab_size)).any():
            raise ValueError(f"Token ids must lie between 0 and {vocab_size - 1}")
        offsets = lengths_to_offsets(np.asarray(pc.list_value_length(id_lists)))
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            # Strip the dummy prefix space that encoding added to the first piece of each text.
            for pos in range(start, end):
                piece_id = ids[pos]
                ids[pos] += vocab_size
                if self._opens_text[piece_id]:
                    break
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(ids), offsets), pa.scalar(b"")
        )
        return pa.array(
            [raw.decode(errors="replace_byte") for raw in joined.to_pylist()], "string"
        )


def encode(text: str | Column, model_file: str) -> Column:
    """Encode text to token ids, without BOS or EOS. Null and empty texts give an empty array."""
    encoder = broadcast_model(model_file, PieceEncoder)
    return map_texts(lambda texts: encoder().encode(texts), "array<int>", text)


def encoded_length(text: str | Column, model_file: str) -> Column:
    """Count the tokens that ``encode`` produces, without transferring the ids to Spark."""
    encoder = broadcast_model(model_file, PieceEncoder)
    return map_texts(
        lambda texts: encoder().encode(texts).value_lengths(), "int", text
    ).cast("long")


def decode(ids: str | Column, model_file: str) -> Column:
    """Decode an array of token ids to text.

    A null array is treated as empty, null ids are skipped, each invalid UTF-8 byte becomes U+FFFD,
    and an id outside the vocabulary raises an error.
    """
    decoder = broadcast_model(model_file, PieceDecoder)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slice_by_size(id_lists.value_lengths(), DECODE_BATCH_IDS):
                yield decoder().decode(id_lists[chunk])

    return decode_udf(coalesce(array_compact(ids), array()).cast("array<int>"))


def encode_and_decode(text: str | Column, model_file: str) -> Column:
    """Return the token ``ids`` and the ``decoded`` text, to show where the round trip is lossy."""
    codec = broadcast_model(
        model_file,
        lambda model_bytes: (PieceEncoder(model_bytes), PieceDecoder(model_bytes)),
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec()
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    return map_texts(round_trip, "ids array<int>, decoded string", text)
