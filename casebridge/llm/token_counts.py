"""Count tokens under a unigram vocabulary using Viterbi search without backpointers.

An Aho-Corasick automaton finds every vocabulary match in a word, ordered by end position. For each
position, the search stores only the best score so far and the corresponding token count.
"""

import math
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from casebridge.llm.batches import WordCache, map_texts, segment_sums, broadcast_model
from casebridge.llm.piece_model import PieceModel

# Subtracted from the lowest piece score in the vocabulary to score an unknown character.
UNKNOWN_PENALTY = 10.0
# Placeholders for unknown characters of one to four bytes. Lone surrogates never occur in valid text.
PLACEHOLDER_CHARS = "\ud801\ud802\ud803\ud804"


class UnigramCounter:
    """Counts the tokens in the highest-scoring segmentation of each text.

    Ties at a position are broken in favour of the longest final piece, as in the unigram tokenizers
    of SentencePiece and the ``tokenizers`` library. Scores are summed in double precision, as in
    ``tokenizers``; SentencePiece uses single precision, so rounding can change its segmentation.
    With byte fallback, an unknown character counts as one token per byte. Without it, each run of
    unknown characters counts as one token.
    """

    def __init__(self, model_bytes: bytes):
        self._model = model = PieceModel(model_bytes)
        alphabet = set("".join(model.scores))
        self._foreign = re.compile(f"[^{re.escape(''.join(sorted(alphabet)))}]")
        self._automaton = ahocorasick.Automaton()
        for piece, score in model.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1, False))

        unknown_char_sizes = {
            char: len(char.encode()) for char in alphabet - model.scores.keys()
        }
        unknown_char_sizes |= {
            char: size for size, char in enumerate(PLACEHOLDER_CHARS, 1)
        }
        score = min(model.scores.values()) - UNKNOWN_PENALTY
        for char, size in unknown_char_sizes.items():
            count_rule = (size, False) if model.byte_fallback else (1, True)
            self._automaton.add_word(char, (1, score, *count_rule))
        self._automaton.make_automaton()
        self._count_words = WordCache(
            lambda words: pa.array(map(self._count_word, words.to_pylist()), pa.int32())
        )

    def _count_word(self, word: str) -> int:
        word = self._foreign.sub(
            lambda match: PLACEHOLDER_CHARS[len(match[0].encode()) - 1], word
        )
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(best_scores)
        ends_in_unknown = [False] * len(best_scores)
        # Matches with the same end arrive longest first, so the strict comparison keeps the longest on ties.
        for last_index, (length, score, n_tokens, fuse_unknown) in self._automaton.iter(
            word
        ):
            end = last_index + 1
            start = end - length
            score += best_scores[start]
            if score > best_scores[end]:
                best_scores[end], ends_in_unknown[end] = score, fuse_unknown
                counts[end] = (
                    counts[start] + n_tokens - (fuse_unknown and ends_in_unknown[start])
                )
        return counts[-1]

    def count(self, texts: pa.Array) -> pa.Array:
        words = self._model.words(texts)
        return pa.array(segment_sums(self._count_words(words.values), words.offsets))


def token_count(text: str | Column, model_file: str) -> Column:
    """Return a column of token counts, treating a SentencePiece file's scores as a unigram model.

    Null and empty texts have zero tokens. BOS and EOS tokens are not counted.
    """
    get_counter = broadcast_model(model_file, UnigramCounter)
    return map_texts(lambda texts: get_counter().count(texts), "long", text)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add or replace the ``n_tokens`` column of ``docs``, keeping all rows and without a shuffle."""
    return docs.withColumn("n_tokens", token_count("text", model_file))
