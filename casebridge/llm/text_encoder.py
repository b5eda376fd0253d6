"""Encode texts to the same token ids as the ``tokenizers`` library while minimizing calls to it."""

import os
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casebridge.llm.batches import (
    CACHE_BYTES,
    WordCache,
    to_list_array,
    concat_lists,
    slice_by_size,
    split_words,
)

# The library's output uses about 1 KB of memory per text plus 100 bytes per token.
ENCODE_BATCH_BYTES = 2**16
# Latin, Greek and Cyrillic letters, none of which combines with an adjacent character.
LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x391, 0x460)])))

_ID_LIST_TYPE = pa.list_(pa.int32())


class TextEncoder:
    """Encodes texts with a tokenizer file, without adding special tokens.

    Each of two fast paths is enabled only if it matches the tokenizer's output on probe strings. If
    the tokenizer discards whitespace, texts are encoded word by word and the results are cached. If it
    preprocesses each letter independently, alphabetic words are passed directly to its model.
    """

    def __init__(self, tokenizer_bytes: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = self._letter_spellings()
        self._letters = letters = "".join(map(chr, self._spellings))
        self._model_cached = WordCache(self._run_model)
        self._encode_cached = WordCache(self._encode_words, CACHE_BYTES // 2)

        probes = [
            letters,
            letters[::-1] + punctuation,
            "a1",
            *(f"Word{char}" for char in punctuation),
        ]
        probes += [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if self._encode_words(pa.array(probes)) != self._encode_each(pa.array(probes)):
            self._encode_cached = WordCache(self._encode_each)
        probes = [f"{sep}in{sep}to{sep * 2}1{sep}2.{sep}'s" for sep in whitespace]
        drops_whitespace = self._encode_by_word(pa.array(probes)) == self._encode_each(
            pa.array(probes)
        )
        self.encode = self._encode_by_word if drops_whitespace else self._encode_each

    def _letter_spellings(self) -> dict[int, str]:
        """Map code points to their normalized, pre-tokenized form, for letters that yield one piece."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        translation_table = {}
        for letter in LETTERS:
            normalized = normalizer.normalize_str(letter) if normalizer else letter
            pieces = (
                pre_tokenizer.pre_tokenize_str(normalized)
                if pre_tokenizer
                else [(normalized, None)]
            )
            if len(pieces) == 1:
                translation_table[ord(letter)] = pieces[0][0]
        return translation_table

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], _ID_LIST_TYPE)]
        for batch_slice in slice_by_size(pc.binary_length(texts), ENCODE_BATCH_BYTES):
            batch = texts[batch_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_arrays)

    def _run_model(self, normalized_words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in normalized_words.to_pylist():
            for token in tokenize(word):
                ids.append(token.id)
            offsets.append(len(ids))
        return to_list_array(pa.array(ids, pa.int32()), offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, passing alphabetic stems directly to the model.

        Trailing punctuation and non-alphabetic words go through the full tokenizer.
        """
        stems = pc.ascii_rtrim(words, punctuation)
        is_alphabetic = pc.equal(pc.utf8_ltrim(stems, self._letters), "")
        stems = pc.if_else(is_alphabetic, stems, "").to_pylist()
        normalized_stems = pa.array(
            [stem.translate(self._spellings) for stem in stems], pa.string()
        )
        remainders = pc.if_else(
            is_alphabetic, pc.utf8_ltrim(words, self._letters), words
        ).dictionary_encode()
        id_lists = pa.concat_arrays(
            [
                self._model_cached(normalized_stems),
                self._encode_each(remainders.dictionary),
            ]
        )
        index_pairs = np.column_stack(
            [np.arange(len(words)), len(words) + np.asarray(remainders.indices)]
        )
        return concat_lists(
            id_lists.take(index_pairs.ravel()), np.arange(0, index_pairs.size + 1, 2)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        return concat_lists(self._encode_cached(words.values), words.offsets)
