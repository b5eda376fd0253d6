"""Word shingles and compact MinHash sketches for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from casebridge.llm.batches import mix64, split_words

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, half_keys array<long>, parity array<long>"
)
MIN_PARITY_WORDS = 16
HASH_BATCH_SHINGLES = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. Each text gets ``half_keys`` keys of ``half_key_hashes``
    minhashes, and each pair of these forms the key of one LSH table. The defaults give 276 tables of
    6 hashes from only 72 hashes, where standard banding would need 1,656.
    """

    shingle_words: int = 5
    percent: int = 80
    half_keys: int = 24
    half_key_hashes: int = 3

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.half_keys - 1, self.half_key_hashes
        if min(sizes) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} has a value out of range")

    def miss_probability(self) -> float:
        """Return the LSH false negative rate for a pair at the threshold (under 1e-6 by default)."""
        p_match = (self.percent / 100) ** self.half_key_hashes
        return (1 - p_match) ** (self.half_keys - 1) * (
            1 - p_match + self.half_keys * p_match
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the ASCII-lowercased shingle set. A text with too few words forms one shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def are_near(self, left: bytes, right: bytes) -> bool:
        a, b = self.shingles(left), self.shingles(right)
        n_shared = len(a & b)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(a) + len(b) - n_shared
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute a sketch of each text, following ``SKETCH_SCHEMA``.

        Equal shingle sets have the same ``fingerprint``. Each shingle flips one bit of the ``parity``
        bitmap, so the Hamming distance of two bitmaps is at most the size of the sets' symmetric difference.
        """
        shingle_sets = self._hashed_sets(texts)
        seeds = np.arange(1, self.half_keys * self.half_key_hashes + 1, dtype=np.uint64)
        multipliers = mix64(seeds)[:, None] | np.uint64(1)
        long_array_type = pa.list_(pa.int64())
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "half_keys": pa.array(
                [self._half_keys(hashes, multipliers) for hashes in shingle_sets],
                long_array_type,
            ),
            "parity": pa.array(
                list(map(_parity_bitmap, shingle_sets)), long_array_type
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's shingle set as a list of 64-bit hashes."""
        return pa.array(
            [hashes.view(np.int64) for hashes in self._hashed_sets(texts)],
            pa.list_(pa.int64()),
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        encoded = words.values.cast(pa.binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        hashes_per_text = np.split(
            vocab_hashes[np.asarray(encoded.indices)], np.asarray(words.offsets)[1:-1]
        )
        return [self._hashed_shingles(word_hashes) for word_hashes in hashes_per_text]

    def _hashed_shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        n_shingles = len(word_hashes) - width + 1
        hashes = word_hashes[:n_shingles]
        for shift in range(1, width):
            hashes = (
                hashes * np.uint64(0xD6E8FEB86659FD93)
                + word_hashes[shift : shift + n_shingles]
            )
        hashes = np.sort(mix64(hashes))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def _half_keys(self, shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        minhashes = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), HASH_BATCH_SHINGLES):
            hashed = multipliers * shingles[start : start + HASH_BATCH_SHINGLES]
            np.minimum(minhashes, hashed.min(axis=1), out=minhashes)
        return mix64(minhashes).reshape(self.half_keys, -1).sum(axis=1).view(np.int64)


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a parity bitmap whose size is a power of two, with at least three bits per shingle."""
    n_bits = max(64 * MIN_PARITY_WORDS, 1 << (3 * len(shingles)).bit_length())
    flip_counts = np.bincount(
        (shingles & np.uint64(n_bits - 1)).view(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)
