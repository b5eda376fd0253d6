"""Sparse suffix sampling and duplicate window detection within one sorted bucket of suffixes.

A window is a substring of the minimum match length. Its anchor (minimizer) is the short substring
with the smallest hash, so equal windows have their anchors at the same offset, and adjacent windows
usually share an anchor. Only suffixes that start at an anchor are sorted: about one in 85 for
200-byte windows. Each suffix record stores the bytes of the windows it covers::

    context:  | reach bytes before | anchor | reach bytes after |
    window w: context[w : w + length], for w from first to last

Two windows with the same w are equal if their suffixes share a long enough common prefix in both
directions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from casebridge.llm.batches import lengths_to_offsets, mix64

HASH_BATCH_BYTES = 2**16
CHUNK_SUFFIXES = 2**16
COPY_BATCH_SUFFIXES = 2**12


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each unsorted range is partitioned three ways on the pivot's eight bytes at the current depth. Only
    the equal partition advances to the next eight bytes. Each step is vectorized across all ranges.
    """
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    keys = padded.view(">u8")
    order = np.arange(len(strings))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(strings)], [0]])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        range_ids = np.repeat(np.arange(len(starts)), sizes)
        rows = order[_expand_ranges(starts, sizes)]
        values = keys[rows, depths[range_ids]].astype(np.uint64)
        pivots = values[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][range_ids]
        sides = (values >= pivots).astype(np.int8) + (values > pivots)
        sizes = np.bincount(3 * range_ids + sides, minlength=3 * len(starts)).reshape(
            -1, 3
        )
        starts = starts[:, None] + sizes.cumsum(axis=1) - sizes
        for side in range(3):
            order[_expand_ranges(starts[:, side], sizes[:, side])] = rows[sides == side]
        starts = starts.ravel()
        sizes = sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    is_mismatch = left != right
    first_mismatch = is_mismatch.argmax(axis=1)
    return np.where(
        is_mismatch[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        left.shape[1],
    )


def _build_suffix_array(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of ``strings`` and its longest common prefix (LCP) array.

    Each LCP entry is the length of the prefix shared with the previous string in sorted order.
    """
    order = multikey_quicksort(strings)
    lcp = np.zeros(len(order), int)
    for start in range(1, len(order), COPY_BATCH_SUFFIXES):
        sorted_batch = strings[order[start - 1 : start + COPY_BATCH_SUFFIXES]]
        lcp[start : start + COPY_BATCH_SUFFIXES] = _common_prefix_length(
            sorted_batch[1:], sorted_batch[:-1]
        )
    return order, lcp


def identity_hashes(suffixes: np.ndarray) -> np.ndarray:
    """Return a deterministic hash of each suffix's document key and position."""
    hashes = np.zeros(len(suffixes), np.uint64)
    for field in ("id", "hash", "origin"):
        hashes = mix64(hashes + suffixes[field].astype(np.uint64))
    return hashes


@dataclass(frozen=True)
class Windows:
    """Extracts and compares the sparse suffixes that cover all windows of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not 2 <= self.length <= 2**14:
            raise ValueError("Windows must have between 2 and 16,384 bytes")

    @property
    def anchor(self) -> int:
        return min(32, 1 << (self.length // 8).bit_length())

    @property
    def reach(self) -> int:
        return self.length - self.anchor

    @property
    def dtype(self) -> np.dtype:
        """The suffix record type: row key, context offset in the text, window range and context.

        If identical suffixes directly follow a suffix, ``run_end`` is the end offset of the last one.
        """
        header_fields = [
            ("id", "i8"),
            ("hash", "i4"),
            ("origin", "i4"),
            ("run_end", "i4"),
        ]
        context_field = ("context", "u1", self.length + self.reach)
        return np.dtype(
            [*header_fields, ("first", "i2"), ("last", "i2"), context_field]
        )

    def strings(self, suffixes: np.ndarray, backward: bool) -> np.ndarray:
        """Return each anchor and the bytes that follow it, reading in reverse if ``backward``."""
        context = suffixes["context"]
        return (context[:, ::-1] if backward else context)[:, self.reach :]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the position of each window's anchor, breaking hash ties by leftmost position."""
        multiplier = np.uint32(0x9E3779B1)
        hashes, span = data.astype(np.uint32), 1
        while span < self.anchor:
            mixed = hashes[:-span] * multiplier
            hashes = (mixed ^ (mixed >> 15)) + hashes[span:]
            span = 2 * span
        min_keys = (hashes * multiplier) & np.uint32(0xFFFF0000) | np.arange(
            len(hashes), dtype=np.uint32
        )
        span = 1
        while step := min(span, self.reach + 1 - span):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        return min_keys & np.uint32(0xFFFF)

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, first and last window, and anchor of each run of same-anchor windows."""
        anchors = np.zeros(max(len(data) - self.length + 1, 0), np.uint32)
        step = HASH_BATCH_BYTES - self.length + 1
        for start in range(0, len(anchors), step):
            anchors[start : start + step] = start + self._anchors(
                data[start : start + HASH_BATCH_BYTES]
            )
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[np.clip([offsets, offsets - self.length + 1], 0, len(anchors))] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        first_starts = boundaries[:-1]
        last_starts = boundaries[1:] - 1
        text_indices = np.searchsorted(offsets, first_starts, side="right") - 1
        in_bounds = last_starts + self.length <= offsets[text_indices + 1]
        text_indices = text_indices[in_bounds]
        first_starts = first_starts[in_bounds]
        last_starts = last_starts[in_bounds]
        return (
            text_indices,
            first_starts,
            last_starts,
            anchors[first_starts].astype(np.int64),
        )

    def suffixes(
        self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield chunks of suffix records for the texts in ``data``, delimited by ``offsets``.

        Each text's suffixes depend only on that text, so task retries produce the same records. A
        periodic region, which has an anchor in every period, is collapsed into its first suffix.
        """
        text_indices, first_starts, last_starts, anchors = self._runs(data, offsets)
        if not len(text_indices):
            return
        origins = anchors - self.reach
        first_windows = (first_starts - origins).astype("i2")
        last_windows = (last_starts - origins).astype("i2")
        context_view = sliding_window_view(
            np.pad(data, self.reach), self.length + self.reach
        )
        positions = np.arange(context_view.shape[1], dtype="i2")

        def get_contexts(indices: np.ndarray) -> np.ndarray:
            mask = (positions >= first_windows[indices, None]) & (
                positions - self.length < last_windows[indices, None]
            )
            return context_view[anchors[indices]] * mask

        def split_chunks(indices: np.ndarray) -> list[np.ndarray]:
            return np.split(
                indices, range(CHUNK_SUFFIXES, len(indices), CHUNK_SUFFIXES)
            )

        is_duplicate = np.zeros(len(text_indices), bool)
        is_candidate = (
            (np.diff(text_indices) == 0)
            & (np.diff(first_windows) == 0)
            & (np.diff(last_windows) == 0)
        )
        for chunk in split_chunks(np.flatnonzero(is_candidate)):
            is_duplicate[chunk + 1] = (
                get_contexts(chunk) == get_contexts(chunk + 1)
            ).all(axis=1)
        run_heads = np.flatnonzero(~is_duplicate)
        for chunk, run_tails in zip(
            split_chunks(run_heads),
            split_chunks(np.append(run_heads[1:], len(text_indices)) - 1),
        ):
            text_index = text_indices[chunk]
            records = np.zeros(len(chunk), self.dtype)
            records["id"], records["hash"] = ids[text_index], hashes[text_index]
            records["origin"] = origins[chunk] - offsets[text_index]
            records["run_end"] = (run_tails > chunk) * (
                last_starts[run_tails] + self.length - offsets[text_index]
            )
            records["first"], records["last"] = (
                first_windows[chunk],
                last_windows[chunk],
            )
            for start in range(0, len(chunk), COPY_BATCH_SUFFIXES):
                batch_slice = slice(start, start + COPY_BATCH_SUFFIXES)
                records["context"][batch_slice] = get_contexts(chunk[batch_slice])
            yield records

    def compare(
        self, suffixes: np.ndarray, splitters: Sequence[np.ndarray], backward: bool
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the duplicate spans within a bucket and the suffixes that may match in other buckets.

        A window can have a duplicate in another bucket only if it matches one of this bucket's two
        ``splitters`` over its full extent in the sort direction. One representative suffix is
        returned for each such distinct window.
        """
        strings = self.strings(suffixes, backward)
        splitter_lcp = np.zeros(len(suffixes), int)
        for splitter in splitters:
            matches = np.flatnonzero(
                (strings[:, : self.anchor] == splitter[: self.anchor]).all(axis=1)
            )
            splitter_lcp[matches] = np.maximum(
                splitter_lcp[matches], _common_prefix_length(strings[matches], splitter)
            )

        order, forward_lcp = _build_suffix_array(self.strings(suffixes, backward=False))
        max_lcp = np.max(
            [forward_lcp, np.roll(forward_lcp, -1), splitter_lcp[order]], axis=0
        )
        is_candidate = (max_lcp >= self.anchor) | (suffixes["run_end"][order] > 0)
        order = order[is_candidate]
        forward_lcp = forward_lcp[is_candidate]
        suffixes = suffixes[order]
        splitter_lcp = splitter_lcp[order]
        backward_order, backward_lcp = _build_suffix_array(
            self.strings(suffixes, backward=True)
        )
        backward_rank = np.argsort(backward_order)

        # Suffixes match over a whole window if they fall in the same LCP interval in both sort orders.
        first_windows = suffixes["first"].copy()
        last_windows = suffixes["last"].copy()
        is_duplicate, is_unresolved = np.zeros((2, self.reach + 1, len(suffixes)), bool)
        for window in range(self.reach + 1):
            forward_len = self.anchor + window
            backward_len = self.length - window
            covering = np.flatnonzero(
                (first_windows <= window) & (window <= last_windows)
            )
            group_ids = np.cumsum(forward_lcp < forward_len)[covering] << 32
            group_ids |= np.cumsum(backward_lcp < backward_len)[backward_rank[covering]]
            _, unique_indices, group_ids, group_sizes = np.unique(
                group_ids, return_index=True, return_inverse=True, return_counts=True
            )
            is_duplicate[window, covering] = group_sizes[group_ids] > 1
            representatives = covering[unique_indices]
            is_unresolved[window, representatives] = splitter_lcp[representatives] >= (
                backward_len if backward else forward_len
            )

        has_run = suffixes["run_end"] > 0
        is_duplicate[first_windows[has_run], has_run] = True
        duplicates = self._narrowed(suffixes, is_duplicate)
        spans = {
            "id": duplicates["id"],
            "hash": duplicates["hash"],
            "start": duplicates["origin"] + duplicates["first"],
            "end": np.maximum(
                duplicates["origin"] + duplicates["last"] + self.length,
                duplicates["run_end"],
            ),
        }
        suffixes["run_end"] = 0
        return spans, self._narrowed(suffixes, is_unresolved)

    def _narrowed(self, suffixes: np.ndarray, window_mask: np.ndarray) -> np.ndarray:
        """Return the suffixes with a flagged window, trimmed to their first and last flagged windows."""
        is_flagged = window_mask.any(axis=0)
        trimmed = suffixes[is_flagged]
        window_mask = window_mask[:, is_flagged]
        trimmed["first"] = window_mask.argmax(axis=0)
        trimmed["last"] = self.reach - window_mask[::-1].argmax(axis=0)
        return trimmed
