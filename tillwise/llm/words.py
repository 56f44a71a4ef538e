"""Vectorised word tokenization and hashing for a batch of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from tillwise.llm.batches import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    struct_array,
    text_bytes,
)

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

# Words up to this length are hashed in vectorised eight-byte chunks; longer words are hashed individually.
_MAX_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_ONE = 0xBF58476D1CE4E5B9
_MIX_TWO = 0x94D049BB133111EB


class TokenizedTexts:
    """Texts split on ``separators``. Words are indexed across the batch, and ``offsets`` marks the text boundaries."""

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, fold_case: bool = False
    ):
        self.data, self.byte_offsets = text_bytes(texts, separators[:1])
        raw = self.data.tobytes()
        self._spelling = raw.lower() if fold_case else raw
        self._inside = np.frombuffer(
            raw.translate(bytes(code not in separators for code in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def spelled(self) -> pa.Array:
        """Return each word as a byte string."""
        return binary_array(
            np.frombuffer(self._spelling, np.uint8)[self._inside],
            lengths_to_offsets(self.lengths),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = self._spelling + bytes(8)
        uint64_view = np.ndarray(len(self._spelling), "<u8", padded, strides=1)
        hashes = self.lengths.astype(np.uint64) * _GOLDEN
        hashes = mix64(
            hashes
            ^ uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        extents = zip(self.starts[pending].tolist(), self.lengths[pending].tolist())
        long_hashes = (
            xxhash.xxh3_64_intdigest(padded[start : start + length])
            for start, length in extents
        )
        hashes[pending] = np.fromiter(long_hashes, np.uint64)
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def spaced(self, values: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-word values with ``gap`` zeros after each text. Return the array and each text's start index."""
        starts = self.offsets[:-1] + gap * np.arange(len(self.counts))
        padded = np.zeros(len(values) + gap * len(self.counts), values.dtype)
        padded[concat_ranges(starts, self.counts)] = values
        return padded, starts

    def shingles(
        self, values: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded values, each shingle's start index in them, and the offsets of each text's shingles.

        A non-empty text with fewer than ``width`` words produces one zero-padded shingle.
        """
        padded, starts = self.spaced(values, width)
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return padded, concat_ranges(starts, counts), lengths_to_offsets(counts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def cut(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        """Merge overlapping or adjacent word ranges within each text and remove them.

        Returns, per text, the ``spans`` (zero-based word indices, end exclusive), their total length ``n_covered``,
        and the remaining ``text``. Separators on both sides of a span are kept, so words are never concatenated.
        """
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        text_indices = self.text_of(starts)
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        starts = starts[is_new_span]
        ends = max_ends[np.roll(is_new_span, -1)]
        text_indices = text_indices[is_new_span]
        span_offsets = lengths_to_offsets(
            np.bincount(text_indices, minlength=len(self.counts))
        )
        spans = struct_array(
            start=starts - self.offsets[text_indices],
            end=ends - self.offsets[text_indices],
        )

        byte_starts = self.starts[starts]
        byte_ends = self.starts[ends - 1] + self.lengths[ends - 1]
        boundaries = np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        keep_mask[self.byte_offsets[1:] - 1] = False
        removed_bytes = lengths_to_offsets(byte_ends - byte_starts)[
            span_offsets
        ] + np.arange(len(span_offsets))
        return {
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "n_covered": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            "text": binary_array(
                self.data[keep_mask], self.byte_offsets - removed_bytes
            ).view(pa.large_string()),
        }

    def repeated(self, hashes: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        """Count, per text, the selected words whose hash duplicates that of an earlier selected word."""
        shift = 64 - len(self.counts).bit_length()
        keys = np.sort(
            offsets_to_row_indices(self.offsets)[word_indices].astype(np.uint64)
            << shift
            | hashes[word_indices] >> 64 - shift
        )
        duplicate_text_indices = keys[1:][keys[1:] == keys[:-1]] >> shift
        return np.bincount(
            duplicate_text_indices.astype(np.int64), minlength=len(self.counts)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ values >> 30) * _MIX_ONE
    values = (values ^ values >> 27) * _MIX_TWO
    return values ^ values >> 31


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * _GOLDEN + right)


def number_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense, collision-free integer id to each distinct pair."""
    return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1]


def doubling_widths(width: int) -> list[int]:
    """Return the powers of two below ``width``, followed by ``width`` itself."""
    return [min(1 << power, width) for power in range((width - 1).bit_length() + 1)]


def iter_ngram_ids(
    ids: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = hash_pairs,
) -> Iterator[np.ndarray]:
    """For each n in :func:`doubling_widths`, yield the ids of the n-grams starting at each word."""
    current_width = 1
    for target_width in doubling_widths(width):
        if step := target_width - current_width:
            ids = combine(ids[:-step], ids[step:])
            current_width = target_width
        yield ids
