"""A counting quotient filter (Pandey et al., 2017) over 64-bit fingerprints, built and merged in bulk."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tillwise.llm.batches import lengths_to_offsets, concat_ranges, run_offsets

_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """A counting filter that indexes slots by a fingerprint's leading bits (its quotient) and stores the remainder.

    Remainders with the same quotient form a sorted run, shifted right by earlier runs. Three flag bits per slot mark
    which quotients are occupied, where runs end, and which slots hold the count of the preceding remainder.
    Fingerprints are stored losslessly, so filters of any size merge exactly.
    """

    quotient_bits: int
    slots: np.ndarray
    flags: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """Build a filter from a non-empty array of distinct, ascending fingerprints and their counts."""
        has_counter = counts > 1
        slot_offsets = lengths_to_offsets(1 + has_counter)
        quotient_bits = int(slot_offsets[-1] / _MAX_LOAD_FACTOR).bit_length()
        quotients = (fingerprints >> 64 - quotient_bits).astype(np.int64)
        positions = (
            np.maximum.accumulate(quotients - slot_offsets[:-1]) + slot_offsets[:-1]
        )
        slots = np.zeros(positions[-1] + 2, np.uint64)
        occupied, run_ends, is_counter = flags = np.zeros((3, len(slots)), bool)
        slots[positions] = fingerprints << quotient_bits >> quotient_bits
        slots[positions[has_counter] + 1] = counts[has_counter]
        occupied[quotients] = is_counter[positions[has_counter] + 1] = True
        run_ends[(positions + has_counter)[run_offsets(quotients)[1:] - 1]] = True
        return cls(quotient_bits, slots, flags)

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge the filters' sorted entries, summing the counts of equal fingerprints."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        run_starts = run_offsets(fingerprints[order])[:-1]
        return cls.of(
            fingerprints[order[run_starts]], np.add.reduceat(counts[order], run_starts)
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending fingerprints and their counts. The n-th run belongs to the n-th occupied quotient."""
        occupied, run_ends, is_counter = self.flags
        quotients = np.flatnonzero(occupied)
        ends = np.flatnonzero(run_ends) + 1
        starts = np.maximum(quotients, np.concatenate([[0], ends[:-1]]))
        positions = concat_ranges(starts, ends - starts)
        high_bits = (
            np.repeat(quotients.astype(np.uint64), ends - starts)
            << 64 - self.quotient_bits
        )
        is_remainder = ~is_counter[positions]
        positions = positions[is_remainder]
        return high_bits[is_remainder] | self.slots[positions], np.where(
            is_counter[positions + 1], self.slots[positions + 1], 1
        )

    def to_bytes(self) -> bytes:
        header = np.array([self.quotient_bits, len(self.slots)], np.uint32)
        return (
            header.tobytes() + self.slots.tobytes() + np.packbits(self.flags).tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        quotient_bits, num_slots = np.frombuffer(data, np.uint32, 2).tolist()
        flags = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=8 + 8 * num_slots), count=3 * num_slots
        )
        return cls(
            quotient_bits,
            np.frombuffer(data, np.uint64, num_slots, offset=8),
            flags.view(bool).reshape(3, num_slots),
        )
