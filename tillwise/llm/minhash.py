"""MinHash signatures, their sequential Bayesian comparison (Satuluri and Parthasarathy, 2012), and exact checks.

These are the routines that tasks run on one slice of texts or one bounded tile of candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from tillwise.llm.batches import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    struct_array,
    text_bytes,
)
from tillwise.llm.words import (
    TokenizedTexts,
    hash_pairs,
    mix64,
    iter_ngram_ids,
    number_pairs,
)


@dataclass(frozen=True)
class MinHashSettings:
    """Documents are near copies if the Jaccard similarity of their ``shingle_words``-grams reaches ``threshold``.

    ``miss_probability`` sets both the number of bands, each of ``band_rows`` hashes, and the posterior probability
    below which a candidate is given up; signatures are compared ``batch_hashes`` at a time. A block of candidates
    holds about ``block_documents`` documents or ``block_shingles`` shingles, and a task at most two blocks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 5
    batch_hashes: int = 32
    block_documents: int = 256
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and miss_probability lie between 0 and 1, and a shingle has a word"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-self.threshold**self.band_rows)
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly on it is judged without rounding."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def least_matches(self) -> dict[int, int]:
        """After each batch, the hashes compared so far and how many must agree for a pair to stay."""
        seen = [*range(self.batch_hashes, self.hashes, self.batch_hashes), self.hashes]
        risk = self.miss_probability / len(seen)
        return {
            count: sum(chance < risk for chance in posterior(count, self.threshold))
            for count in seen
        }


def posterior(compared: int, threshold: float) -> list[float]:
    """For 0, 1, ... agreeing hashes, the probability that the similarity reaches the threshold.

    Under a uniform prior this is the tail of a beta distribution, which equals a binomial sum.
    """
    trials = compared + 1
    logs = (
        math.log(math.comb(trials, agreed))
        + agreed * math.log(threshold)
        + (trials - agreed) * math.log1p(-threshold)
        for agreed in range(trials)
    )
    return list(accumulate(map(math.exp, logs)))


def shingle_sets(width: int, texts: pa.Array) -> pa.ListArray:
    """The sorted, distinct 64-bit fingerprints of each text's shingles."""
    words = TokenizedTexts(texts, fold_case=True)
    spaced, starts, offsets = words.shingles(words.hashes(), width)
    *_, names = iter_ngram_ids(spaced, width)
    ordered = map(np.sort, np.split(names[starts].view(np.int64), offsets[1:-1]))
    sets = [own[run_offsets(own)[:-1]] for own in ordered]
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(own) for own in sets]), np.concatenate(sets)
    )


def sketch(settings: MinHashSettings, texts: pa.Array) -> pa.StructArray:
    """Each text's ``n_shingles``, a 128-bit ``digest`` of its shingle set, and its ``signature``."""
    sets = shingle_sets(settings.shingle_words, texts)
    shingles = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy()
    sizes = np.diff(offsets).astype(np.int64)
    values = shingles.astype(np.uint32)
    firsts = offsets[:-1][sizes > 0]
    multipliers = (
        mix64(np.arange(1, settings.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.zeros((len(texts), settings.hashes), np.uint32)
    signatures[sizes > 0] = np.array(
        [np.minimum.reduceat(values * factor, firsts) for factor in multipliers]
    ).T
    return struct_array(
        n_shingles=sizes,
        digest=[
            xxhash.xxh3_128_digest(own) for own in np.split(shingles, offsets[1:-1])
        ],
        signature=binary_array(
            signatures.ravel(), np.arange(len(texts) + 1) * settings.hashes
        ),
    )


def screen(band_rows: int, least_matches: dict[int, int], tile: pa.Table) -> pa.Table:
    """Compare the signatures of a tile's candidates batch by batch, giving up each pair as soon as it is unlikely.

    Candidates share a band and differ in ``side`` and ``component``. The documents with a surviving pair come back
    with their ``place`` among those, and one bit for each later place in ``partners``.
    """
    signatures = (
        text_bytes(tile["signature"].combine_chunks())[0]
        .view(np.uint32)
        .reshape(len(tile), -1)
    )
    bands = np.zeros((len(tile), signatures.shape[1] // band_rows), np.uint64)
    for row in range(band_rows):
        bands = hash_pairs(bands, signatures[:, row::band_rows])
    candidates = (bands[:, None] == bands).any(axis=2)
    for apart in (tile["side"].to_numpy(), tile["component"].to_numpy()):
        candidates &= apart[:, None] != apart
    left, right = np.nonzero(np.triu(candidates, 1))

    matches, done = np.zeros(len(left), np.int64), 0
    for compared, least in least_matches.items():
        matches += (
            signatures[left, done:compared] == signatures[right, done:compared]
        ).sum(axis=1)
        likely = matches >= least
        left = left[likely]
        right = right[likely]
        matches = matches[likely]
        done = compared

    survivors, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    partners = np.zeros((len(survivors), len(survivors)), bool)
    partners[places[: len(left)], places[len(left) :]] = True
    bits = pa.array(
        [row.tobytes() for row in np.packbits(partners, axis=1)], pa.binary()
    )
    rows = tile.select(["lead", "tile", "doc_id", "text_hash"]).take(survivors)
    return rows.append_column("place", [np.arange(len(survivors))]).append_column(
        "partners", bits
    )


def confirm(width: int, ratio: Fraction, tile: pa.Table) -> pa.Table:
    """Check a screened tile's pairs on their full shingle sets, and link each document to the least of its group.

    Shingles are numbered by their words, not hashed. A pair that earlier links already connect needs no check.
    """
    tile = tile.sort_by("place")
    words = TokenizedTexts(tile["text"].combine_chunks(), fold_case=True)
    spaced, starts, offsets = words.shingles(
        words.spelled().dictionary_encode().indices.to_numpy() + 1, width
    )
    *_, names = iter_ngram_ids(spaced, width, number_pairs)
    entries = np.sort(offsets_to_row_indices(offsets) << 32 | names[starts])
    entries = entries[run_offsets(entries)[:-1]]
    shingles = entries & 0xFFFFFFFF
    offsets = run_offsets(entries >> 32)
    sizes = np.diff(offsets)
    present = np.zeros(len(spaced), bool)

    ids = tile["doc_id"].to_numpy()
    groups = ids.copy()
    for place, bits in enumerate(tile["partners"].to_pylist()):
        others = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))
        others = others[groups[others] != groups[place]]
        if not len(others):
            continue
        own = shingles[offsets[place] : offsets[place + 1]]
        present[own] = True
        hits = present[shingles[concat_ranges(offsets[others], sizes[others])]]
        present[own] = False
        shared = np.add.reduceat(
            hits, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
        )
        similar = ratio.denominator * shared >= ratio.numerator * (
            sizes[place] + sizes[others] - shared
        )
        joined = np.append(groups[others[similar]], groups[place])
        groups[np.isin(groups, joined)] = joined.min()
    return pa.table({"node": ids, "component": groups}).filter(ids != groups)
