"""Building blocks for a word-level suffix tree, truncated at a fixed depth (Na et al., 2003) and partitioned by prefix.

A suffix's path has one edge for each of the depths 1, 2, 4, ... up to the window size. An edge is labelled with a
fingerprint of the whole prefix up to that depth, so a leaf takes a few bytes regardless of word length. A subtree is
stored as its sorted leaves and their longest common prefix (LCP) array (Abouelhoda et al., 2004).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa

from tillwise.llm.batches import binary_array, concat_ranges, run_offsets, text_bytes
from tillwise.llm.words import (
    TokenizedTexts,
    doubling_widths,
    hash_pairs,
    iter_ngram_ids,
)

PACKETS_SCHEMA = "group long, records binary"
CHAINS_SCHEMA = "document long, tag int, starts array<int>, lengths array<int>"

_POSITION_DTYPE = np.dtype([("document", "<i8"), ("tag", "<i4"), ("start", "<i4")])


class Suffixes:
    """The suffixes of a batch of documents. ``prefixes[level][word]`` is a suffix's prefix fingerprint at a level."""

    def __init__(self, batch: pa.RecordBatch, depth: int):
        self.rows = batch
        self.words = TokenizedTexts(batch["text"])
        self.depths = doubling_widths(depth)
        self.prefixes = list(iter_ngram_ids(self.words.hashes(), depth))

    def anchors(self, window_starts: np.ndarray, window: int, level: int) -> np.ndarray:
        """Return the start of each window's minimiser at ``level``. Identical windows select the same n-gram."""
        fingerprints = self.prefixes[level]
        sort_keys = fingerprints >> 32 << 32 | np.arange(
            len(fingerprints), dtype=np.uint64
        )
        *_, rolling_min = iter_ngram_ids(
            sort_keys, window - self.depths[level] + 1, np.minimum
        )
        return (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)

    def deal(
        self,
        starts: np.ndarray,
        levels: range,
        frequent_prefixes: np.ndarray,
        n_groups: int,
    ) -> pa.RecordBatch:
        """Partition the suffixes into packed groups by their shortest prefix that is not in ``frequent_prefixes``.

        A suffix whose longest prefix is frequent is a known repeat and is excluded from the shuffle.
        """
        starts = starts[
            ~isin_sorted(frequent_prefixes, self.prefixes[levels[-1]][starts])
        ]
        prefixes_by_level = [self.prefixes[level][starts] for level in levels]
        partition_keys = prefixes_by_level[0].copy()
        skewed_indices = np.arange(len(starts))
        for longer_prefixes in prefixes_by_level[1:]:
            skewed_indices = skewed_indices[
                isin_sorted(frequent_prefixes, partition_keys[skewed_indices])
            ]
            partition_keys[skewed_indices] = longer_prefixes[skewed_indices]

        leaves = np.empty(len(starts), leaf_dtype(len(levels)))
        row_indices = self.words.text_of(starts)
        for edge, fingerprints in enumerate(prefixes_by_level[:-1]):
            leaves["inner"][:, edge] = fingerprints >> 56
        leaves["last"], leaves["start"] = (
            prefixes_by_level[-1],
            starts - self.words.offsets[row_indices],
        )
        for key in ("document", "tag"):
            leaves[key] = self.rows[key].to_numpy()[row_indices]
        return _pack_by_group(leaves, partition_keys % n_groups)


class Subtree:
    """The suffix tree over one group's leaves."""

    def __init__(self, packed: pa.Array, levels: int):
        dtype = leaf_dtype(levels)
        raw = text_bytes(packed)[0].reshape(-1, dtype.itemsize)
        path_bytes = dtype.fields["document"][1]
        order = np.argsort(
            np.ascontiguousarray(raw[:, :path_bytes]).view(f"S{path_bytes}").ravel()
        )
        self.leaves = raw[order].view(dtype).ravel()
        inner = self.leaves["inner"]
        last = self.leaves["last"]
        same_edge = np.column_stack([inner[1:] == inner[:-1], last[1:] == last[:-1]])
        self._shared_edges = np.logical_and.accumulate(same_edge, axis=1).sum(axis=1)

    def internal_nodes(self, min_edges: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first leaf index and leaf count of each topmost internal node at least ``min_edges`` deep."""
        bounds = np.flatnonzero(
            np.diff(self._shared_edges >= min_edges, prepend=False, append=False)
        )
        return bounds[::2], bounds[1::2] - bounds[::2] + 1


def find_repeat_positions(group: pa.Table, levels: int, n_groups: int) -> pa.Table:
    """Return the positions of one group's leaves below full-depth internal nodes, repartitioned by document."""
    tree = Subtree(group["records"].combine_chunks(), levels)
    positions = tree.leaves[concat_ranges(*tree.internal_nodes(levels))][
        list(_POSITION_DTYPE.names)
    ].astype(_POSITION_DTYPE)
    positions = _dedup_sorted(positions)
    doc_hashes = hash_pairs(
        positions["document"].astype(np.uint64), positions["tag"].astype(np.uint64)
    )
    return pa.table(_pack_by_group(positions, doc_hashes % n_groups))


def chains(group: pa.Table) -> pa.Table:
    """Merge consecutive positions into runs and return their ``starts`` and ``lengths`` for each document."""
    positions = _dedup_sorted(
        text_bytes(group["records"].combine_chunks())[0].view(_POSITION_DTYPE)
    )
    doc_bounds = run_offsets(positions[["document", "tag"]])
    run_bounds = np.union1d(
        doc_bounds, run_offsets(positions["start"] - np.arange(len(positions)))
    )
    to_list_array = partial(
        pa.ListArray.from_arrays, np.searchsorted(run_bounds, doc_bounds)
    )
    return pa.table(
        {
            **{key: positions[key][doc_bounds[:-1]] for key in ("document", "tag")},
            "starts": to_list_array(positions["start"][run_bounds[:-1]]),
            "lengths": to_list_array(np.diff(run_bounds).astype(np.int32)),
        }
    )


def leaf_dtype(levels: int) -> np.dtype:
    """Return the leaf dtype: 8-bit inner edge labels and a 64-bit last one, 112 bits in all for a 35-word window."""
    return np.dtype(
        [("inner", "u1", (levels - 1,)), ("last", ">u8"), *_POSITION_DTYPE.descr]
    )


def isin_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _dedup_sorted(positions: np.ndarray) -> np.ndarray:
    positions = positions[
        np.lexsort([positions[name] for name in reversed(_POSITION_DTYPE.names)])
    ]
    return positions[run_offsets(positions)[:-1]]


def _pack_by_group(records: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
    """Pack each group's records into one binary row, which is much cheaper to shuffle than one row per record."""
    order = np.argsort(group, kind="stable")
    group_bounds = run_offsets(group[order])
    packed = binary_array(records[order], group_bounds).cast(pa.binary())
    return pa.record_batch(
        {"group": group[order[group_bounds[:-1]]].astype(np.int64), "records": packed}
    )
