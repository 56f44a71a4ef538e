"""Pack documents into training sequences with hierarchical best-fit bin packing (after Ding et al., 2024).

Each leaf of a tree packs its partition of the pieces by best-fit decreasing and closes the bins that are nearly full.
Underfull bins go to the parent as single items and are repacked with those of sibling nodes; the root closes all bins.
Packing uses only lengths. Token ids are joined to their placements once, at the end.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillwise.llm.batches import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    struct_array,
    make_text_udf,
)
from tillwise.llm.documents import select_keyed_texts, parallelism
from tillwise.llm.tokenizer import ENCODE_BYTES, Encoder, broadcast_tokenizer
from tillwise.operators.groups import repartition_by_group_count
from tillwise.sources.scratch import materialise, materialise_with_count

_PLACEMENT_SCHEMA = "node long, item long, bin long, offset long, passed_up long"


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences of up to ``capacity`` tokens.

    A bin is closed once its fill ratio reaches ``nearly_full``. A node packs at most about ``max_items`` items. The
    number of leaves is limited so that none gets far fewer than ``min_items``, since best fit needs a variety of
    lengths. Each parent has up to ``fan_in`` children.
    """

    capacity: int = 2048
    nearly_full: float = 0.99
    min_items: int = 2**11
    max_items: int = 2**18
    fan_in: int = 16

    def __post_init__(self) -> None:
        if (
            self.capacity < 1
            or self.min_items < 1
            or not 2 <= self.fan_in <= self.max_items
        ):
            raise ValueError(
                "capacity and min_items must be positive, and fan_in from 2 to max_items"
            )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit). Null or empty
    text yields only the end id. Duplicate rows and rows with a null id are treated as ordinary documents.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    split_udf = make_text_udf(
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>",
        lambda: partial(_encode_and_split, Encoder(*tokenizer.value), capacity, end_id),
        ENCODE_BYTES,
    )
    return select_keyed_texts(docs).select("doc_id", inline(split_udf("text")))


def pack(pieces: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``. ``length`` must be from 1 to the capacity."""
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    rows, num_rows = materialise_with_count(
        rows.withColumn("item", monotonically_increasing_id())
    )
    target_parallelism = min(
        parallelism(pieces.sparkSession), num_rows // settings.min_items
    )
    num_nodes = max(1, target_parallelism, math.ceil(num_rows / settings.max_items))
    items = rows.select(
        pmod(xxhash64("item"), lit(num_nodes)).alias("node"), "item", "row.length"
    )

    levels, node_offset = [], 0
    while True:
        levels.append(materialise(_pack_level(items, num_nodes, node_offset, settings)))
        if num_nodes == 1:
            break
        node_offset = node_offset + num_nodes
        num_nodes = math.ceil(num_nodes / settings.fan_in)
        underfull_bins = levels[-1].filter(col("passed_up").isNotNull())
        items = underfull_bins.select(col("node") % num_nodes, "bin", "passed_up").toDF(
            "node", "item", "length"
        )

    placements = levels.pop().select("item", "bin", "offset")
    for level in reversed(levels):
        placements = level.join(
            placements.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).select(
            "item",
            coalesce("outer_bin", "bin").alias("bin"),
            (col("offset") + coalesce("shift", lit(0))).alias("offset"),
        )
    return rows.join(placements, "item").select(
        "row.*", col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence: its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in order, in the bin that leaves the least free space. Return the items' bins and offsets."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r of the mask is set while some bin has exactly r free slots.
    free_space_mask = num_bins = 0
    bins, offsets = [], []
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _pack_level(
    items: DataFrame, num_nodes: int, node_offset: int, settings: PackingSettings
) -> DataFrame:
    """Pack each node's items. The first item of a bin promoted to the parent holds the bin's size in ``passed_up``."""
    # A node promotes only its emptiest bins and closes the rest, so that its parent stays within max_items.
    max_promoted = 0 if num_nodes == 1 else settings.max_items // settings.fan_in

    def pack_node(node_items: pa.Table) -> pa.Table:
        node_items = node_items.sort_by(
            [("length", "descending"), ("item", "ascending")]
        )
        lengths = node_items["length"].fill_null(0).to_numpy()
        if lengths[0] > settings.capacity or lengths[-1] < 1:
            raise ValueError(f"Lengths must lie between 1 and {settings.capacity}")
        bins, offsets = best_fit(lengths.tolist(), settings.capacity)
        bin_sizes = np.bincount(bins, lengths).astype(np.int64)
        is_promoted = bin_sizes < settings.nearly_full * settings.capacity
        is_promoted[np.argsort(bin_sizes, kind="stable")[max_promoted:]] = False
        return pa.table(
            {
                "node": node_items["node"],
                "item": node_items["item"],
                "bin": (node_offset + node_items["node"].to_numpy()) << 32 | bins,
                "offset": offsets,
                "passed_up": pa.array(
                    bin_sizes[bins], mask=~(is_promoted[bins] & (offsets == 0))
                ),
            }
        )

    return (
        repartition_by_group_count(items, ["node"])
        .groupBy("node")
        .applyInArrow(pack_node, _PLACEMENT_SCHEMA)
    )


def _encode_and_split(
    encoder: Encoder, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    token_ids, token_offsets = encoder.encode(texts)
    token_ids = np.insert(token_ids, token_offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    num_full_pieces, remainders = np.divmod(np.diff(token_offsets), capacity)
    list_offsets = lengths_to_offsets(num_full_pieces + 1)
    text_indices = offsets_to_row_indices(list_offsets)
    piece_indices = np.arange(len(text_indices)) - list_offsets[text_indices]
    lengths = np.where(piece_indices == 0, remainders[text_indices] + 1, capacity)
    piece_offsets = lengths_to_offsets(lengths)
    pieces = struct_array(
        piece=piece_indices.astype(np.int32),
        start=piece_offsets[:-1] - piece_offsets[list_offsets[text_indices]],
        length=lengths,
        ids=binary_array(token_ids, piece_offsets),
    )
    return pa.ListArray.from_arrays(list_offsets, pieces)
