"""Substring deduplication with a suffix tree partitioned by variable-length prefixes (Mansour et al., 2011).

1. Only one copy of each exact duplicate text is indexed, and all windows of every copy count as repeats.
2. Prefixes are extended until their suffixes fit in a task's memory. A prefix that is still too frequent at full
   depth is a known repeat, so its suffixes are never shuffled.
3. A window can repeat only if its anchor does: a shorter n-gram (minimiser) shared by identical windows. Anchors are
   about a tenth of all positions and are checked first, which keeps clearly unique text out of the shuffle.
4. The remaining suffixes are grouped by prefix, and each group builds its subtree. Every leaf below a full-depth
   internal node starts a repeat, and runs of such leaves at consecutive positions are the maximal repeats.

The texts are shuffled once, by document; the joins with each step's results reuse that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from tillwise.llm.batches import (
    flatten_lists,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    iter_slices,
)
from tillwise.llm.documents import KEY_COLUMNS, group_count, select_keyed_texts
from tillwise.llm.suffix_tree import (
    CHAINS_SCHEMA,
    PACKETS_SCHEMA,
    Suffixes,
    chains,
    isin_sorted,
    find_repeat_positions,
)
from tillwise.llm.words import SPANS_SCHEMA, doubling_widths
from tillwise.operators.joins import skew_safe_join
from tillwise.sources.scratch import materialise_with_count, materialise_with_metric

GROUP_SUFFIXES = 2**21
MAX_FREQUENT_PREFIXES = 2**23

_KEY = ["document", "tag"]
_BYTES_PER_WORD = 6
# A prefix is extended if it would fill a quarter of a group, which corresponds to this many sampled suffixes.
_FREQUENT_IN_SAMPLE = 16


def remove_repeats(
    docs: DataFrame, window: int = 35, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position, in the same text or another.

    Words are split on ASCII whitespace and compared without normalisation; all occurrences are removed. Each row
    yields ``doc_id``, ``n_words``, the maximal repeated ``spans``, their total length ``n_covered``, and the ``text``
    without them. Null text is treated as empty, a null id is treated like any other id, and duplicate rows count as
    repeats of each other. ``group_suffixes`` controls the subtree size and does not affect the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    compact_key = coalesce(*KEY_COLUMNS).alias("document"), F.hash("text_hash").alias(
        "tag"
    )
    texts = select_keyed_texts(docs).select("doc_id", "text", *compact_key)
    digests = texts.select(
        *_KEY,
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("size"),
    )
    digests, total_bytes = materialise_with_metric(digests, F.sum("size"))
    plan = _plan_partitions(
        texts, (total_bytes or 1) / _BYTES_PER_WORD, window, group_suffixes
    )
    texts = texts.join(_find_exact_duplicates(digests).hint("merge"), _KEY, "left")
    deduplicated = texts.filter(~col("is_spare").eqNullSafe(True))
    repeated_anchors = plan.repeats(
        _map_slices(deduplicated, plan.deal_anchors, PACKETS_SCHEMA), levels=1
    )
    suffixes = _map_slices(
        deduplicated.join(repeated_anchors, _KEY, "left"),
        plan.deal_suffixes,
        PACKETS_SCHEMA,
    )
    with_repeats = texts.join(
        plan.repeats(suffixes, len(doubling_widths(window))), _KEY, "left"
    )
    return _map_slices(
        with_repeats,
        plan.cut,
        f"doc_id long, n_words long, spans {SPANS_SCHEMA}, n_covered long, text string",
    )


@dataclass(frozen=True)
class _PartitionPlan:
    """Partitions suffixes into ``groups``, given the sorted fingerprints of the ``frequent`` prefixes."""

    window: int
    groups: int
    frequent: Broadcast

    @property
    def anchor_level(self) -> int:
        return max((self.window // 2).bit_length() - 1, 0)

    def deal_anchors(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        level = self.anchor_level
        suffixes = Suffixes(rows, 1 << level)
        anchors = suffixes.anchors(
            suffixes.words.windows(self.window), self.window, level
        )
        distinct_anchors = anchors[run_offsets(anchors)[:-1]]
        return suffixes.deal(
            distinct_anchors, range(level, level + 1), self.frequent.value, self.groups
        )

    def deal_suffixes(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        suffixes = Suffixes(rows, self.window)
        windows = suffixes.words.windows(self.window)
        anchors = suffixes.anchors(windows, self.window, self.anchor_level)
        run_bounds = run_offsets(anchors)
        is_repeated = self._known_repeats(
            suffixes, self.anchor_level, anchors[run_bounds[:-1]]
        )
        candidates = windows[
            concat_ranges(
                run_bounds[:-1][is_repeated], np.diff(run_bounds)[is_repeated]
            )
        ]
        return suffixes.deal(
            candidates, range(len(suffixes.depths)), self.frequent.value, self.groups
        )

    def repeats(self, leaves: DataFrame, levels: int) -> DataFrame:
        """Build each group's subtree and merge the repeat positions into consecutive runs per document."""
        n_groups = self.groups
        positions = leaves.groupBy("group").applyInArrow(
            lambda group: find_repeat_positions(group, levels, n_groups), PACKETS_SCHEMA
        )
        return positions.groupBy("group").applyInArrow(chains, CHAINS_SCHEMA)

    def cut(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        suffixes = Suffixes(rows, self.window)
        windows = suffixes.words.windows(self.window)
        has_duplicate = np.repeat(rows["is_spare"].is_valid(), suffixes.words.counts)[
            windows
        ]
        starts = windows[has_duplicate | self._known_repeats(suffixes, -1, windows)]
        columns = suffixes.words.cut(starts, starts + self.window)
        columns["text"] = columns["text"].cast(rows["text"].type)
        return pa.record_batch(
            {"doc_id": rows["doc_id"], "n_words": suffixes.words.counts, **columns}
        )

    def _known_repeats(
        self, suffixes: Suffixes, level: int, starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``starts`` that the subtrees reported or that have a frequent prefix at ``level``."""
        (run_starts, offsets), (run_lengths, _) = flatten_lists(
            suffixes.rows["starts"]
        ), flatten_lists(suffixes.rows["lengths"])
        is_repeated = np.zeros(len(suffixes.words.starts), bool)
        is_repeated[
            concat_ranges(
                suffixes.words.offsets[offsets_to_row_indices(offsets)] + run_starts,
                run_lengths,
            )
        ] = True
        return is_repeated[starts] | isin_sorted(
            self.frequent.value, suffixes.prefixes[level][starts]
        )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return the keys of duplicated texts, with ``is_spare`` true for all but the smallest key of each text."""
    digest_counts = digests.groupBy("digest").agg(
        F.min(struct(*_KEY)).alias("first"), count("*").alias("copies")
    )
    duplicates = skew_safe_join(
        digests, digest_counts.filter(col("copies") > 1), ["digest"]
    )
    return duplicates.groupBy(*_KEY).agg(
        every(struct(*_KEY) != col("first")).alias("is_spare")
    )


def _plan_partitions(
    texts: DataFrame, estimated_words: float, window: int, group_suffixes: int
) -> _PartitionPlan:
    """Find the frequent prefixes from a sample of all suffixes; at most ``MAX_FREQUENT_PREFIXES`` are broadcast."""
    spark = texts.sparkSession
    n_groups = group_count(spark, estimated_words, group_suffixes)
    rate = min(1.0, 4 * _FREQUENT_IN_SAMPLE * n_groups / estimated_words)
    seeded = texts.select("text", monotonically_increasing_id().alias("seed"))
    prefix_counts = (
        _map_slices(seeded, partial(_sample_prefixes, window, rate), "prefix long")
        .groupBy("prefix")
        .count()
    )
    min_count = _FREQUENT_IN_SAMPLE
    frequent, n_frequent = materialise_with_count(
        prefix_counts.filter(col("count") >= min_count)
    )
    while n_frequent > MAX_FREQUENT_PREFIXES:
        min_count *= 2
        frequent, n_frequent = materialise_with_count(
            frequent.filter(col("count") >= min_count)
        )
    fingerprints = (
        frequent.select("prefix").toArrow()["prefix"].to_numpy().view(np.uint64)
    )
    return _PartitionPlan(
        window, n_groups, spark.sparkContext.broadcast(np.sort(fingerprints))
    )


def _sample_prefixes(window: int, rate: float, rows: pa.RecordBatch) -> pa.RecordBatch:
    suffixes = Suffixes(rows, window)
    words = suffixes.words
    sampled = np.flatnonzero(
        np.random.default_rng(rows["seed"][0].as_py()).random(len(words.starts)) < rate
    )
    suffix_lengths = words.offsets[words.text_of(sampled) + 1] - sampled
    fingerprints = [
        prefixes[sampled[suffix_lengths >= depth]]
        for prefixes, depth in zip(suffixes.prefixes, suffixes.depths)
    ]
    return pa.record_batch({"prefix": np.concatenate(fingerprints).view(np.int64)})


def _map_slices(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield func(batch[row_slice])

    return rows.mapInArrow(map_batches, schema)
