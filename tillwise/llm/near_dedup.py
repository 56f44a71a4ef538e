"""Near-duplicate detection: MinHash LSH candidates, pruned by posterior bounds and then verified exactly.

Candidate pairs are never materialised as rows. Buckets with the same minimum document id form a neighbourhood, which
is split into tiles of bounded size. One task screens a tile's signatures, another verifies the remaining candidates
against their texts, and at most one edge per document is emitted.

Most neighbourhoods fit in one tile. In larger ones the minimum-id document is replicated to every tile, which connects
a large cluster of near duplicates at linear cost. A second pass then compares documents across tiles if they are still
unconnected and share enough shingles with other components to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from tillwise.llm import minhash
from tillwise.llm.batches import make_text_udf
from tillwise.llm.components import connected_components
from tillwise.llm.documents import KEY_COLUMNS, select_keyed_texts
from tillwise.llm.minhash import MinHashSettings
from tillwise.llm.selection import KeySet
from tillwise.operators.groups import repartition_by_group_count
from tillwise.operators.joins import Lookup, semi_join_batch, skew_safe_join
from tillwise.sources.scratch import (
    materialise,
    materialise_with_count,
    materialise_with_metric,
)

_TILE_KEY = ["lead", "tile"]
_CANDIDATES_SCHEMA = (
    "lead long, tile long, doc_id long, text_hash long, place long, partners binary"
)


def near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for every row.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle width yields one shingle.
    Null or blank text has no shingles and matches nothing. A row with a null id also matches nothing; it gets a null
    component and is kept. Rows with the same id belong to the same component.
    """
    return _flag_near_duplicates(select_keyed_texts(docs), settings).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps: those with the minimum id in their component."""
    rows = select_keyed_texts(docs, whole_row=True)
    duplicates = _flag_near_duplicates(rows.drop("row"), settings).filter(~col("kept"))
    return KeySet(duplicates, ["doc_id"]).outside(rows).select("row.*")


def _flag_near_duplicates(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    sketch_udf = make_text_udf(
        "n_shingles long, digest binary, signature binary",
        lambda: partial(minhash.sketch, settings),
    )
    sketches = materialise(
        texts.select(*KEY_COLUMNS, sketch_udf("text").alias("sketch")).select(
            *KEY_COLUMNS, "sketch.*"
        )
    )
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    distinct_sets = valid_sketches.groupBy("digest").agg(
        F.min(struct(*KEY_COLUMNS, "n_shingles", "signature")).alias("first"),
        count("*"),
    )
    originals = materialise(
        distinct_sets.toDF("digest", "first", "holders").select(
            "digest", "holders", "first.*"
        )
    )
    duplicate_digests = originals.filter(col("holders") > 1).select(
        "digest", col("doc_id").alias("original")
    )
    exact_edges = (
        Lookup(duplicate_digests, ["digest"])
        .attach(valid_sketches)
        .select("doc_id", "original")
    )
    components = _SimilarPairFinder(originals, settings).components(texts, exact_edges)
    clustered = _with_component(sketches.select(*KEY_COLUMNS, "n_shingles"), components)
    clustered = clustered.withColumnRenamed("component", "component_id")
    return clustered.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


class _SimilarPairFinder:
    """Finds similar pairs in ``originals``, which holds one sketched document per distinct shingle set."""

    def __init__(self, originals: DataFrame, settings: MinHashSettings):
        self.originals = originals
        self.settings = settings

    def components(self, texts: DataFrame, known_edges: DataFrame) -> DataFrame:
        members = materialise(self._shared_buckets())
        neighbours = members.drop("bucket").distinct()
        block_counts = neighbours.groupBy("lead").agg(
            self._blocks(lit(True)).alias("blocks")
        )
        block_counts, max_blocks = materialise_with_metric(
            block_counts, F.max("blocks")
        )
        is_lead = col("doc_id") == col("lead")
        tile_ids = when(is_lead, sequence(lit(0), col("blocks") - 1)).otherwise(
            array(_block("blocks"))
        )
        tiles = skew_safe_join(neighbours, block_counts, ["lead"]).withColumn(
            "tile", explode(tile_ids)
        )
        candidates = self._screen(
            tiles.withColumns({"side": col("doc_id"), "component": col("doc_id")})
        )
        if (max_blocks or 0) <= 1:
            return connected_components(
                self._confirm(candidates, texts).union(known_edges)
            )

        multi_tile_members = materialise(
            semi_join_batch(
                members, block_counts.filter(col("blocks") > 1), ["lead"]
            ).drop("lead")
        )
        texts = materialise(
            KeySet(
                candidates.select(*KEY_COLUMNS).union(
                    multi_tile_members.select(*KEY_COLUMNS)
                ),
                KEY_COLUMNS,
            ).inside(texts)
        )
        components = connected_components(
            self._confirm(candidates, texts).union(known_edges)
        )
        multi_tile_members, num_unresolved = materialise_with_count(
            self._without_loners(_with_component(multi_tile_members, components), texts)
        )
        if not num_unresolved:
            return components
        return connected_components(
            self._confirm(
                self._screen(self._tiles_across(multi_tile_members)), texts
            ).union(components)
        )

    def _shared_buckets(self) -> DataFrame:
        """Return the members of LSH buckets with at least two documents, with the bucket's minimum id as ``lead``."""
        band_bytes = 4 * self.settings.band_rows
        bucket_keys = (
            xxhash64(
                lit(band), substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.settings.bands)
        )
        members = self.originals.select(
            *KEY_COLUMNS, "n_shingles", explode(array(*bucket_keys)).alias("bucket")
        )
        buckets = members.groupBy("bucket").agg(
            F.min("doc_id").alias("lead"), count("*").alias("size")
        )
        return KeySet(
            buckets.filter(col("size") > 1), ["bucket"], carried=["lead"]
        ).inside(members)

    def _without_loners(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Count each document's shingles ``shared`` with another component, and drop documents with too few.

        In linear time, this prunes buckets of documents that only have boilerplate in common.
        A component is large if its ``size`` exceeds one block. In a large component, ``contested`` counts only the
        shingles shared with another large component; in a small component it counts all shared shingles.
        """
        width = self.settings.shingle_words
        is_large = col("size") > self.settings.block_documents
        shingles_udf = make_text_udf(
            "array<bigint>", lambda: partial(minhash.shingle_sets, width)
        )
        shingle_columns = (
            *KEY_COLUMNS,
            "component",
            "size",
            explode(shingles_udf("text")).alias("shingle"),
        )

        documents = members.select(*KEY_COLUMNS, "component").distinct()
        component_sizes = documents.groupBy("component").agg(count("*").alias("size"))
        texts = Lookup(
            skew_safe_join(documents, component_sizes, ["component"]), KEY_COLUMNS
        ).attach(texts)
        by_shingle = texts.select(*shingle_columns).groupBy("shingle")
        component = col("component")
        shingle_flags = by_shingle.agg(
            _has_multiple_values(component).alias("crosses"),
            _has_multiple_values(when(is_large, component)).alias("rivalled"),
        )
        shared_shingles = Lookup(shingle_flags.filter("crosses"), ["shingle"]).attach(
            texts.dropDuplicates(KEY_COLUMNS).select(*shingle_columns)
        )
        overlap_counts = shared_shingles.groupBy(*KEY_COLUMNS, "size").agg(
            count("*").alias("shared"),
            count_if(~is_large | col("rivalled")).alias("contested"),
        )
        return members.join(overlap_counts, KEY_COLUMNS).filter(
            self._suffices("shared", partner_size="shared")
        )

    def _suffices(self, overlap: str, partner_size: str) -> Column:
        """Check whether sharing ``overlap`` shingles with a set of size ``partner_size`` meets the threshold."""
        ratio = self.settings.ratio
        union_size = col("n_shingles") + col(partner_size) - col(overlap)
        return ratio.denominator * col(overlap) >= ratio.numerator * union_size

    def _tiles_across(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every pair of bucket members that could connect different components.

        In this pass a bucket's ``lead`` is its largest component. Outer documents are those in other components with
        enough ``contested`` shingles; the rest are inner. Every edge has an outer endpoint, so inner documents are
        compared only with outer ones. A document is excluded if it has too few shared shingles to match even the
        bucket's shortest member.
        """
        buckets = members.groupBy("bucket").agg(
            max_by("component", struct("size", "component")).alias("lead"),
            _has_multiple_values(col("component")).alias("mixed"),
            F.min("n_shingles").alias("shortest"),
        )
        is_outer_in_bucket = (col("component") != col("lead")) & self._suffices(
            "contested", "shortest"
        )
        neighbours = (
            skew_safe_join(members, buckets.filter("mixed"), ["bucket"])
            .filter(self._suffices("shared", "shortest"))
            .groupBy("lead", *KEY_COLUMNS, "n_shingles", "component")
            .agg(bool_or(is_outer_in_bucket).alias("outside"))
        )
        is_outer = col("outside")
        # The entire lead component may have been filtered out, but outer documents must still be compared pairwise.
        block_counts = neighbours.groupBy("lead").agg(
            self._blocks(is_outer).alias("outer"),
            coalesce(self._blocks(~is_outer), lit(0)).alias("inner"),
        )
        block_id = when(is_outer, _block("outer")).otherwise(
            col("outer") + _block("inner")
        )
        paired_blocks = sequence(
            lit(0), col("outer") + when(is_outer, col("inner")).otherwise(0) - 1
        )
        block_pairs = skew_safe_join(neighbours, block_counts, ["lead"]).select(
            "*", block_id.alias("own"), explode(paired_blocks).alias("met")
        )
        return block_pairs.withColumns(
            {
                "tile": shiftleft(least("own", "met"), 32) + greatest("own", "met"),
                "side": when(col("own") == col("met"), col("doc_id")).otherwise(
                    col("own")
                ),
            }
        )

    def _screen(self, tiles: DataFrame) -> DataFrame:
        """Return the documents in each tile that still have a candidate match after signature comparison."""
        screen_tile = partial(
            minhash.screen, self.settings.band_rows, self.settings.least_matches()
        )
        tiles = materialise(tiles.select(*_TILE_KEY, *KEY_COLUMNS, "side", "component"))
        with_signatures = tiles.join(
            KeySet(tiles, KEY_COLUMNS).inside(
                self.originals.select(*KEY_COLUMNS, "signature")
            ),
            KEY_COLUMNS,
        )
        return materialise(
            _per_tile(with_signatures, screen_tile, _CANDIDATES_SCHEMA).hint(
                "rebalance", *_TILE_KEY
            )
        )

    def _confirm(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify candidates against their full shingle sets and return the resulting edges."""
        confirm_tile = partial(
            minhash.confirm, self.settings.shingle_words, self.settings.ratio
        )
        return _per_tile(
            candidates.join(_select_texts(texts, candidates), KEY_COLUMNS),
            confirm_tile,
            "node long, component long",
        )

    def _blocks(self, condition: Column) -> Column:
        """Count the blocks needed for a group's documents matching ``condition``, by document or shingle count."""
        by_length = least(col("n_shingles") / self.settings.block_shingles, lit(1.0))
        return ceil(
            F.sum(
                when(
                    condition,
                    greatest(by_length, lit(1 / self.settings.block_documents)),
                )
            )
        )


def _per_tile(
    rows: DataFrame, compute: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return (
        repartition_by_group_count(rows, _TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(lambda tile: compute(tile), schema)
    )


def _select_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    return KeySet(keys, KEY_COLUMNS).inside(texts).dropDuplicates(KEY_COLUMNS)


def _block(blocks: str) -> Column:
    return pmod(xxhash64(*KEY_COLUMNS), col(blocks))


def _has_multiple_values(values: Column) -> Column:
    return F.min(values) < F.max(values)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        rows, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))
