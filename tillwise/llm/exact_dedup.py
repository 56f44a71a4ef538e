"""Exact deduplication: find duplicate fingerprints with counting quotient filters, then verify by byte comparison.

Texts are only compared for documents whose fingerprint occurs more than once. Counts are pre-aggregated in each
task before the shuffle, so even a text that makes up a third of the corpus takes only one entry per filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillwise.llm.batches import run_offsets
from tillwise.llm.documents import (
    KEY_COLUMNS,
    group_count,
    select_keyed_texts,
    collapse_whitespace,
)
from tillwise.llm.quotient_filter import QuotientFilter
from tillwise.llm.selection import KeySet
from tillwise.operators.joins import skew_safe_join
from tillwise.sources.scratch import materialise_with_count

FILTER_ENTRIES = 2**21


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for each row.

    Texts are duplicates if they are identical after collapsing ASCII whitespace; null counts as empty. Each group
    keeps its smallest id, with nulls ordered last. Rows with the same id and text all count towards ``group_size``
    and get the same result. Lowering ``fingerprint_bits`` sends more texts to verification but does not change the
    output.
    """
    texts = select_keyed_texts(docs)
    digests, candidate_keys = _screen(texts, fingerprint_bits)
    candidates = candidate_keys.inside(texts).select(*KEY_COLUMNS, _normalise_text())
    groups = candidates.groupBy("normal").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    verified = skew_safe_join(candidates, groups, ["normal"]).drop("normal").distinct()
    keep_id = coalesce("keep_id", "doc_id")
    return skew_safe_join(digests, verified, KEY_COLUMNS, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Keep exactly one row per :func:`exact_duplicates` group, even if the retained row is itself duplicated."""
    keyed_docs = select_keyed_texts(docs, whole_row=True)
    _, candidate_keys = _screen(keyed_docs, fingerprint_bits)
    first_row = min_by("row", struct(col("doc_id").isNull(), *KEY_COLUMNS))
    # Reading row.text gives candidates and non-candidates the same projection, so they share one shuffle.
    deduplicated = (
        candidate_keys.inside(keyed_docs)
        .groupBy(_normalise_text("row.text"))
        .agg(first_row.alias("row"))
    )
    return (
        candidate_keys.outside(keyed_docs)
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def find_duplicate_fingerprints(fingerprints: DataFrame, num_shards: int) -> DataFrame:
    """Return the values that occur more than once in the ``fingerprint`` column.

    Each partition builds one filter per shard of the fingerprint space, and the filters are then merged by shard.
    """

    def build_shard_filters(chunks: list[np.ndarray]) -> pa.RecordBatch:
        unique_values, counts = np.unique(
            np.concatenate(chunks).view(np.uint64), return_counts=True
        )
        shard_ids = (unique_values % num_shards).astype(np.int64)
        order = np.argsort(shard_ids, kind="stable")
        shard_starts = run_offsets(shard_ids[order])[:-1]
        filters = [
            QuotientFilter.of(unique_values[indices], counts[indices]).to_bytes()
            for indices in np.split(order, shard_starts[1:])
        ]
        return pa.record_batch(
            {"shard": shard_ids[order[shard_starts]], "filter": filters}
        )

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch["fingerprint"].to_numpy())
            if sum(map(len, buffer)) >= FILTER_ENTRIES:
                yield build_shard_filters(buffer)
                buffer = []
        if buffer:
            yield build_shard_filters(buffer)

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        values, counts = QuotientFilter.merge(
            map(QuotientFilter.from_bytes, shard["filter"].to_pylist())
        ).entries()
        return pa.table({"fingerprint": values[counts > 1].view(np.int64)})

    filters = fingerprints.select("fingerprint").mapInArrow(
        build_partition_filters, "shard long, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(
        find_shard_duplicates, "fingerprint long"
    )


def _screen(texts: DataFrame, fingerprint_bits: int) -> tuple[DataFrame, KeySet]:
    """Return every row's digest and the keys of the candidate duplicates."""
    digests, row_count = materialise_with_count(
        texts.select(*KEY_COLUMNS, sha2(_normalise_text(), 256).alias("text_sha256"))
    )
    fingerprints = digests.select(
        *KEY_COLUMNS,
        shiftrightunsigned(xxhash64("text_sha256"), 64 - fingerprint_bits).alias(
            "fingerprint"
        ),
    )
    duplicates = find_duplicate_fingerprints(
        fingerprints, group_count(texts.sparkSession, row_count, FILTER_ENTRIES)
    )
    return digests, KeySet(
        skew_safe_join(fingerprints, duplicates, ["fingerprint"]), KEY_COLUMNS
    )


def _normalise_text(text_col: str = "text") -> Column:
    return collapse_whitespace(coalesce(col(text_col).cast("string"), lit(""))).alias(
        "normal"
    )
