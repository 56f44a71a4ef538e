"""Benchmark decontamination: build an FM-index for each corpus shard and search it for all benchmark phrases.

The corpus is never shuffled. The benchmark is broadcast in blocks sized by byte count. Most evaluation suites fit
in one block, and each additional block requires another pass over the corpus.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillwise.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    releasing_memory,
    iter_slices,
    struct_array,
)
from tillwise.llm.documents import select_keyed_texts
from tillwise.llm.fm_index import FmIndex
from tillwise.llm.words import ASCII_NON_ALPHANUMERIC, SPANS_SCHEMA, TokenizedTexts
from tillwise.sources.scratch import materialise

SHARD_BYTES = 2**21
BLOCK_BYTES = 2**23

_FINDINGS_SCHEMA = f"struct<n_words: bigint, item_ids: array<string>, spans: {SPANS_SCHEMA}, n_covered: bigint, text: string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find ``window``-word phrases from ``benchmark`` (``item_id``, ``text``) in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A non-empty item shorter
    than the window is a single phrase. Every row, including duplicates and rows with a null id, returns ``doc_id``,
    ``n_words``, the matched ``item_ids`` (sorted strings; null ids are omitted, but their phrases still match), the
    merged ``spans`` of matched words, their total length ``n_covered``, and the ``text`` with those spans removed.
    Null text counts as empty.
    """
    return _search(
        select_keyed_texts(docs).select("doc_id", "text"),
        benchmark,
        window,
        block_bytes,
    ).select("doc_id", "found.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no matches."""
    findings = _search(
        select_keyed_texts(docs, whole_row=True).select("row", "text"),
        benchmark,
        window,
        block_bytes,
    )
    return findings.filter(col("found.n_covered") == 0).select("row.*")


class _PhraseIndex:
    """Inverted index from a benchmark block's distinct, dictionary-encoded phrases to the items containing them."""

    def __init__(self, items: pa.Table, window: int):
        words = _words(items["text"].combine_chunks())
        encoded = words.spelled().dictionary_encode()
        padded_ids, starts, offsets = words.shingles(
            encoded.indices.to_numpy() + 1, window
        )
        windows = np.column_stack(
            [padded_ids[starts + shift] for shift in range(window)]
        )
        self.words, phrase_ids, self.item_counts = np.unique(
            windows, axis=0, return_inverse=True, return_counts=True
        )
        self.vocabulary, self.lengths = encoded.dictionary, (self.words > 0).sum(axis=1)
        self._item_ids = items["item_id"].combine_chunks()
        self._items, self._first_item = offsets_to_row_indices(offsets)[
            np.argsort(phrase_ids.ravel())
        ], lengths_to_offsets(self.item_counts)

    def item_ids(self, phrase_ids: np.ndarray) -> pa.Array:
        return self._item_ids.take(
            self._items[
                concat_ranges(
                    self._first_item[phrase_ids], self.item_counts[phrase_ids]
                )
            ]
        )


def _search(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Add the ``found`` struct column, accumulating matches across benchmark blocks."""
    if window < 1:
        raise ValueError("A window has at least one word")
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    docs = docs.withColumn("found", lit(None).cast(_FINDINGS_SCHEMA))
    for block_id in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        if block_id:
            docs = materialise(
                docs.withColumn("found", col("found").dropFields("text"))
            )
        docs = docs.withColumn("found", _search_block(block_items, window))
    return docs


def _search_block(items: DataFrame, window: int) -> Column:
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

    @releasing_memory
    def search_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        phrase_index = _PhraseIndex(broadcast_items.value, window)
        for texts, spans, item_ids in batches:
            shards = iter_slices(texts, SHARD_BYTES)
            yield pa.concat_arrays(
                [
                    _search_shard(
                        phrase_index, texts[shard], spans[shard], item_ids[shard]
                    )
                    for shard in shards
                ]
            )

    return arrow_udf(search_batches, _FINDINGS_SCHEMA)(
        "text", "found.spans", "found.item_ids"
    )


def _search_shard(
    phrase_index: _PhraseIndex,
    texts: pa.Array,
    existing_spans: pa.Array,
    existing_ids: pa.Array,
) -> pa.Array:
    words = _words(texts)
    encoded = words.spelled().dictionary_encode()
    symbols, text_starts = words.spaced(encoded.indices.to_numpy() + 1, gap=1)
    shard_word_ids = (
        pc.add(pc.index_in(phrase_index.vocabulary, encoded.dictionary), 1)
        .fill_null(-1)
        .to_numpy()
    )
    phrase_ids, positions = FmIndex(symbols).find(
        np.insert(shard_word_ids, 0, -1)[phrase_index.words], phrase_index.lengths
    )
    row_indices = np.searchsorted(text_starts, positions, side="right") - 1
    starts = positions - row_indices

    flat_spans = existing_spans.flatten()
    word_offsets = words.offsets[pc.list_parent_indices(existing_spans).to_numpy()]
    removal_fields = words.cut(
        np.concatenate([starts, word_offsets + flat_spans.field("start").to_numpy()]),
        np.concatenate(
            [
                starts + phrase_index.lengths[phrase_ids],
                word_offsets + flat_spans.field("end").to_numpy(),
            ]
        ),
    )
    row_indices, phrase_ids = np.unique(np.stack([row_indices, phrase_ids]), axis=1)
    item_ids = _merge_item_ids(
        existing_ids,
        np.repeat(row_indices, phrase_index.item_counts[phrase_ids]),
        phrase_index.item_ids(phrase_ids),
    )
    return struct_array(n_words=words.counts, item_ids=item_ids, **removal_fields)


def _merge_item_ids(
    existing_ids: pa.Array, row_indices: np.ndarray, new_ids: pa.Array
) -> pa.Array:
    """Return the sorted union of existing and new item ids for each row."""
    existing_pairs = pa.table(
        {"row": pc.list_parent_indices(existing_ids), "item": existing_ids.flatten()}
    )
    pairs = pa.concat_tables(
        [
            existing_pairs,
            pa.table({"row": row_indices, "item": new_ids}, existing_pairs.schema),
        ]
    ).drop_null()
    pairs = pairs.group_by(["row", "item"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("row", "ascending"), ("item", "ascending")])
    offsets = np.searchsorted(pairs["row"].to_numpy(), np.arange(len(existing_ids) + 1))
    return pa.ListArray.from_arrays(offsets, pairs["item"].combine_chunks())


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, ASCII_NON_ALPHANUMERIC, fold_case=True)
