"""Token counting that splits large documents into overlapping chunks, encodes them in parallel and merges the counts.

The tokenizer pre-tokenizes a text into words with a left-to-right regex and encodes each word independently. A chunk
that is aligned with the full text's tokenization stays aligned until near its end, so its earlier word boundaries
are correct. If the next chunk has a boundary at the same offset, far enough from its own start, it is aligned from
there on, so that offset is a safe splice point. If an overlap has none, the document is retried with wider overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    count_if,
    explode,
    first,
    lead,
    length,
    lit,
    map_keys,
    octet_length,
    sequence,
    try_element_at,
    when,
)

from tillwise.llm.batches import make_text_udf
from tillwise.llm.documents import KEY_COLUMNS, select_keyed_texts, parallelism
from tillwise.llm.tokenizer import ENCODE_BYTES, Encoder, broadcast_tokenizer
from tillwise.operators.joins import semi_join_batch
from tillwise.sources.scratch import materialise_with_metric

_OVERLAP_GROWTH_FACTOR = 8
# Maximum number of characters the split pattern may read past the end of a word to match it.
_LOOKAHEAD = 4

_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_CHUNK_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "head": _BOUNDARIES_TYPE, "tail": _BOUNDARIES_TYPE}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = 2**16,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for every row, as if its whole text were encoded at once.

    No special tokens are added; those in a text count as one token each. Null text is treated as empty, and
    duplicate rows and null ids are preserved. Texts of up to ``chunk_chars`` characters are not split.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps have at least one character")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = (
        select_keyed_texts(docs)
        .fillna({"text": ""})
        .withColumn("n_bytes", octet_length("text").cast("long"))
    )
    needs_chunking = (col("n_bytes") > chunk_chars) & (length("text") > chunk_chars)
    count_udf = make_text_udf(
        "long",
        lambda: partial(_count_batch_tokens, Encoder(*tokenizer.value)),
        ENCODE_BYTES,
    )
    results = [
        texts.filter(~needs_chunking).select(
            "doc_id", "n_bytes", count_udf("text").alias("n_tokens")
        )
    ]

    pending = texts.filter(needs_chunking)
    is_unaligned = col("n_tokens").isNull()
    while True:
        chunked_counts = _count_chunked_tokens(
            pending, tokenizer, max(chunk_chars, overlap_chars), overlap_chars
        )
        totals, n_unaligned = materialise_with_metric(
            chunked_counts, count_if(is_unaligned)
        )
        with_duplicates = totals.filter(~is_unaligned).withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        results.append(with_duplicates.select("doc_id", "n_bytes", "n_tokens"))
        if not n_unaligned:
            return reduce(DataFrame.union, results)
        pending = semi_join_batch(
            texts.filter(needs_chunking), totals.filter(is_unaligned), KEY_COLUMNS
        )
        overlap_chars *= _OVERLAP_GROWTH_FACTOR


def _count_batch_tokens(encoder: Encoder, texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(encoder.encode(texts)[1]))


def _count_chunked_tokens(
    texts: DataFrame, tokenizer: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return each distinct row's ``copies`` and ``n_tokens``, which is null if any overlap has no splice point."""
    encode_udf = make_text_udf(
        "n_tokens long, head map<long, long>, tail map<long, long>",
        lambda: partial(_encode_chunks, Encoder(*tokenizer.value), stride, overlap),
    )
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, stride, overlap),
        "doc_id long, text_hash long, n_bytes long, chunk long, text string",
    )
    distinct_chunks = (
        chunks.groupBy(*KEY_COLUMNS, "n_bytes", "chunk")
        .agg(first("text").alias("text"), count("*").alias("copies"))
        .repartition(parallelism(texts.sparkSession), *KEY_COLUMNS, "chunk")
    )
    encoded_chunks = (
        distinct_chunks.select(
            *KEY_COLUMNS,
            "n_bytes",
            "copies",
            "chunk",
            encode_udf("text").alias("encoded"),
        )
        .select(*KEY_COLUMNS, "n_bytes", "copies", "chunk", "encoded.*")
        .withColumn(
            "next_head",
            lead("head").over(Window.partitionBy(*KEY_COLUMNS).orderBy("chunk")),
        )
    )
    # Count a chunk's tokens up to the splice point, minus the next chunk's tokens before it, to avoid double counting.
    splice_point = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = try_element_at("tail", splice_point) - try_element_at(
        "next_head", splice_point
    )
    contribution = when(col("next_head").isNull(), col("n_tokens")).otherwise(
        net_tokens
    )
    total = when(count("share") == count("*"), F.sum("share"))
    return (
        encoded_chunks.withColumn("share", contribution)
        .groupBy(*KEY_COLUMNS, "n_bytes", "copies")
        .agg(total.alias("n_tokens"))
    )


def _split_into_chunks(
    stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, value in enumerate(batch["text"]):
            text = value.as_buffer().to_pybytes().decode(errors="replace")
            chunks = [
                text[start : start + stride + overlap]
                for start in range(0, max(len(text) - overlap, 1), stride)
            ]
            keys = batch.select([*KEY_COLUMNS, "n_bytes"]).take(
                [row_index] * len(chunks)
            )
            yield keys.append_column(
                "chunk", pa.array(range(len(chunks)))
            ).append_column("text", pa.array(chunks))


def _encode_chunks(
    encoder: Encoder, stride: int, overlap: int, chunks: pa.Array
) -> pa.Array:
    """Return each chunk's token count and, for both overlaps, the number of tokens before each safe word boundary.

    Boundaries near an overlap's edges are excluded. This margin also covers a special token split by the chunk's edge.
    """
    margin = _LOOKAHEAD + max(map(len, encoder.specials), default=0)
    results = []
    for chunk in chunks.to_pylist():
        encoding = encoder.library.encode(chunk, add_special_tokens=False)
        first_token_indices = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
        word_starts = np.array([start for start, _ in encoding.offsets], np.int64)[
            first_token_indices
        ]
        result = {"n_tokens": len(encoding)}
        for side, overlap_offsets in (
            ("head", word_starts),
            ("tail", word_starts - stride),
        ):
            is_safe = (overlap_offsets >= margin) & (
                overlap_offsets <= overlap - margin
            )
            result[side] = list(
                zip(
                    overlap_offsets[is_safe].tolist(),
                    first_token_indices[is_safe].tolist(),
                )
            )
        results.append(result)
    return pa.array(results, _ENCODED_CHUNK_TYPE)
