"""Semi-joins and anti-joins that select or exclude documents by key without shuffling the whole corpus.

A small key set is broadcast directly. For a larger one, a blocked Bloom filter (one word per key, following Putze et
al., 2007) is broadcast instead, and only the rows that pass it are shuffled for the exact join. The filter is capped
at the broadcast limit, so its false positive rate rises with the key count, and it is skipped once that is too high.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from tillwise.operators.joins import Lookup, get_broadcast_limit

# Target and minimum bits per key, giving false positive rates of about 1% and 33% respectively.
_AMPLE_BITS, _LEAST_BITS = 12, 3
_PROBES = 4
_BLOCK_WORDS = 64
_BLOCK_BITS = 64 * _BLOCK_WORDS
# The size of a block's words plus an upper bound on the hash table's per-row overhead.
_BLOCK_BYTES = 8 * _BLOCK_WORDS + 96


class KeySet:
    """The distinct values of the integer columns ``keys`` in ``keys_df``. Null is treated like any other key.

    Each key must have a single value in the ``carried`` columns, which are added to the matching rows.
    """

    def __init__(
        self, keys_df: DataFrame, keys: Sequence[str], carried: Sequence[str] = ()
    ):
        self._exact = Lookup(keys_df.select(*keys, *carried).distinct(), keys)
        self._filter = None
        if not self._exact.is_small:
            key_count = self._exact.frame.count()
            max_blocks = int(get_broadcast_limit(keys_df.sparkSession) // _BLOCK_BYTES)
            blocks = min(max_blocks, math.ceil(key_count * _AMPLE_BITS / _BLOCK_BITS))
            if blocks * _BLOCK_BITS >= key_count * _LEAST_BITS:
                self._filter = BloomFilter(self._exact.frame, keys, blocks)

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._exact.attach(
            self._filter.sift(df, passing=True) if self._filter else df
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set.

        Within one query, this shares its shuffle with :meth:`inside` on the same columns.
        """
        if not self._filter:
            return self._exact.without(df)
        false_positives = self._exact.without(self._filter.sift(df, passing=True))
        return self._filter.sift(df, passing=False).union(false_positives)


class BloomFilter:
    """A Bloom filter stored as at most ``blocks`` rows of 64-bit words. Each key sets a few bits in one word."""

    def __init__(self, keys_df: DataFrame, keys: Sequence[str], blocks: int):
        def hash_to_bucket(salt: str, n_buckets: int) -> Column:
            hashed = xxhash64(*(col(key).cast("long") for key in keys), lit(salt))
            return pmod(hashed, lit(n_buckets)).cast("int")

        bits = (
            call_function(
                "shiftleft", lit(1).cast("long"), hash_to_bucket(f"bit {n}", 64)
            )
            for n in range(_PROBES)
        )
        self._block = hash_to_bucket("block", blocks)
        self._slot = hash_to_bucket("slot", _BLOCK_WORDS)
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)

        keys_by_slot = keys_df.groupBy(
            self._block.alias("_block"), self._slot.alias("slot")
        )
        sparse_blocks = (
            keys_by_slot.agg(bit_or(self._mask).alias("word"))
            .groupBy("_block")
            .agg(map_from_entries(collect_list(struct("slot", "word"))).alias("filled"))
        )
        words = transform(
            lit(list(range(_BLOCK_WORDS))), lambda slot: try_element_at("filled", slot)
        )
        self._table = Lookup(
            sparse_blocks.select("_block", words.alias("_words")), ["_block"]
        )

    def sift(self, df: DataFrame, passing: bool) -> DataFrame:
        """Return the rows whose key may be in the filter or, if ``passing`` is false, is definitely not in it."""
        might_contain = (
            col("_words")[self._slot].bitwiseAND(self._mask).eqNullSafe(self._mask)
        )
        joined = self._table.attach(df.withColumn("_block", self._block), "left")
        return joined.filter(might_contain if passing else ~might_contain).drop(
            "_block", "_words"
        )
