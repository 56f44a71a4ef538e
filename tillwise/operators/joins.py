"""Joins that handle skewed keys, whether or not the other side is small enough to broadcast."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    map_entries,
    octet_length,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tillwise.functions.distance import sum_columns
from tillwise.session import get_min_heap_bytes
from tillwise.sources.scratch import materialise_with_metric

MAX_BROADCAST_BYTES = 256 * 2**20

# Building a broadcast keeps several copies in memory at once, so limit it to this fraction of the heap.
_BROADCAST_HEAP_FRACTION = 1 / 32
# Hash table overhead per row, and size per field excluding variable-length data such as strings and arrays.
_ROW_BYTES, _FIELD_BYTES = 48, 12
# Multiplier from a source's reported size to its estimated hash table size: files are compressed, and local
# relation statistics assume a default string length.
_DECOMPRESSION_FACTOR = 64
# Plan nodes that never increase the row count, and source nodes whose size is recorded rather than estimated.
_NON_EXPANDING_NODES = {"Aggregate", "Filter", "Project", "Sort", "Union", "Window"}
_SOURCE_NODES = {"LocalRelation", "LogicalRelation"}


def skew_safe_join(
    df: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join whose skewed shuffle partitions can be split by adaptive query execution.

    Spark splits a partition only if both sides are shuffled for the join itself and nothing downstream reuses
    that partitioning. Grouping by the join key immediately before or after the join would prevent this.
    A null-safe comparison uses a different hash partitioning from a grouping, which avoids both cases.
    """
    key_aliases = {name: f"_key_{name}" for name in keys}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(side.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


class Lookup:
    """The smaller side of a join, such as product prices or cluster means, with a size-based join strategy.

    Joins use :func:`skew_safe_join`, with a broadcast hint only if ``is_small`` is true. The table stays lazy if
    source statistics show it is small; otherwise it is materialised once and measured. Key matching is null-safe.
    Without join keys, the values in its single row are added as literal columns.

    Set ``even`` if there are few rows per key, so partition size can be estimated from total size. If the partitions
    are small enough, a shuffle hash join is used, which streams the other side instead of buffering it for a sort.
    """

    def __init__(self, side: DataFrame, keys: Sequence[str], even: bool = False):
        self.keys = list(keys)
        self.frame = side
        self.is_small = True
        broadcast_limit = get_broadcast_limit(side.sparkSession)
        if self.keys and _estimate_source_bytes(side) > broadcast_limit:
            self.frame, size_bytes = materialise_with_metric(
                side, F.sum(_estimate_row_bytes(side.schema))
            )
            self.is_empty = size_bytes is None
            self.is_small = (size_bytes or 0) <= broadcast_limit
            num_partitions = int(
                side.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            if (
                even
                and not self.is_small
                and size_bytes <= broadcast_limit * num_partitions
            ):
                self.frame = self.frame.hint("shuffle_hash")

    @cached_property
    def is_empty(self) -> bool:
        return self._first_row is None

    @cached_property
    def _first_row(self) -> Row | None:
        return self.frame.first()

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup columns onto ``df``. By default, unmatched rows are dropped."""
        if self.keys:
            return skew_safe_join(
                df,
                broadcast(self.frame) if self.is_small else self.frame,
                self.keys,
                how,
            )
        values = self._first_row or [None] * len(self.frame.columns)
        literals = {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(self.frame.schema, values)
        }
        return df.withColumns(literals)

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` with no match in the lookup (anti join)."""
        return self.attach(df, "anti") if self.keys else df.filter(lit(self.is_empty))


def semi_join_batch(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows whose key is in the batch. If the batch has few keys, ``existing`` is not shuffled."""
    return Lookup(batch.select(*keys).distinct(), keys).attach(existing)


def get_broadcast_limit(spark: SparkSession) -> float:
    """Return the maximum size of a broadcast hash table in bytes."""
    return min(
        MAX_BROADCAST_BYTES, _BROADCAST_HEAP_FRACTION * get_min_heap_bytes(spark)
    )


def _estimate_source_bytes(side: DataFrame) -> float:
    """Estimate the uncompressed source size. Return infinity if the plan is non-deterministic or may add rows."""

    def estimate_subtree_bytes(node: JavaObject) -> float:
        if (name := node.nodeName()) in _SOURCE_NODES:
            return _DECOMPRESSION_FACTOR * node.stats().sizeInBytes()
        if name not in _NON_EXPANDING_NODES:
            return math.inf
        children = node.children()
        return sum(
            estimate_subtree_bytes(children.apply(index))
            for index in range(children.size())
        )

    plan = side._jdf.queryExecution().optimizedPlan()
    return estimate_subtree_bytes(plan) if plan.deterministic() else math.inf


def _estimate_row_bytes(schema: StructType) -> Column:
    variable_sizes = (
        _estimate_variable_length_bytes(col(field.name), field.dataType)
        for field in schema
    )
    return sum_columns([lit(_ROW_BYTES + _FIELD_BYTES * len(schema)), *variable_sizes])


def _estimate_variable_length_bytes(value: Column, kind: DataType) -> Column:
    """Recursively estimate a value's size in bytes, excluding its own fixed-width field."""
    zero = lit(0).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        size = octet_length(value)
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        size = 8 * array_size(value)
    elif isinstance(kind, ArrayType):
        element_sizes = transform(
            value,
            lambda element: _FIELD_BYTES
            + _estimate_variable_length_bytes(element, kind.elementType),
        )
        size = aggregate(element_sizes, zero, lambda acc, x: acc + x)
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        size = _estimate_variable_length_bytes(
            map_entries(value), ArrayType(entry_type)
        )
    elif isinstance(kind, StructType):
        size = sum_columns(
            [
                zero,
                *(
                    _FIELD_BYTES
                    + _estimate_variable_length_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
            ]
        )
    else:
        return zero
    return coalesce(size, zero)
