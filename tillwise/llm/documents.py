"""Helpers for document keys, text normalisation and shuffle sizing."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    regexp_replace,
    struct,
    translate,
    xxhash64,
)

from tillwise.llm.batches import limit_batch_size

# Ids may be null or duplicated, so results are joined back on a composite key of id and text hash.
KEY_COLUMNS = ["doc_id", "text_hash"]


def select_keyed_texts(docs: DataFrame, whole_row: bool = False) -> DataFrame:
    """Select ``KEY_COLUMNS`` and ``text``, plus a ``row`` struct of all input columns if ``whole_row`` is set.

    Operators read their text through this function, so it also calls :func:`limit_batch_size`.
    """
    limit_batch_size(docs.sparkSession)
    text = col("text").cast("string")
    columns = [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    ]
    return docs.select(*columns, *[struct("*").alias("row")] * whole_row)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips single spaces, the most common case."""
    return regexp_replace(text, r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")


def lower_ascii(text: Column | str) -> Column:
    """Lower-case A-Z only. Unlike ``lower``, this avoids spending seconds per executor loading Unicode case tables."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parallelism(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def group_count(spark: SparkSession, num_items: float, max_group_size: int) -> int:
    """Return the number of groups needed to stay within ``max_group_size`` items per group and use every core."""
    return max(parallelism(spark), math.ceil(num_items / max_group_size))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(2**53)) / 2**53
