"""Skew-resistant per-group operations that stay distributed when one group holds most of the rows.

A window partitioned by store, run or cluster would sort a third of the table in one task. This module provides
alternatives: a bounded top-n and cumulative aggregates over range partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tillwise.sources.scratch import materialise

# In Parquet, this is about a million POS lines.
FILE_BYTES_PER_TASK = 8 * 2**20


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a one-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so only candidate rows are shuffled.
    """
    if not by:
        top_rows = df.orderBy(*order_by).limit(count).coalesce(1)
        return top_rows.withColumn(
            "place", (monotonically_increasing_id() + 1).cast("int")
        )
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count > threshold:
        raise ValueError(
            f"Raise spark.sql.optimizer.windowGroupLimitThreshold to {count} to keep this bounded"
        )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def cumulative_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Replace ``columns`` with their running sum, or another associative aggregate, within each group.

    Rows are evenly range-partitioned. Each partition is scanned independently, seeded with one extra row holding the
    aggregate of all preceding partitions. Rows that tie on ``order_by`` share a partition, in arbitrary order.
    """
    partitioned = materialise(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        partitioned.groupBy(*by, "_range")
        .agg(*(agg_func(name).alias(name) for name in columns))
        .withColumns(
            {name: agg_func(name).over(preceding_window) for name in columns}
            | {"_carried": lit(True)}
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(desc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in columns})
        .filter(col("_carried").isNull())
        .drop("_range", "_carried")
    )


def get_values_at_ranks(
    df: DataFrame, measures: Mapping[str, Column], ranks: Sequence[int]
) -> dict[str, list]:
    """Return each measure's exact values at the given one-based ranks in ascending order."""
    values = df.select(*(value.alias(name) for name, value in measures.items()))
    counts = (
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    cumulative_counts = cumulative_aggregate(counts, ["measure"], ["value"], ["count"])
    rank_values = [F.min(when(col("count") >= rank, col("value"))) for rank in ranks]
    values_by_measure = dict(
        cumulative_counts.groupBy("measure").agg(array(*rank_values)).collect()
    )
    return {name: values_by_measure.get(name, [None] * len(ranks)) for name in measures}


def repartition_by_group_count(
    df: DataFrame, by: Sequence[str], num_groups: int | None = None, min_tasks: int = 1
) -> DataFrame:
    """Repartition small but compute-heavy groups that Spark would otherwise coalesce into one task.

    ``num_groups``, if known, caps the number of tasks. Use ``min_tasks`` to request more tasks than the session's
    default partitioning provides.
    """
    spark = df.sparkSession
    num_tasks = max(
        min_tasks,
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(min(num_tasks, num_groups or num_tasks), *by)


def repartition_by_input_size(
    df: DataFrame, by: Sequence[str], weight: int = 1, source: DataFrame | None = None
) -> DataFrame:
    """Repartition on high-cardinality keys so that each task holds a bounded number of groups.

    The task count scales with the input file size of ``df``, or of the ``source`` it was derived from, multiplied by
    ``weight``, the relative cost per row. Tiny inputs and inputs of unknown size use the session's default partitioning.
    """
    plan = (df if source is None else source)._jdf.queryExecution().optimizedPlan()
    num_tasks = weight * _estimate_scan_bytes(plan) / FILE_BYTES_PER_TASK
    if not 1 < num_tasks < math.inf:
        return df.repartition(*by)
    return df.repartition(
        max(math.ceil(num_tasks), df.sparkSession.sparkContext.defaultParallelism), *by
    )


def _estimate_scan_bytes(plan: JavaObject) -> float:
    """Estimate bytes scanned from plan statistics, excluding the right (lookup) side of joins; infinity if unknown."""
    name, children = plan.nodeName(), plan.children()
    if children.nonEmpty():
        return sum(
            _estimate_scan_bytes(children.apply(index))
            for index in range(1 if name == "Join" else children.size())
        )
    size = (
        plan.stats().sizeInBytes()
        if name.endswith("Relation") and name != "InMemoryRelation"
        else math.inf
    )
    return size if size < plan.conf().defaultSizeInBytes() else math.inf
