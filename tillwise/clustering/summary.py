"""Summaries of any number of points as a bounded number of weighted cells.

Every point belongs to exactly one cell, which stores its point count (``weight``), mean (``point``) and mean
squared distance from that mean (``spread``). No points are lost to sampling, so an isolated outlier keeps its own
cell. K-means picks its initial centres from the cells, which avoids most passes over the full data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    exp,
    least,
    lit,
    log,
    log1p,
    raise_error,
    rand,
    rint,
    sort_array,
    sqrt,
    when,
)

from tillwise.clustering.lloyd import assign_clusters, evaluate_models
from tillwise.clustering.model import MAX_NARROW_WIDTH, Fit, Model
from tillwise.functions.distance import sum_columns
from tillwise.functions.numbers import exact_mean, exact_variance
from tillwise.operators.features import assemble_features
from tillwise.operators.joins import Lookup
from tillwise.session import create_local_frame
from tillwise.sources.scratch import materialise

MAX_GRID_CELLS = 16_384
MAX_PIVOTS = 2_048

# Edge lengths are estimated to fill this fraction of the cells, assuming each axis spans _SPAN standard deviations.
_TARGET_CELL_FRACTION = 0.25
_SPAN = 5.0
_MAX_REFINEMENTS = 8
_PIVOT_SAMPLING_ROUNDS = 3


def is_narrow(points: DataFrame, features: Sequence[str]) -> bool:
    """Return whether the features are scalar columns with few enough dimensions for a grid."""
    return (
        len(features) <= MAX_NARROW_WIDTH
        and points.schema[features[0]].dataType.typeName() != "array"
    )


def grid_cells(
    points: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    max_cells: int = MAX_GRID_CELLS,
) -> DataFrame:
    """Aggregate each group into at most ``max_cells`` cubic grid cells, tuning the edge length per group.

    Each attempt is one ``groupBy`` with partial aggregation, and the first is usually enough. A group is retried
    with a shorter edge if outliers concentrated most of it in a few cells, or with a longer one if it exceeded
    ``max_cells``. A group of identical points has zero variance and gets edge length 0.
    """
    axes = [f"_axis{index}" for index in range(len(features))]
    points = points.select(
        *by,
        *(col(name).cast("double").alias(axis) for name, axis in zip(features, axes)),
    )
    variances = [exact_variance(axis).alias(f"{axis}_variance") for axis in axes]
    edge = col("_edge")
    target_cells = lit(_TARGET_CELL_FRACTION * max_cells)
    keys = [
        when(edge > 0, rint(col(axis) / edge))
        .otherwise(col(axis))
        .alias(f"{axis}_slot")
        for axis in axes
    ]

    variances_df = points.groupBy(*by).agg(*variances)
    total_variance = sum_columns(col(f"{axis}_variance") for axis in axes)
    initial_edge = (
        when(
            total_variance >= float("inf"),
            raise_error("The features are too large to square"),
        )
        .when(total_variance > 0, _cell_edge_length(axes, target_cells))
        .otherwise(0.0)
    )
    pending = Lookup(
        variances_df.select(
            *by, initial_edge.alias("_edge"), lit(False).alias("_coarsened")
        ),
        by,
    )

    completed_dfs = []
    for attempt in count():
        cells_df = materialise(
            pending.attach(points)
            .groupBy(*by, "_edge", "_coarsened", *keys)
            .agg(
                F.count("*").alias("weight"),
                *(exact_mean(axis).alias(axis) for axis in axes),
                *variances,
            )
        )
        pending = Lookup(
            _next_edge_lengths(
                cells_df, axes, by, max_cells, may_refine=attempt < _MAX_REFINEMENTS
            ),
            by,
        )
        completed_dfs.append(pending.without(cells_df))
        if pending.is_empty:
            break
    return reduce(DataFrame.unionByName, completed_dfs).select(
        *by, array(*axes).alias("point"), "weight", total_variance.alias("spread")
    )


def _cell_edge_length(axes: Sequence[str], target_cells: Column) -> Column:
    """Return the edge length that splits a box into ``target_cells`` cells. Axes shorter than it are not split."""
    sides = sort_array(
        array(*(sqrt(f"{axis}_variance") * _SPAN for axis in axes)), asc=False
    )
    log_volumes = accumulate(log(sides[index]) for index in range(len(axes)))
    log_edges = (
        (log_volume - log(target_cells)) / num_axes
        for num_axes, log_volume in enumerate(log_volumes, 1)
    )
    return exp(array_max(array(*log_edges)))


def _next_edge_lengths(
    cells_df: DataFrame,
    axes: Sequence[str],
    by: Sequence[str],
    max_cells: int,
    may_refine: bool,
) -> DataFrame:
    """Return new edge lengths for the groups to retry. Coarsened groups are never refined, ensuring termination."""
    weight = col("weight")
    variances = [f"{axis}_variance" for axis in axes]
    is_splittable = sum_columns(map(col, variances)) > 0
    stats_df = cells_df.groupBy(*by, "_edge", "_coarsened").agg(
        (F.count("*") / max_cells).alias("_filled"),
        (F.max(when(is_splittable, weight)) / F.sum(weight)).alias("_crowding"),
        *(
            (F.sum(col(name) * weight) / F.sum(weight)).alias(name)
            for name in variances
        ),
    )
    edge = col("_edge")
    fill_ratio = col("_filled")
    skew = col("_crowding")
    too_fine = fill_ratio > 1
    # Very few cells are used, or there is spare capacity while one splittable cell holds much of the group.
    too_coarse = ((fill_ratio < 1 / 64) & (skew > 0)) | (
        (fill_ratio < 1 / 8) & (skew > 1 / 8)
    )
    longer_edge = edge * F.pow(2 * fill_ratio, 1 / len(axes))
    shorter_edge = least(
        edge / 2, _cell_edge_length(axes, _TARGET_CELL_FRACTION / fill_ratio)
    )
    return stats_df.filter(
        too_fine | (too_coarse & ~col("_coarsened") & lit(may_refine))
    ).select(
        *by,
        when(too_fine, longer_edge).otherwise(shorter_edge).alias("_edge"),
        too_fine.alias("_coarsened"),
    )


def pivot_cells(
    points: DataFrame, features: Sequence[str], seed: int, max_cells: int = MAX_PIVOTS
) -> DataFrame:
    """Group points with too many dimensions for a grid into at most ``max_cells`` cells by their nearest pivot.

    Pivots are sampled as in k-means|| (Bahmani et al., 2012), with probability proportional to the squared
    distance to the nearest existing pivot, so distant and rare points are covered.
    """
    vectors_df = assemble_features(points, features).select("point")
    sample_size = (max_cells - 1) // _PIVOT_SAMPLING_ROUNDS
    fit, sample = Fit.of_nothing(["point"]), vectors_df.take(1)
    for step in range(_PIVOT_SAMPLING_ROUNDS + 1):
        if not sample:
            break
        pivots = np.unique([*fit.model.centres, *(row.point for row in sample)], axis=0)
        [fit] = evaluate_models(vectors_df, [Model.numbered(["point"], pivots)])
        # Weighted sampling without replacement: take the smallest exponential keys, using squared distance as the rate.
        candidates_df = assign_clusters(vectors_df, fit.model, "distance").filter(
            col("distance") > 0
        )
        keyed_df = candidates_df.withColumn(
            "finish", sqrt(-log1p(-rand(seed + step))) / col("distance")
        )
        sample = (
            keyed_df.orderBy("finish").take(sample_size)
            if fit.inertia and step < _PIVOT_SAMPLING_ROUNDS
            else []
        )

    cell_rows = (
        (
            (mean if inertia else pivot).tolist(),
            int(size),
            max(inertia / size - shift, 0.0),
        )
        for pivot, mean, size, inertia, shift in zip(
            fit.model.centres, fit.means, fit.sizes, fit.inertias, fit.shifts
        )
        if size
    )
    return create_local_frame(
        points.sparkSession,
        cell_rows,
        "point array<double>, weight bigint, spread double",
    )
