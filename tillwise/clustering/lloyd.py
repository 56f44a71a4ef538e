"""The two steps of Lloyd's algorithm as Spark jobs: assigning points and aggregating them per centre.

Any number of models share one pass over the points, and only their aggregates leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from tillwise.clustering import arrays
from tillwise.clustering.model import Fit, Model
from tillwise.functions.distance import array_literal, squared_distances
from tillwise.functions.identifiers import quoted
from tillwise.operators.features import assemble_features
from tillwise.sources.scratch import cached

_MAX_DISTANCES_PER_BATCH = 2**21


@contextmanager
def cached_features(points: DataFrame, features: Sequence[str]) -> Iterator[DataFrame]:
    """Cache the feature columns for repeated passes, repartitioning across all cores if partitions are too few."""
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    with cached(points.select(*features)) as df:
        with cached(
            df.repartition(parallelism)
            if df.rdd.getNumPartitions() < parallelism // 2
            else df
        ) as features_df:
            yield features_df


def nearest_centre(
    points: DataFrame, features: Sequence[str], max_centres: int
) -> DataFrame:
    """Find each row's nearest centre among the up to ``max_centres`` in its ``centres`` column.

    Replaces that column with ``distances`` (all squared distances), ``squared_distance`` (their minimum) and
    ``position`` (the index of the first centre at that distance). The last two are null if any feature is null.
    """
    minimum = array_min("distances")
    return (
        points.withColumn(
            "distances", squared_distances(features, "centres", max_centres)
        )
        .withColumns(
            {
                "position": array_position("distances", minimum).cast("int") - 1,
                "squared_distance": minimum,
            }
        )
        .drop("centres")
    )


def nearest_per_model(points: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return one row per point and narrow model, with the ``model`` index and the :func:`nearest_centre` columns."""
    model_centres = array_literal(
        [model.centres.ravel().tolist() for model in models], "array<array<double>>"
    )
    exploded_df = points.select(
        "*", posexplode(model_centres).alias("model", "centres")
    )
    return nearest_centre(
        exploded_df, models[0].features, max(len(model.clusters) for model in models)
    )


def _with_nearest_centre(points: DataFrame, model: Model) -> DataFrame:
    centres = array_literal(model.centres.ravel().tolist(), "array<double>")
    return nearest_centre(
        points.withColumn("centres", centres), model.features, len(model.clusters)
    )


def _cluster_at(model: Model, position: Column) -> Column:
    return get(array_literal(list(model.clusters), "array<int>"), position)


def _nearest_wide(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    chunks = np.array_split(
        points, 1 + len(points) * len(centres) // _MAX_DISTANCES_PER_BATCH
    )
    chunk_positions = [
        arrays.squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks
    ]
    positions = np.concatenate(chunk_positions).astype(np.int32)
    return positions, ((points - centres[positions]) ** 2).sum(axis=1)


def assign_clusters(
    points: DataFrame, model: Model, distance_col: str | None = None
) -> DataFrame:
    """Add the nearest centre's ``cluster`` and, if ``distance_col`` is given, the distance to that centre."""
    if model.is_narrow:
        nearest_df = _with_nearest_centre(points, model)
    else:
        centres = model.centres

        @arrow_udf("position int, squared_distance double")
        def find_nearest(point: pa.Array) -> pa.Array:
            columns = _nearest_wide(arrays.to_matrix(point), centres)
            return pa.StructArray.from_arrays(columns, ["position", "squared_distance"])

        nearest_df = assemble_features(points, model.features).withColumn(
            "_nearest", find_nearest("point")
        )
        nearest_df = nearest_df.select("*", "_nearest.*")
    new_columns = {"cluster": _cluster_at(model, col("position"))}
    if distance_col:
        new_columns[distance_col] = sqrt("squared_distance")
    return nearest_df.withColumns(new_columns).select(
        *dict.fromkeys([*points.columns, *new_columns])
    )


def assign_two_nearest(points: DataFrame, model: Model) -> DataFrame:
    """Add ``cluster`` and ``distance`` for a narrow model's nearest centre, and ``second_*`` for the next nearest."""
    candidates = (
        struct(
            sqrt(col("distances")[position]).alias("distance"),
            lit(cluster).alias("cluster"),
        )
        for position, cluster in enumerate(model.clusters)
    )
    # Use explode so the ranking is evaluated once; Spark would inline a plain column into downstream filters.
    ranked_df = _with_nearest_centre(points, model).withColumn(
        "_ranked", explode(array(sort_array(array(*candidates))))
    )
    first = get("_ranked", 0)
    second = get("_ranked", 1)
    return ranked_df.select(
        *points.columns,
        first["cluster"].alias("cluster"),
        first["distance"].alias("distance"),
        second["cluster"].alias("second_cluster"),
        second["distance"].alias("second_distance"),
    )


def _aggregate_wide(points: DataFrame, models: Sequence[Model]) -> DataFrame:
    model_centres = [model.centres for model in models]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = [
            np.zeros((len(centres), 2 + centres.shape[1])) for centres in model_centres
        ]
        for matrix in (
            arrays.to_matrix(batch["point"]) for batch in batches if batch.num_rows
        ):
            for total, centres in zip(totals, model_centres, strict=True):
                positions, sq_distances = _nearest_wide(matrix, centres)
                np.add.at(
                    total,
                    positions,
                    np.column_stack([np.ones(len(matrix)), sq_distances, matrix]),
                )
        for index, total in enumerate(totals):
            if len(used := np.flatnonzero(total[:, 0])):
                yield pa.record_batch(
                    {
                        "model": [index] * len(used),
                        "position": used,
                        "totals": list(total[used]),
                    }
                )

    vectors_df = assemble_features(points, models[0].features).select("point")
    return (
        vectors_df.mapInArrow(
            aggregate_partition, "model long, position long, totals array<double>"
        )
        .groupBy("model", "position")
        .agg(
            expr(
                f"array({', '.join(f'sum(totals[{i}])' for i in range(2 + models[0].width))}) AS totals"
            )
        )
        .selectExpr(
            "model",
            "position",
            "bigint(totals[0]) AS points",
            "totals[1] AS inertia",
            "transform(slice(totals, 3, size(totals)), total -> total / totals[0]) AS mean",
        )
    )


def _aggregate_narrow(
    points: DataFrame, models: Sequence[Model], weight: Column
) -> DataFrame:
    features = models[0].features
    doubles_df = points.withColumns(
        {name: col(name).cast("double") for name in features}
    )
    means = ", ".join(
        f"sum(_weight * {quoted(name)}) / sum(_weight)" for name in features
    )
    agg_exprs = (
        "sum(_weight) AS points",
        "sum(_weight * squared_distance) AS inertia",
        f"array({means}) AS mean",
    )
    weighted_df = (
        nearest_per_model(doubles_df, models)
        .withColumn("_weight", weight)
        .filter("_weight > 0")
    )
    return weighted_df.groupBy("model", "position").agg(*map(expr, agg_exprs))


def evaluate_models(
    points: DataFrame, models: Sequence[Model], weight: Column | None = None
) -> list[Fit]:
    """Evaluate models that share the same features on all points in a single pass.

    ``weight`` is an optional sample weight, for narrow models only. It may reference the ``model`` index column.
    """
    if not models:
        return []
    fits = [
        Fit(
            model,
            np.zeros(len(model.clusters), dtype=int),
            np.zeros(len(model.clusters)),
            model.centres.copy(),
        )
        for model in models
    ]
    if models[0].is_narrow:
        stats_df = _aggregate_narrow(
            points, models, lit(1) if weight is None else weight
        )
    elif weight is None:
        stats_df = _aggregate_wide(points, models)
    else:
        raise ValueError("Only points of up to four scalar features can be weighted")
    for index, position, size, inertia, mean in stats_df.collect():
        fit = fits[index]
        fit.sizes[position], fit.inertias[position], fit.means[position] = (
            size,
            inertia,
            mean,
        )
    return fits


def run_lloyd_iterations(
    points: DataFrame, models: Sequence[Model], num_iterations: int
) -> list[list[Fit]]:
    """Return the initial fits of all models, followed by their fits after each iteration.

    A converged model reuses its last fit instead of being evaluated again.
    """
    history = [evaluate_models(points, models)]
    for _ in range(num_iterations):
        active = [
            fit
            for fit in history[-1]
            if not np.allclose(fit.means, fit.model.centres, rtol=1e-13, atol=0)
        ]
        updated = dict(
            zip(
                active,
                evaluate_models(points, [fit.next_model() for fit in active]),
                strict=True,
            )
        )
        history.append([updated.get(fit, fit) for fit in history[-1]])
    return history
