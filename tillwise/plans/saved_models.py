"""Monitor and refit saved models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, var_pop

from tillwise.clustering import lloyd
from tillwise.clustering.model import Fit, Model
from tillwise.functions.distance import sum_columns, array_literal
from tillwise.session import create_local_frame
from tillwise.sources.models import ModelTable, Progress


def find_borderline_points(
    points: DataFrame, model: Model, min_ratio: float = 0.8
) -> DataFrame:
    """Return the points whose ratio of nearest to second-nearest centre distance is at least ``min_ratio``."""
    return lloyd.assign_two_nearest(points, model).filter(
        col("distance") >= min_ratio * col("second_distance")
    )


def score_models(
    points: DataFrame, models: Mapping[int, Model], by: Sequence[str] = ()
) -> DataFrame:
    """Compute cluster size statistics and inertia per model and group in a single scan."""
    model_id = get(array_literal(list(models), "array<bigint>"), "model").alias(
        "model_id"
    )
    return (
        lloyd.nearest_per_model(points, list(models.values()))
        .groupBy(model_id, *by, "position")
        .agg(count("*").alias("size"), F.sum("squared_distance").alias("inertia"))
        .groupBy("model_id", *by)
        .agg(
            F.sum("size").alias("points"),
            count("*").cast("int").alias("clusters_used"),
            F.max("size").alias("largest_cluster_points"),
            F.sum("inertia").alias("inertia"),
        )
    )


def trace_convergence(
    points: DataFrame, models: Mapping[int, Model], iterations: int = 10
) -> DataFrame:
    """Return each model's inertia and non-empty cluster count as saved (``round_no`` 0) and after each iteration."""
    features = {name for model in models.values() for name in model.features}
    with lloyd.cached_features(points, sorted(features)) as points:
        fits_by_iteration = lloyd.run_lloyd_iterations(
            points, list(models.values()), iterations
        )
    rows = (
        (model_id, iteration, fit.inertia, int(np.count_nonzero(fit.sizes)))
        for iteration, fits in enumerate(fits_by_iteration)
        for model_id, fit in zip(models, fits, strict=True)
        if fit.points
    )
    return create_local_frame(
        points.sparkSession,
        rows,
        "model_id bigint, round_no int, inertia double, clusters_used int",
    )


def refit_active_model(
    points: DataFrame,
    table: ModelTable,
    checkpoint: Progress,
    tolerance: float = 1e-4,
    max_iterations: int = 300,
) -> tuple[Fit, int]:
    """Warm-start from the latest saved model, keeping its cluster IDs, and save the result as the next model.

    The fit converges when the sum of squared centre shifts is at most ``tolerance`` times the mean feature
    variance. Every iteration is checkpointed, so an interrupted refit resumes and rerunning a completed one
    changes nothing. Returns the final fit and the iteration count. Nothing is saved if ``points`` is empty.
    """
    resume_from = checkpoint.latest()
    if resume_from is None:
        model_id, model = max(table.models().items())
        resume_from = model, {"new_id": model_id + 1, "iterations": 0, "settled": False}
    model, state = resume_from

    with lloyd.cached_features(points, model.features) as points:
        variance = points.agg(
            sum_columns(map(var_pop, model.features)) / model.width
        ).first()[0]
        if variance is None:
            return Fit.of_nothing(model.features), 0
        [fit] = lloyd.evaluate_models(points, [model])
        while not state["settled"] and state["iterations"] < max_iterations:
            state.update(
                iterations=state["iterations"] + 1,
                settled=bool(fit.shifts.sum() <= tolerance * variance),
            )
            checkpoint.save(fit.next_model(), **state)
            [fit] = lloyd.evaluate_models(points, [fit.next_model()])
    table.save(fit.model, state["new_id"])
    return fit, state["iterations"]
