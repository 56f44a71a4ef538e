"""Bootstrap stability of clusters and of individual assignments (based on Hennig, 2007)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, get, lit

from tillwise.clustering import arrays
from tillwise.clustering.kmeans import fit_from_cells, fit_resamples
from tillwise.clustering.lloyd import (
    assign_clusters,
    cached_features,
    nearest_per_model,
)
from tillwise.clustering.model import FitSettings, Model
from tillwise.clustering.summary import grid_cells
from tillwise.functions.distance import array_literal
from tillwise.operators.features import assemble_features


def membership_stability(
    points: DataFrame,
    features: Sequence[str],
    k: int = 3,
    resamples: int = 20,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Add each point's ``cluster`` and its bootstrap stability scores.

    Every refit has its own bootstrap sample and seed. Each cluster is matched to the refit cluster with the highest
    Jaccard similarity over all points. ``cluster_stability`` is the mean of that similarity: above 0.85 the
    cluster is stable, and below 0.6 it is a sampling artefact. ``membership_stability`` is the fraction of refits
    that assign the point to the matched cluster.
    """
    with cached_features(points, features) as features_df:
        cells_df = grid_cells(features_df, features)
        fit = fit_from_cells(features_df, cells_df, features, [k], settings).get(k)
        if fit is None:
            output_types = {
                "cluster": "int",
                "membership_stability": "double",
                "cluster_stability": "double",
            }
            return points.withColumns(
                {
                    name: lit(None).cast(data_type)
                    for name, data_type in output_types.items()
                }
            )
        refits = [
            refit.model
            for refit in fit_resamples(
                features_df, cells_df, features, k, resamples, settings
            )
        ]
        similarity = _jaccard_similarities(
            assign_clusters(features_df, fit.model), refits, k
        )

    matchings = [
        (refit.centres, scores.argmax(axis=1))
        for refit, scores in zip(refits, similarity, strict=True)
    ]

    @arrow_udf("double")
    def compute_agreement_rate(point: pa.Array, cluster: pa.Array) -> pa.Array:
        matrix = arrays.to_matrix(point)
        labels = cluster.to_numpy()
        agrees = [
            arrays.squared_distances(centres, matrix).argmin(axis=0) == match[labels]
            for centres, match in matchings
        ]
        return pa.array(np.mean(agrees, axis=0))

    cluster_scores = array_literal(
        similarity.max(axis=2).mean(axis=0).tolist(), "array<double>"
    )
    return assemble_features(assign_clusters(points, fit.model), features).select(
        *points.columns,
        "cluster",
        compute_agreement_rate("point", "cluster").alias("membership_stability"),
        get(cluster_scores, "cluster").alias("cluster_stability"),
    )


def _jaccard_similarities(
    assigned_df: DataFrame, refits: Sequence[Model], k: int
) -> np.ndarray:
    """Return Jaccard similarities between original and refit clusters, indexed [refit, cluster, refit_cluster]."""
    intersection = np.zeros((len(refits), k, k))
    overlaps_df = (
        nearest_per_model(assigned_df, refits)
        .groupBy("model", "cluster", "position")
        .count()
    )
    for refit, cluster, refit_cluster, count in overlaps_df.collect():
        intersection[refit, cluster, refit_cluster] = count
    union = (
        intersection.sum(axis=1, keepdims=True)
        + intersection.sum(axis=2, keepdims=True)
        - intersection
    )
    return intersection / np.maximum(union, 1)
