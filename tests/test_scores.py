"""Tests for clustering quality metrics, comparing silhouette estimates with brute-force scores."""

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import to_pandas, sql
from tillwise.queries import runs
from tillwise.session import create_local_frame

COLLINEAR_POINTS = np.array(
    [(0, 0, 0), (2, 0, 0), (5, 0, 0), (9, 0, 0), (20, 0, 0)], dtype=float
)


def assigned(spark, points, labels):
    rows = [
        (*point, int(label))
        for point, label in zip(points.tolist(), labels, strict=True)
    ]
    return create_local_frame(spark, rows, "x double, y double, z double, cluster int")


def mean_silhouette_per_cluster(points, labels):
    scores = brute_force.silhouette_scores(points, labels)
    return [scores[labels == label].mean() for label in np.unique(labels)]


def test_silhouette_estimate_matches_brute_force_for_every_stored_cluster(
    spark, data_dir
):
    estimates_by_date = (
        to_pandas(runs.silhouette_estimate(spark, data_dir))
        .sort_values("cluster")
        .groupby("run_date")
    )
    for run_date, run_rows in (
        sql(data_dir, "FROM segment_history").to_pandas().groupby("run_date")
    ):
        estimates = estimates_by_date.get_group(run_date)
        points = brute_force.to_feature_matrix(run_rows)
        labels = run_rows.cluster.to_numpy()
        assert estimates.points.tolist() == run_rows.groupby("cluster").size().tolist()
        if 1 < len(estimates) < len(run_rows):
            assert estimates.cluster_silhouette.tolist() == pytest.approx(
                mean_silhouette_per_cluster(points, labels), abs=0.005
            )
            overall_silhouette = brute_force.silhouette_scores(points, labels).mean()
            assert estimates.run_silhouette.to_numpy() == pytest.approx(
                overall_silhouette, abs=0.005
            )
        else:
            assert (
                estimates.cluster_silhouette.isna().all()
                and estimates.run_silhouette.isna().all()
            )
