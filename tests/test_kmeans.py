"""Tests for k-means grid summaries, and for initialisation and cluster assignment on edge cases."""

from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests import brute_force
from tests.samples import AXES, DISTRIBUTIONS
from tests.support import to_pandas, to_tuples
from tillwise.clustering import arrays, lloyd, summary
from tillwise.clustering.model import Model
from tillwise.session import create_local_frame


def make_points_frame(spark, points):
    return create_local_frame(
        spark, np.asarray(points, dtype=float).tolist(), "x double, y double, z double"
    )


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 700), st.integers(0, 200)),
        min_size=4,
        max_size=7,
        unique=True,
    )
)
@example([(159, 32), (71, 8), (245, 35), (607, 28), (508, 4), (690, 37)])
def test_initial_centres_are_near_optimal_on_small_inputs(customers):
    points = np.array(
        [(recency_days, sqrt_spend**2) for recency_days, sqrt_spend in customers],
        dtype=float,
    )
    candidate_centres = arrays.propose_initial_centres(
        points, np.ones(len(points)), 3, 10, 300, np.random.default_rng(42)
    )
    all_assignments = (
        np.array((0, *rest)) for rest in product(range(3), repeat=len(points) - 1)
    )
    optimal_inertia = min(
        brute_force.within_ss(points, labels) for labels in all_assignments
    )
    assert (
        min(brute_force.inertia(points, centres) for centres in candidate_centres)
        <= 1.01 * optimal_inertia
    )


def test_grid_is_bounded_and_preserves_count_and_variance_per_group(spark):
    rows = [
        (name, *point)
        for name, points in DISTRIBUTIONS.items()
        for point in points.tolist()
    ]
    points_df = create_local_frame(
        spark,
        [*rows, (None, 1.0, 2.0, 3.0)],
        "shape string, x double, y double, z double",
    )
    cells = to_pandas(summary.grid_cells(points_df, AXES, ["shape"], max_cells=256))
    assert cells[cells["shape"].isna()].weight.tolist() == [1]
    for name, points in DISTRIBUTIONS.items():
        group_cells = cells[cells["shape"] == name]
        means = np.stack(group_cells.point)
        weights = group_cells.weight.to_numpy()
        assert 4 <= len(group_cells) <= 256 and weights.sum() == len(points)
        variance = np.average(
            ((means - points.mean(axis=0)) ** 2).sum(axis=1) + group_cells.spread,
            weights=weights,
        )
        assert variance == pytest.approx(points.var(axis=0).sum(), rel=1e-5)


def test_grid_exceeding_max_cells_is_coarsened(spark, monkeypatch):
    monkeypatch.setattr(summary, "_SPAN", 0.2)
    cells = to_pandas(
        summary.grid_cells(
            make_points_frame(spark, DISTRIBUTIONS["ball"]), AXES, max_cells=256
        )
    )
    assert 32 <= len(cells) <= 256 and cells.weight.sum() == len(DISTRIBUTIONS["ball"])


def test_assign_clusters_breaks_ties_by_lowest_id_and_propagates_nulls(spark):
    model = Model(("x",), (2, 5, 7), np.array([[4.0], [0.0], [4.0]]))
    points_df = create_local_frame(
        spark, [(2.0,), (-1.0,), (9.0,), (None,)], "x double"
    ).withColumn("cluster", lit(-1))
    expected = [(2.0, 2, 2.0), (-1.0, 5, 1.0), (9.0, 2, 5.0), (None, None, None)]
    assert to_tuples(lloyd.assign_clusters(points_df, model, "distance")) == expected
