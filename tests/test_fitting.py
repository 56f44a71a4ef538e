"""Test the model-fitting queries against brute-force results on the same points."""

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import (
    load_extract_points,
    best_kmeans_inertia,
    to_feature_matrix,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    to_pandas,
    sql,
    crash_before_publishing,
    write_tables,
)
from tillwise.clustering.lloyd import assign_clusters
from tillwise.clustering.model import Model
from tillwise.clustering.stability import membership_stability
from tillwise.functions.naming import HIGH_VALUE, INACTIVE, REGULAR
from tillwise.operators.rfm import FEATURES
from tillwise.plans.saved_models import find_borderline_points, refit_active_model
from tillwise.queries import fitting, inputs, scoring
from tillwise.queries.sql_parts import (
    COMPLETE_RFM_CTE,
    RFM_AGGREGATES,
    PRICED_LINES_CTE,
    POINTS_CTE,
)
from tillwise.session import create_local_frame
from tillwise.sources.models import ModelTable, Progress


def assert_well_clustered(points, labels, k=3):
    labels = np.asarray(labels, dtype=int)
    assert set(labels) == set(range(min(k, len(np.unique(points, axis=0)))))
    assert brute_force.within_ss(points, labels) <= 1.01 * best_kmeans_inertia(
        points, k, starts=10
    )
    assert (
        np.mean(
            brute_force.squared_distances(
                points, brute_force.means(points, labels)
            ).argmin(axis=1)
            == labels
        )
        >= 0.98
    )


def assert_centre_metrics(points, centres):
    sq_distances = brute_force.squared_distances(points, to_feature_matrix(centres))
    labels = sq_distances.argmin(axis=1)
    assert (
        centres.points.tolist() == np.bincount(labels, minlength=len(centres)).tolist()
    )
    np.testing.assert_allclose(
        centres.inertia, np.bincount(labels, sq_distances.min(axis=1), len(centres))
    )


def assert_labels_match_means(segments):
    for _, members in segments.groupby("cluster"):
        mean_frequency = members.frequency.mean()
        mean_spend = members.monetary_value.mean()
        is_regular = mean_spend >= 10000 or (mean_spend >= 5000 and mean_frequency >= 3)
        expected_label = (
            HIGH_VALUE
            if mean_spend >= 20000 and mean_frequency >= 5
            else REGULAR if is_regular else INACTIVE
        )
        assert set(members.description) == {expected_label}


def load_saved_centres(data_dir):
    centres = sql(data_dir, "FROM saved_centres ORDER BY model_id, cluster").to_pandas()
    return dict(list(centres.groupby("model_id")))


@pytest.mark.parametrize(
    "query",
    [fitting.customer_segments, fitting.segments_scaled],
)
def test_segments_cluster_and_label_every_point(spark, data_dir, query):
    result = query(spark, data_dir).toArrow()
    expected = sql(
        data_dir, f"WITH {POINTS_CTE} SELECT * EXCLUDE (analysis_date) FROM points"
    )
    assert_same_rows(result.drop_columns(["cluster", "description"]), expected)
    segments = result.to_pandas()
    scale = (
        to_feature_matrix(segments).std(axis=0)
        if query is fitting.segments_scaled
        else 1
    )
    assert_well_clustered(to_feature_matrix(segments) / scale, segments.cluster)
    assert_labels_match_means(segments)


def test_trimmed_fit_excludes_top_spenders(spark, data_dir):
    result = fitting.segments_trimmed(spark, data_dir)
    outlier_flag_sql = "SELECT *, rank() OVER (ORDER BY monetary_value) > ceil(0.99 * count(*) OVER ()) FROM complete"
    assert_same_rows(
        result.drop("cluster"),
        sql(data_dir, f"WITH {COMPLETE_RFM_CTE} {outlier_flag_sql}"),
    )
    segments = to_pandas(result)
    assert segments.cluster.isna().equals(segments.outlier)
    assert_well_clustered(
        to_feature_matrix(segments[~segments.outlier]), segments.cluster.dropna()
    )


def test_every_store_is_clustered_on_its_own_trade(spark, data_dir):
    result = fitting.segments_per_store(spark, data_dir)
    store_rfm_sql = (
        f"SELECT store_id, customer_id, {RFM_AGGREGATES} FROM pairs GROUP BY ALL"
    )
    assert_same_rows(
        result.drop("cluster"),
        sql(
            data_dir,
            f"WITH {PRICED_LINES_CTE} FROM ({store_rfm_sql}) WHERE COLUMNS(*) NOTNULL",
        ),
    )
    for _, store_segments in to_pandas(result).groupby("store_id"):
        assert_well_clustered(to_feature_matrix(store_segments), store_segments.cluster)


def test_wide_vectors_are_clustered_and_broken_ones_left_out(spark, data_dir):
    valid_embeddings_sql = "FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64"
    expected = sql(data_dir, f"{valid_embeddings_sql} ORDER BY vec_id").to_pandas()
    result = to_pandas(fitting.kmeans_wide_vectors(spark, data_dir)).sort_values(
        "vec_id"
    )
    points = np.stack(expected.embedding).astype(float)
    labels = result.cluster.to_numpy()
    assert result.vec_id.tolist() == expected.vec_id.tolist()
    assert_well_clustered(points, labels, k=10)
    assigned_centres = brute_force.means(points, labels)[labels]
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(points - assigned_centres, axis=1)
    )


def test_fitted_centres_are_settled_and_measured_exactly(spark, data_dir):
    points = load_extract_points(data_dir)
    centres = to_pandas(fitting.kmeans_fit(spark, data_dir))
    assert_centre_metrics(points, centres)
    assert centres.inertia.sum() <= 1.01 * best_kmeans_inertia(points, 3)
    assert (
        brute_force.inertia(
            points, brute_force.update_centres(points, to_feature_matrix(centres))
        )
        >= 0.999 * centres.inertia.sum()
    )


def test_sample_fit_computes_metrics_on_full_dataset(spark, data_dir):
    points = load_extract_points(data_dir)
    centres = to_pandas(fitting.kmeans_sample_fit(spark, data_dir))
    assert_centre_metrics(points, centres)
    assert centres.sample_size.tolist() == pytest.approx(
        [min(len(points), 1000)] * 3, rel=0.1
    )
    assert centres.inertia.sum() <= 1.05 * best_kmeans_inertia(points, 3)


def test_elbow_curve_inertia_is_near_optimal(spark, data_dir):
    points = load_extract_points(data_dir)
    curve = to_pandas(fitting.elbow_curve(spark, data_dir))
    assert curve.k.tolist() == list(range(1, 11))
    assert curve.inertia[0] == pytest.approx(points.var(axis=0).sum() * len(points))
    ratios = curve.inertia / [best_kmeans_inertia(points, k) for k in curve.k]
    assert ratios.between(0.9, 1.05).all()


def test_choose_k_selects_highest_silhouette(spark, data_dir):
    points = load_extract_points(data_dir)
    models = to_pandas(fitting.choose_k(spark, data_dir))
    assert models.groupby("k").size().to_dict() == {k: k for k in range(2, 11)}
    assert set(models[models.chosen].k) == {models.k[models.silhouette.idxmax()]}
    for _, centres in models.groupby("k"):
        labels = brute_force.squared_distances(
            points, to_feature_matrix(centres)
        ).argmin(axis=1)
        assert centres.points.tolist() == np.bincount(labels).tolist()
        assert centres.silhouette.to_numpy() == pytest.approx(
            brute_force.silhouette_scores(points, labels).mean(), abs=0.005
        )


def test_the_report_scores_the_clusters_that_it_describes(spark, data_dir):
    points = load_extract_points(data_dir)
    report = to_pandas(fitting.segmentation_report(spark, data_dir))
    labels = brute_force.squared_distances(points, to_feature_matrix(report)).argmin(
        axis=1
    )
    assert report.points.tolist() == np.bincount(labels).tolist()
    assert_labels_match_means(report)
    assert report.silhouette.to_numpy() == pytest.approx(
        brute_force.silhouette_scores(points, labels).mean(), abs=0.005
    )
    assert set(report.calinski_harabasz) == {
        round(brute_force.calinski_harabasz(points, labels), 3)
    }
    assert set(report.davies_bouldin) == {
        round(brute_force.davies_bouldin(points, labels), 3)
    }


@pytest.mark.parametrize(
    "check",
    [
        test_fitted_centres_are_settled_and_measured_exactly,
        test_the_report_scores_the_clusters_that_it_describes,
        test_every_store_is_clustered_on_its_own_trade,
    ],
    ids=lambda check: check.__name__,
)
def test_fitting_scales_to_twenty_thousand_customers(spark, data_root, check):
    check(spark, str(data_root / "sf0.1"))


def test_wide_vector_fit_handles_more_vectors_than_pivots(spark, tmp_path):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(5000, 64))
        + rng.normal(0, 0.7, (14, 64))[rng.integers(0, 14, 5000)]
    )
    data_dir = write_tables(tmp_path, embeddings=list(enumerate(points.tolist())))
    test_wide_vectors_are_clustered_and_broken_ones_left_out(spark, data_dir)


def test_iteration_trace_matches_brute_force_for_each_saved_model(spark, data_dir):
    points = load_extract_points(data_dir)
    expected = []
    for model_id, saved_centres in load_saved_centres(data_dir).items():
        centres = to_feature_matrix(saved_centres)
        for iteration in range(11):
            num_nonempty_clusters = len(
                set(brute_force.squared_distances(points, centres).argmin(axis=1))
            )
            expected.append(
                (
                    model_id,
                    iteration,
                    brute_force.inertia(points, centres),
                    num_nonempty_clusters,
                )
            )
            centres = brute_force.update_centres(points, centres)
    assert_same_rows(scoring.kmeans_round_trace(spark, data_dir), expected)


def test_warm_start_preserves_cluster_ids_and_stops_at_convergence(spark, data_dir):
    points = load_extract_points(data_dir)
    saved_centres = list(load_saved_centres(data_dir).values())[-1]
    centres = to_feature_matrix(saved_centres)
    iterations = 0
    shift = np.inf
    while shift > 1e-4 * points.var(axis=0).mean():
        new_centres = brute_force.update_centres(points, centres)
        centres, iterations, shift = (
            new_centres,
            iterations + 1,
            ((new_centres - centres) ** 2).sum(),
        )
    result = to_pandas(scoring.kmeans_warm_start(spark, data_dir))
    assert (result.cluster.tolist(), set(result["rounds"])) == (
        saved_centres.cluster.tolist(),
        {iterations},
    )
    np.testing.assert_allclose(to_feature_matrix(result), centres)
    assert_centre_metrics(points, result)


def test_interrupted_refit_resumes_and_saves_one_new_model(
    spark, sample_dir, folder, monkeypatch
):
    points = inputs.points(spark, sample_dir)
    original_model = inputs.load_active_model(spark, sample_dir)
    table = ModelTable(folder / "models")
    checkpoint = Progress(folder / "steps")
    table.save(original_model, 11)
    crash_before_publishing(monkeypatch, "/steps/", skip=2)
    with pytest.raises(Stopped):
        refit_active_model(points, table, checkpoint)
    assert checkpoint.latest()[1]["iterations"] == 2 and list(table.models()) == [11]

    uninterrupted_fit = to_pandas(scoring.kmeans_warm_start(spark, sample_dir))
    for _ in range(2):
        assert (
            refit_active_model(points, table, checkpoint)[1]
            == uninterrupted_fit["rounds"][0]
        )
    saved_models = table.models()
    assert list(saved_models) == [11, 12] and np.array_equal(
        saved_models[11].centres, original_model.centres
    )
    np.testing.assert_allclose(
        saved_models[12].centres, to_feature_matrix(uninterrupted_fit)
    )


def test_reloaded_model_preserves_feature_order_and_assignments(
    spark, awkward_dir, folder
):
    model = Model(
        ("monetary_value", "recency_days"),
        (3, 8),
        np.array([[1e4 / 3, 0.1], [20000.0, 7.0]]),
    )
    points = inputs.points(spark, awkward_dir)
    table = ModelTable(folder)
    assert [table.save(model), table.save(model)] == [1, 2]
    reloaded = ModelTable(folder).models()[2]
    assert reloaded.features == model.features and np.array_equal(
        reloaded.centres, model.centres
    )
    assert_same_rows(assign_clusters(points, reloaded), assign_clusters(points, model))


def test_model_with_array_feature_can_be_saved(folder):
    model = Model.numbered(("embedding",), np.arange(12.0).reshape(2, 6))
    ModelTable(folder).save(model)
    assert np.array_equal(ModelTable(folder).models()[1].centres, model.centres)


def test_single_cluster_model_has_no_borderline_points(spark, awkward_dir):
    assert find_borderline_points(
        inputs.points(spark, awkward_dir),
        inputs.load_saved_models(spark, awkward_dir)[1],
    ).isEmpty()


def test_stability_distinguishes_separated_clusters_from_arbitrary_splits(spark):
    angles = np.linspace(0, 2 * np.pi, 400, endpoint=False)
    ring = np.column_stack([np.cos(angles), np.sin(angles)])
    points = create_local_frame(
        spark, np.vstack([ring, ring[::8] / 10 + 50]).tolist(), "x double, y double"
    )
    result = to_pandas(membership_stability(points, ["x", "y"], k=3))
    isolated_points = result[result.x > 40]
    ring_points = result[result.x < 40]
    assert (
        len(result) == 450
        and isolated_points.cluster.nunique() == 1
        and ring_points.cluster.nunique() == 2
    )
    assert (isolated_points.membership_stability == 1).all() and (
        isolated_points.cluster_stability == 1
    ).all()
    assert (
        ring_points.membership_stability.mean() < 0.9
        and ring_points.cluster_stability.max() < 0.8
    )


def test_stability_is_reported_for_every_point(spark, data_dir):
    result = fitting.segment_stability(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(range(5)), sql(data_dir, f"WITH {POINTS_CTE} FROM points")
    )
    points = result.to_pandas()
    assert_well_clustered(to_feature_matrix(points), points.cluster)
    assert (
        points.membership_stability.between(0, 1).all()
        and points.cluster_stability.between(0.85, 1).all()
    )
