"""Segment customers by their RFM features, using standard k-means or one of its variants."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, sqrt, when, zip_with

from tillwise.clustering import indices, plots, profiles
from tillwise.clustering.kmeans import fit_model, fit_models
from tillwise.clustering.lloyd import assign_clusters, nearest_per_model
from tillwise.clustering.model import Fit, FitSettings
from tillwise.clustering.silhouette import silhouette
from tillwise.functions.distance import array_literal, squared_norm
from tillwise.functions.naming import Thresholds
from tillwise.operators.features import standardise, prepare_points
from tillwise.operators.groups import get_values_at_ranks
from tillwise.operators.rfm import FEATURES, filter_complete_customers
from tillwise.session import run_concurrently, create_local_frame
from tillwise.sources.models import centres_to_frame
from tillwise.sources.scratch import materialise, materialise_with_count

ELBOW_KS = range(1, 11)
SCORES = ("silhouette", "calinski_harabasz", "davies_bouldin")


def fit_to_frame(
    spark: SparkSession, fit: Fit, **metrics: tuple[str, object]
) -> DataFrame:
    """Return one row per fitted centre, with its ``points``, ``inertia`` and any additional metrics."""
    return centres_to_frame(
        spark,
        fit.model,
        points=("bigint", fit.sizes),
        inertia=("double", fit.inertias),
        **metrics,
    )


def build_elbow_frame(spark: SparkSession, fits: Mapping[int, Fit]) -> DataFrame:
    """Return the inertia for each k that does not exceed the number of points."""
    return create_local_frame(
        spark,
        ((k, fit.inertia) for k, fit in fits.items() if k <= fit.points),
        "k int, inertia double",
    )


class Segmentation:
    """A k-means segmentation of an RFM table and its reports.

    Features may be numeric or string columns and are not scaled. Rows with an invalid feature are dropped.
    The models for ``elbow_ks`` are fitted in the same passes. All reports are computed on demand.
    """

    def __init__(
        self,
        rfm: DataFrame,
        k: int = 3,
        settings: FitSettings = FitSettings(),
        thresholds: Thresholds = Thresholds(),
        elbow_ks: Iterable[int] = (),
    ):
        self.spark = rfm.sparkSession
        self.thresholds = thresholds
        points = materialise(prepare_points(rfm).select("customer_id", *FEATURES))
        self.fits = fit_models(points, FEATURES, [k, *elbow_ks], settings)
        self.fit = self.fits.get(k, Fit.of_nothing(FEATURES))
        self.assigned = assign_clusters(points, self.fit.model)

    @cached_property
    def clusters(self) -> DataFrame:
        """Each cluster's ``points``, feature means and ``description``, based on the fit's final pass."""
        means = centres_to_frame(
            self.spark, self.fit.next_model(), points=("bigint", self.fit.sizes)
        )
        return profiles.label_clusters(
            means.select("cluster", "points", *FEATURES), self.thresholds
        )

    def segments(self) -> DataFrame:
        """Return every valid row with its ``cluster`` and that cluster's ``description``."""
        labels = [row.description for row in self.clusters.collect()]
        return self.assigned.withColumn(
            "description", get(array_literal(labels, "array<string>"), "cluster")
        )

    def scores(self, exact_silhouette: bool = False) -> dict[str, float | None]:
        """Return the three quality scores, with None where undefined (e.g. for a single cluster)."""
        if not 1 < len(self.fit.sizes) < self.fit.points:
            return dict.fromkeys(SCORES)
        silhouette_score, index_scores = run_concurrently(
            self.spark,
            lambda: silhouette(self.assigned, FEATURES, exact=exact_silhouette)
            .first()
            .silhouette,
            lambda: indices.indices_of_fit(self.assigned, self.fit),
        )
        return dict(zip(SCORES, (silhouette_score, *index_scores), strict=True))

    def report(self, exact_silhouette: bool = False) -> DataFrame:
        """Return the cluster profiles with the three quality scores rounded to three decimal places."""
        scores = self.scores(exact_silhouette)
        return self.clusters.withColumns(
            {name: F.round(lit(scores[name]).cast("double"), 3) for name in SCORES}
        )

    def elbow(self) -> DataFrame:
        """Return the inertia for every fitted k."""
        return build_elbow_frame(self.spark, self.fits)

    def preview(self) -> DataFrame:
        """Return the first ten assignments with the total row count."""
        return profiles.first_assignments(self.assigned).withColumn(
            "total_rows", lit(self.fit.points).cast("bigint")
        )

    def scatter(self) -> DataFrame:
        """Return row counts per cluster and grid cell for a 3D scatter plot."""
        return plots.cluster_scatter(self.assigned)


def compare_k_values(
    points: DataFrame,
    ks: Iterable[int] = range(2, 11),
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Return the fitted centres and estimated silhouette score for each k below the number of distinct points.

    The highest-scoring model is flagged as ``chosen``, with ties broken by the smallest k.
    """
    spark, points = points.sparkSession, materialise(points.select(*FEATURES))
    # Inertia is non-zero if and only if there are more distinct points than centres.
    fits = {
        k: fit
        for k, fit in fit_models(points, FEATURES, ks, settings).items()
        if fit.inertia and k > 1
    }
    features_ddl = ", ".join(f"{name} double" for name in FEATURES)
    schema = f"k int, cluster int, {features_ddl}, points bigint, silhouette double, chosen boolean"
    if not fits:
        return create_local_frame(spark, [], schema)

    assigned = nearest_per_model(
        points, [fit.model for fit in fits.values()]
    ).withColumnRenamed("position", "cluster")
    model_scores = dict(
        silhouette(assigned, FEATURES, ["model"], exact=False)
        .select("model", "silhouette")
        .collect()
    )
    scores = {k: model_scores[index] for index, k in enumerate(fits)}
    best_k = max(scores, key=lambda k: (scores[k], -k))
    rows = (
        (k, cluster, *centre, size, scores[k], k == best_k)
        for k, fit in fits.items()
        for cluster, centre, size in zip(
            fit.model.clusters, fit.model.centres.tolist(), fit.sizes.tolist()
        )
    )
    return create_local_frame(spark, rows, schema)


def fit_scaled_segments(
    points: DataFrame,
    k: int = 3,
    settings: FitSettings = FitSettings(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Cluster on z-scores to weight features equally, then label the clusters by their unscaled means."""
    scaled, scaled_cols = standardise(materialise(points))
    assigned = assign_clusters(
        scaled, fit_model(scaled, scaled_cols, k, settings).model
    ).drop(*scaled_cols)
    return profiles.attach_descriptions(assigned, thresholds=thresholds)


def fit_trimmed_segments(
    rfm: DataFrame,
    k: int = 3,
    keep_percent: int = 99,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Cluster customers up to an exact spend percentile. Flag those above it as ``outlier``, with a null cluster."""
    customers, customer_count = materialise_with_count(filter_complete_customers(rfm))
    spend = col("monetary_value")
    [cutoff] = get_values_at_ranks(
        customers, {"spend": spend}, [-(-keep_percent * customer_count // 100)]
    )["spend"]
    customers = customers.withColumn("outlier", spend > cutoff)
    fit = fit_model(customers.filter(~col("outlier")), FEATURES, k, settings)
    return assign_clusters(customers, fit.model).withColumn(
        "cluster", when(~col("outlier"), col("cluster"))
    )


def fit_vector_segments(
    vectors: DataFrame, column: str, k: int, settings: FitSettings = FitSettings()
) -> DataFrame:
    """Cluster rows on an array of doubles, adding ``cluster`` and the ``distance`` to that cluster's mean."""
    fit = fit_model(vectors, [column], k, settings)
    means = array_literal(fit.means.tolist(), "array<array<double>>")
    squared_diffs = zip_with(
        column, get(means, "cluster"), lambda value, mean: squared_norm([value - mean])
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assign_clusters(vectors, fit.model).withColumn("distance", distance)
