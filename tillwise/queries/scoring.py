"""Queries that apply, compare and refit saved models. The active model is the one with the highest ID."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.clustering import lloyd
from tillwise.operators import rfm, segment_sales
from tillwise.plans import saved_models
from tillwise.plans.segmentation import fit_to_frame
from tillwise.queries import inputs, outputs
from tillwise.queries.sql_parts import (
    COMPLETE_RFM_CTE,
    ACTIVE_MODEL_CTE,
    POINTS_CTE,
    nearest_cluster_sql,
    squared_distance_sql,
)
from tillwise.sources.models import ModelTable, Progress


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid RFM row to the active model's nearest centroid and include the distance."""
    return lloyd.assign_clusters(
        inputs.points(spark, data_dir),
        inputs.load_active_model(spark, data_dir),
        "distance",
    )


ASSIGN_CLUSTERS_SQL = f"""
WITH {POINTS_CTE}, {ACTIVE_MODEL_CTE}
SELECT *, {nearest_cluster_sql("p")} AS cluster, (SELECT sqrt(min({squared_distance_sql("p", "c")})) FROM model c) AS distance
FROM points p
"""


def borderline_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers near a cluster boundary, whom a campaign could move to another segment."""
    borderline_points = saved_models.find_borderline_points(
        inputs.points(spark, data_dir), inputs.load_active_model(spark, data_dir)
    )
    return borderline_points.drop(*rfm.FEATURES)


BORDERLINE_CUSTOMERS_SQL = f"""
WITH {POINTS_CTE}, {ACTIVE_MODEL_CTE}, ranked AS (
    SELECT *, (
        SELECT list_sort(list(struct_pack(distance := sqrt({squared_distance_sql("p", "c")}), cluster := c.cluster)))
        FROM model c
    ) AS centres
    FROM points p
)
SELECT customer_id, analysis_date, centres[1].cluster AS cluster, centres[1].distance AS distance,
    centres[2].cluster AS second_cluster, centres[2].distance AS second_distance
FROM ranked WHERE centres[1].distance >= 0.8 * centres[2].distance
"""


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on each analysis date's features, to help decide when to switch or refit."""
    models = inputs.load_saved_models(spark, data_dir)
    return saved_models.score_models(
        inputs.points(spark, data_dir), models, ["analysis_date"]
    )


SAVED_MODEL_SCORES_SQL = f"""
WITH {POINTS_CTE}, assigned AS (
    SELECT model_id, analysis_date, cluster, {squared_distance_sql("p", "c")} AS squared
    FROM (SELECT *, row_number() OVER () AS point FROM points) p, saved_centres c
    QUALIFY row_number() OVER (PARTITION BY point, model_id ORDER BY squared, cluster) = 1
), clusters AS (
    SELECT model_id, analysis_date, cluster, count(*) AS size, sum(squared) AS inertia FROM assigned GROUP BY ALL
)
SELECT model_id, analysis_date, sum(size)::BIGINT AS points, count(*)::INT AS clusters_used,
    max(size) AS largest_cluster_points, sum(inertia) AS inertia
FROM clusters GROUP BY ALL
"""


def kmeans_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each saved model's convergence over ten iterations, giving a deterministic elbow curve."""
    return saved_models.trace_convergence(
        inputs.points(spark, data_dir), inputs.load_saved_models(spark, data_dir)
    )


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refit the active model from its existing centroids to keep cluster IDs stable."""
    output_dir = outputs.folder(spark, target, "refit")
    model_table = ModelTable(output_dir / "models")
    model_id, model = max(inputs.load_saved_models(spark, data_dir).items())
    model_table.save(model, model_id)
    points = inputs.points(spark, data_dir)
    fit, iterations = saved_models.refit_active_model(
        points, model_table, Progress(output_dir / f"from-{model_id}")
    )
    return fit_to_frame(spark, fit, rounds=("int", iterations))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top ten products by revenue, assigning customers with the active model."""
    pos, product = inputs.load_sales(spark, data_dir)
    customers = rfm.filter_complete_customers(rfm.rfm_dataset(pos, product))
    assignments = lloyd.assign_clusters(
        customers, inputs.load_active_model(spark, data_dir)
    )
    return segment_sales.find_top_products(pos, product, assignments)


SEGMENT_TOP_PRODUCTS_SQL = f"""
WITH {COMPLETE_RFM_CTE}, {ACTIVE_MODEL_CTE}, sold AS (
    SELECT cluster, product_code, sum(quantity * price)::DECIMAL(33, 2) AS revenue,
        count(DISTINCT customer_id) AS buyers
    FROM pairs JOIN (SELECT customer_id, {nearest_cluster_sql("p")} AS cluster FROM complete p) USING (customer_id)
    WHERE quantity * price IS NOT NULL GROUP BY ALL
)
SELECT cluster, (row_number() OVER (PARTITION BY cluster ORDER BY revenue DESC, product_code))::INT AS place,
    product_code, revenue, buyers
FROM sold QUALIFY place <= 10
"""
