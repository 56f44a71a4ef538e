"""Cluster profiles and quality metrics for each stored segmentation run."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.clustering import indices, plots, profiles
from tillwise.clustering import silhouette as silhouettes
from tillwise.clustering.rules import learn_rules
from tillwise.operators.history import RUN_KEYS, filter_latest_run
from tillwise.operators.rfm import FEATURES
from tillwise.queries import inputs
from tillwise.queries.sql_parts import (
    CLUSTERS_CTE,
    DISTANCES_CTE,
    segment_label_sql,
    squared_distance_sql,
)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows clustered in each run."""
    return profiles.row_count(inputs.load_segment_history(spark, data_dir), RUN_KEYS)


ROW_COUNT_SQL = (
    "SELECT run_date, count(*) AS total_rows FROM segment_history GROUP BY ALL"
)


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and feature means of each cluster."""
    return profiles.cluster_means(
        inputs.load_segment_history(spark, data_dir), FEATURES, RUN_KEYS
    )


CLUSTER_MEANS_SQL = f"WITH {CLUSTERS_CTE} FROM means"


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment label of each cluster."""
    return profiles.label_clusters(cluster_means(spark, data_dir)).select(
        *RUN_KEYS, "cluster", "description"
    )


LABEL_CLUSTERS_SQL = (
    f"WITH {CLUSTERS_CTE} SELECT run_date, cluster, description FROM clusters"
)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, feature means, segment label and spend rank within its run."""
    return profiles.order_by_spend(
        profiles.label_clusters(cluster_means(spark, data_dir)), RUN_KEYS
    )


CLUSTER_PROFILES_SQL = f"""
WITH {CLUSTERS_CTE}
SELECT *, (row_number() OVER rising - 1)::INT AS spend_order FROM clusters
WINDOW rising AS (PARTITION BY run_date ORDER BY monetary_value, frequency, recency_days, cluster)
"""


def attach_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored assignment to its cluster's segment label."""
    return profiles.attach_descriptions(
        inputs.load_segment_history(spark, data_dir), RUN_KEYS
    )


ATTACH_DESCRIPTIONS_SQL = f"""
WITH {CLUSTERS_CTE} SELECT h.*, description FROM segment_history h JOIN clusters USING (run_date, cluster)
"""


def label_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by their cluster's segment label and the label derived from their own RFM values."""
    return profiles.compare_segment_names(
        inputs.load_segment_history(spark, data_dir), RUN_KEYS
    )


LABEL_DISAGREEMENT_SQL = f"""
WITH {CLUSTERS_CTE}
SELECT run_date, description AS cluster_description, {segment_label_sql("h")} AS own_description,
    count(*) AS points, sum(h.monetary_value)::DECIMAL(28, 2) AS monetary_value
FROM segment_history h JOIN clusters USING (run_date, cluster) GROUP BY ALL
"""


def preview_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten assignments of each run, with the run's row count."""
    return profiles.preview_assignments(
        inputs.load_segment_history(spark, data_dir), RUN_KEYS
    )


PREVIEW_ASSIGNMENTS_SQL = """
SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY customer_id NULLS LAST, cluster))::INT AS place,
    customer_id, cluster, count(*) OVER (PARTITION BY run_date) AS total_rows
FROM segment_history QUALIFY place <= 10
"""


def cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per cluster and grid cell for a binned 3D scatter plot of each run."""
    return plots.cluster_scatter(
        inputs.load_segment_history(spark, data_dir), by=RUN_KEYS
    )


def _bin_sql(feature: str) -> str:
    scaled_value = f"(100 * {feature}::DECIMAL(30, 2))::HUGEINT"
    value_range = (
        f"nullif(max({scaled_value}) OVER run - min({scaled_value}) OVER run, 0)"
    )
    return f"least(1 + coalesce(20 * ({scaled_value} - min({scaled_value}) OVER run) // {value_range}, 0), 20)::INT"


CLUSTER_SCATTER_SQL = f"""
SELECT *, count(*) AS points FROM (
    SELECT run_date, cluster, {_bin_sql("recency_days")} AS recency_bin, {_bin_sql("frequency")} AS frequency_bin,
        {_bin_sql("monetary_value")} AS monetary_bin
    FROM segment_history WINDOW run AS (PARTITION BY run_date)
) GROUP BY ALL
"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, stratified sample of up to 200 rows per cluster, so small clusters stay visible in plots."""
    sample = plots.sample_clusters(
        inputs.load_segment_history(spark, data_dir), RUN_KEYS
    )
    return sample.select(*RUN_KEYS, "cluster", "customer_id", *FEATURES, "weight")


def segment_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers in each cluster that are nearest to its centroid."""
    return profiles.find_exemplars(
        inputs.load_segment_history(spark, data_dir), by=RUN_KEYS
    )


SEGMENT_EXEMPLARS_SQL = f"""
WITH {DISTANCES_CTE}, customers AS (
    SELECT run_date, cluster, customer_id, min(distance) AS distance
    FROM distances WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT run_date, cluster, (row_number() OVER nearest)::INT AS place, customer_id, distance FROM customers
WINDOW nearest AS (PARTITION BY run_date, cluster ORDER BY distance::DECIMAL(30, 8), customer_id)
QUALIFY place <= 10
"""


def segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier customers, such as trade buyers, who are far from their centroid and skew the cluster means."""
    outliers = profiles.find_outliers(
        inputs.load_segment_history(spark, data_dir), by=RUN_KEYS
    )
    return outliers.select(
        *RUN_KEYS, "cluster", "customer_id", "distance", "cluster_radius"
    )


SEGMENT_OUTLIERS_SQL = f"""
WITH {DISTANCES_CTE}
SELECT run_date, cluster, customer_id, distance,
    sqrt(avg(distance ** 2) OVER (PARTITION BY run_date, cluster)) AS cluster_radius
FROM distances QUALIFY distance - 3 * cluster_radius > 1e-8
"""


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette score of each run."""
    return silhouettes.silhouette(
        inputs.load_segment_history(spark, data_dir), FEATURES, RUN_KEYS
    )


SILHOUETTE_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS point FROM segment_history), apart AS (
    SELECT p.run_date, p.point, p.cluster, q.cluster AS other,
        avg(sqrt({squared_distance_sql("p", "q")})) FILTER (p.point <> q.point) AS distance
    FROM numbered p JOIN numbered q USING (run_date) GROUP BY ALL
), sides AS (
    SELECT run_date, point, cluster,
        min(distance) FILTER (other = cluster) AS a, min(distance) FILTER (other <> cluster) AS b
    FROM apart GROUP BY ALL
)
SELECT run_date, count(*) AS points, count(DISTINCT cluster)::INT AS clusters,
    CASE WHEN clusters BETWEEN 2 AND points - 1
        THEN avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) END AS silhouette
FROM sides GROUP BY run_date
"""


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of each cluster and run, in time linear in the number of customers."""
    estimates = silhouettes.silhouette_breakdown(
        inputs.load_segment_history(spark, data_dir), FEATURES, RUN_KEYS, exact=False
    )
    return estimates.withColumnRenamed("silhouette", "run_silhouette")


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's Calinski-Harabasz index, the ratio of between-cluster to within-cluster dispersion."""
    return indices.calinski_harabasz(
        inputs.load_segment_history(spark, data_dir), FEATURES, RUN_KEYS
    )


CALINSKI_HARABASZ_SQL = f"""
WITH {CLUSTERS_CTE}, overall AS (
    SELECT run_date, avg(recency_days) AS recency_days, avg(frequency) AS frequency,
        avg(monetary_value) AS monetary_value
    FROM segment_history GROUP BY ALL
), sums AS (
    SELECT run_date, count(*) AS points, count(DISTINCT cluster)::INT AS clusters,
        sum({squared_distance_sql("h", "c")}) AS within_ss, sum({squared_distance_sql("c", "o")}) AS between_ss
    FROM segment_history h JOIN means c USING (run_date, cluster) JOIN overall o USING (run_date) GROUP BY ALL
)
SELECT *, CASE WHEN clusters NOT BETWEEN 2 AND points - 1 THEN NULL WHEN within_ss = 0 THEN 1
    ELSE (between_ss / (clusters - 1)) / (within_ss / (points - clusters)) END AS calinski_harabasz
FROM sums
"""


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's Davies-Bouldin index, the mean similarity of clusters to their most similar neighbours."""
    return indices.davies_bouldin(
        inputs.load_segment_history(spark, data_dir), FEATURES, RUN_KEYS
    )


DAVIES_BOULDIN_SQL = f"""
WITH {DISTANCES_CTE}, scattered AS (
    FROM means JOIN (SELECT run_date, cluster, avg(distance) AS scatter FROM distances GROUP BY ALL)
    USING (run_date, cluster)
), worst AS (
    SELECT run_date, c.cluster, c.points AS size,
        max(coalesce((c.scatter + d.scatter) / nullif(sqrt({squared_distance_sql("c", "d")}), 0), 0)) AS ratio
    FROM scattered c JOIN scattered d USING (run_date) GROUP BY ALL
)
SELECT run_date, sum(size)::BIGINT AS points, count(*)::INT AS clusters,
    CASE WHEN count(*) BETWEEN 2 AND sum(size) - 1 THEN avg(ratio) END AS davies_bouldin
FROM worst GROUP BY run_date
"""


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn up to eight threshold rules that reproduce the latest run's cluster assignments."""
    return learn_rules(filter_latest_run(inputs.load_segment_history(spark, data_dir)))
