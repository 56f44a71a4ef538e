"""Profiling of rows assigned to a ``cluster``. The ``by`` columns identify each clustering within a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, row_number, sqrt

from tillwise.functions.distance import squared_norm
from tillwise.functions.naming import Thresholds, segment_name
from tillwise.functions.numbers import exact_mean
from tillwise.operators.groups import top_n_per_group
from tillwise.operators.joins import Lookup
from tillwise.operators.rfm import FEATURES

# Distances that are equal in exact arithmetic can differ by this factor as doubles.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def cluster_means(
    assigned_df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Return each cluster's row count (``points``) and feature means."""
    return assigned_df.groupBy(*by, "cluster").agg(
        count("*").alias("points"),
        *(exact_mean(name).cast("double").alias(name) for name in features),
    )


def label_clusters(
    means_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add a segment name (``description``) based on each cluster's means. Names need not be unique."""
    return means_df.withColumn("description", segment_name(thresholds))


def order_by_spend(means_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``spend_order``, a zero-based rank by ascending spend that is comparable across clusterings."""
    spend_window = Window.partitionBy(*by).orderBy(*reversed(FEATURES), "cluster")
    return means_df.withColumn("spend_order", row_number().over(spend_window) - 1)


def cluster_names(
    assigned_df: DataFrame,
    by: Sequence[str] = (),
    thresholds: Thresholds = Thresholds(),
) -> Lookup:
    """Build a lookup from each cluster to its ``description``."""
    keys = [*by, "cluster"]
    return Lookup(
        label_clusters(cluster_means(assigned_df, FEATURES, by), thresholds).select(
            *keys, "description"
        ),
        keys,
    )


def attach_descriptions(
    assigned_df: DataFrame,
    by: Sequence[str] = (),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Join each cluster's ``description`` onto its rows, regardless of their own feature values."""
    return cluster_names(assigned_df, by, thresholds).attach(assigned_df)


def compare_segment_names(
    assigned_df: DataFrame,
    by: Sequence[str] = (),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the row count and total spend for each pair of cluster-level and row-level segment names."""
    named_df = attach_descriptions(assigned_df, by, thresholds).withColumnRenamed(
        "description", "cluster_description"
    )
    return named_df.groupBy(
        *by, "cluster_description", segment_name(thresholds).alias("own_description")
    ).agg(count("*").alias("points"), F.sum("monetary_value").alias("monetary_value"))


def row_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``total_rows`` for each clustering, including duplicates and null IDs."""
    return df.groupBy(*by).agg(count("*").alias("total_rows"))


def first_assignments(
    assigned_df: DataFrame, by: Sequence[str] = (), limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` assignments of each clustering, ordered by customer ID."""
    sort_keys = [asc_nulls_last("customer_id"), "cluster"]
    top_df = top_n_per_group(
        assigned_df.select(*by, "customer_id", "cluster"), by, sort_keys, limit
    )
    return top_df.select(*by, "place", "customer_id", "cluster")


def preview_assignments(
    assigned_df: DataFrame, by: Sequence[str] = (), limit: int = 10
) -> DataFrame:
    """Return :func:`first_assignments` joined with each clustering's total row count."""
    return Lookup(row_count(assigned_df, by), by).attach(
        first_assignments(assigned_df, by, limit)
    )


def with_distance_to_mean(
    assigned_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's Euclidean ``distance`` to the mean of its own cluster.

    Monetary values are subtracted as decimals, so equidistant rows on opposite sides of the mean tie exactly.
    """
    keys = [*by, "cluster"]
    means_df = assigned_df.groupBy(*keys).agg(
        *(exact_mean(name).alias(f"_mean_{name}") for name in features)
    )
    offsets = [(col(name) - col(f"_mean_{name}")).cast("double") for name in features]
    distance = sqrt(squared_norm(offsets)).alias("distance")
    return (
        Lookup(means_df, keys)
        .attach(assigned_df)
        .select(*assigned_df.columns, distance)
    )


def find_exemplars(
    assigned_df: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
    limit: int = 10,
) -> DataFrame:
    """Return the ``limit`` customers nearest to each cluster's mean, using each customer's minimum distance."""
    keys = [*by, "cluster"]
    customers_df = (
        with_distance_to_mean(assigned_df, features, by)
        .filter(col("customer_id").isNotNull())
        .groupBy(*keys, "customer_id")
        .agg(F.min("distance").alias("distance"))
    )
    nearest_df = top_n_per_group(customers_df, keys, ["distance", "customer_id"], limit)
    return nearest_df.select(*keys, "place", "customer_id", "distance")


def find_outliers(
    assigned_df: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
    radius_factor: float = 3,
) -> DataFrame:
    """Return rows whose distance to the cluster mean exceeds ``radius_factor`` times the cluster's RMS distance."""
    keys = [*by, "cluster"]
    distance_df = with_distance_to_mean(assigned_df, features, by)
    radius = sqrt(avg(squared_norm([col("distance")]))).alias("cluster_radius")
    distance_df = Lookup(distance_df.groupBy(*keys).agg(radius), keys).attach(
        distance_df
    )
    return distance_df.filter(
        col("distance")
        > col("cluster_radius") * (radius_factor * _ROUNDING_TOLERANCE_FACTOR)
    )
