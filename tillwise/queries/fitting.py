"""Fit new k-means models, each with ten seeded initialisations and unscaled features unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.clustering import kmeans
from tillwise.clustering.bands import optimal_bands
from tillwise.clustering.stability import membership_stability
from tillwise.operators.features import prepare_vectors
from tillwise.operators.rfm import FEATURES, filter_complete_customers, rfm_dataset
from tillwise.plans import segmentation
from tillwise.queries import inputs, outputs
from tillwise.sources.models import ModelTable
from tillwise.sources.tables import load


def kmeans_fit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit a three-cluster model, save it for later scoring and return its centres."""
    fit = kmeans.fit_model(inputs.points(spark, data_dir), FEATURES, k=3)
    if fit.points:
        ModelTable(outputs.folder(spark, target, "models")).save(fit.model)
    return segmentation.fit_to_frame(spark, fit)


def kmeans_sample_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three centres on a 10% random sample and evaluate them on all points."""
    fit, sample_size = kmeans.fit_on_sample(
        inputs.points(spark, data_dir), FEATURES, k=3
    )
    return segmentation.fit_to_frame(spark, fit, sample_size=("bigint", sample_size))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia for every k from 1 to 10, for choosing k with the elbow method."""
    fits = kmeans.fit_models(
        inputs.points(spark, data_dir), FEATURES, segmentation.ELBOW_KS
    )
    return segmentation.build_elbow_frame(spark, fits)


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models with 2 to 10 clusters and flag the one with the best silhouette score as ``chosen``."""
    return segmentation.compare_k_values(inputs.points(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid row of the RFM extract with its cluster and segment label. No output is saved."""
    return segmentation.Segmentation(load(spark, data_dir, "rfm_extract")).segments()


def segmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, feature means and label, with the three overall quality scores."""
    return segmentation.Segmentation(load(spark, data_dir, "rfm_extract")).report()


def segments_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers on standardised features, so that recency and frequency have the same weight as spend."""
    return segmentation.fit_scaled_segments(
        inputs.points(spark, data_dir).drop("analysis_date")
    )


def segments_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers from POS lines, trimming the top 1% of spenders so that they do not take up a cluster."""
    return segmentation.fit_trimmed_segments(
        rfm_dataset(*inputs.load_sales(spark, data_dir))
    )


def segments_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM and fit a separate three-cluster model for each store."""
    pos, product = inputs.load_sales(spark, data_dir)
    customers = rfm_dataset(
        pos.dropna(subset="store_id"), product, by=["store_id", "customer_id"]
    )
    return kmeans.cluster_per_group(
        filter_complete_customers(customers), FEATURES, ["store_id"], k=3
    )


def kmeans_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 64-dimensional vectors to ten clusters, with each vector's distance to its cluster mean."""
    vectors = prepare_vectors(
        load(spark, data_dir, "embeddings"), "embedding", width=64
    )
    return segmentation.fit_vector_segments(vectors, "embedding", k=10).drop(
        "embedding"
    )


def spend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three optimal bands based on spend alone, as cut-offs that any system can apply."""
    return optimal_bands(inputs.points(spark, data_dir), "monetary_value")


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid row with its cluster, plus row and cluster stability across twenty bootstrap refits."""
    return membership_stability(inputs.points(spark, data_dir), FEATURES)
