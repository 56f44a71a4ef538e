"""Input loaders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.clustering.model import Model
from tillwise.operators.features import prepare_points
from tillwise.operators.rfm import FEATURES
from tillwise.session import run_concurrently
from tillwise.sources import models
from tillwise.sources.tables import load


def load_sales(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the POS lines and the price list."""
    return run_concurrently(
        spark,
        lambda: load(spark, data_dir, "pos"),
        lambda: load(spark, data_dir, "product"),
    )


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the stored RFM extract."""
    return prepare_points(load(spark, data_dir, "rfm_extract")).select(
        "customer_id", "analysis_date", *FEATURES
    )


def load_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cluster assignments saved by earlier runs."""
    return load(spark, data_dir, "segment_history")


def load_saved_models(spark: SparkSession, data_dir: str) -> dict[int, Model]:
    return models.read_models(load(spark, data_dir, "saved_centres"))


def load_active_model(spark: SparkSession, data_dir: str) -> Model:
    return models.read_active_model(load(spark, data_dir, "saved_centres"))
