"""Customer segmentation on Spark: build named RFM (recency, frequency, monetary) segments from point-of-sale data."""

import sys

from pyspark import cloudpickle

from tillwise.clustering.model import FitSettings
from tillwise.functions.naming import Thresholds
from tillwise.operators.rfm import rfm_dataset
from tillwise.plans.segmentation import Segmentation
from tillwise.session import build_session
from tillwise.sources.database import Database
from tillwise.sources.folders import Folder

__all__ = [
    "Database",
    "FitSettings",
    "Folder",
    "Segmentation",
    "Thresholds",
    "build_session",
    "rfm_dataset",
]

# Pickle by value so the few array helpers that tasks call ship with them and executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
