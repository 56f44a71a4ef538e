"""Checkpointing and caching of intermediate results. Checkpoints use shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillwise.session import is_local
from tillwise.sources.folders import Folder


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint root from ``spark.checkpoint.dir`` or the SparkContext, setting it on the context if unset.

    If neither is configured, a local session uses a temporary folder and any other session raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tillwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch path under the checkpoint root."""
    return Folder(spark, get_checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def materialise_with_metric(
    frame: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialise the DataFrame and compute an aggregate over it in the same pass."""
    observation = Observation()
    checkpointed_df = materialise(
        frame.observe(observation, aggregate.alias("measure"))
    )
    return checkpointed_df, observation.get["measure"]


def materialise_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the DataFrame and count its rows in the same pass."""
    return materialise_with_metric(frame, count("*"))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed from lineage."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
