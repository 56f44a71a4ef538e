"""Streaming jobs that score RFM rows with a saved model or use them for online training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillwise.clustering.lloyd import assign_clusters, evaluate_models
from tillwise.clustering.model import Model
from tillwise.operators.features import coerce_numeric, prepare_points
from tillwise.sources.folders import Folder
from tillwise.sources.models import Progress, centres_to_frame
from tillwise.sources.scratch import cached
from tillwise.sources.stored import AppendTable, KeyedTable
from tillwise.streaming.job import StreamJob


class ScoringStream(StreamJob):
    """Appends each valid row with its cluster, and maintains row counts and means per analysis date and cluster.

    Invalid rows are counted under a null cluster, so the counts sum to the total number of input rows.
    """

    def __init__(self, folder: Folder, model: Model):
        super().__init__(folder)
        self._model = model
        base_schema = "analysis_date date, cluster int, " + ", ".join(
            f"{name} double" for name in model.features
        )
        self.scored = AppendTable(
            folder / "scored", f"customer_id bigint, {base_schema}"
        )
        self._sums = KeyedTable(
            folder / "sums",
            ["analysis_date", "cluster"],
            f"{base_schema}, row_count bigint",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return assign_clusters(
            coerce_numeric(stream_df, self._model.features), self._model
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            self.scored.append(batch_df.filter(col("cluster").isNotNull()), batch_name)
            self._sums.merge(
                self._add_up(batch_df.withColumn("row_count", lit(1))),
                self._add_up,
                batch_name,
            )

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._sums.key).agg(
            *(F.sum(c).alias(c) for c in ("row_count", *self._model.features))
        )

    def read(self) -> DataFrame:
        scored_count = when(col("cluster").isNotNull(), col("row_count"))
        means = (
            (col(name) / scored_count).alias(name) for name in self._model.features
        )
        return self._sums.read().select(*self._sums.key, "row_count", *means)


class OnlineKMeans(StreamJob):
    """Sequential k-means (MacQueen, 1967), updated once per micro-batch.

    Each point is assigned to the nearest centroid on arrival, and each centroid is the running mean of all points
    assigned to it. The only state is the cluster sizes and centroids, which are checkpointed after every batch.
    """

    def __init__(self, folder: Folder, start: Model):
        super().__init__(folder)
        self._start = start
        self._progress = Progress(folder / "model")

    def _current(self) -> tuple[Model, dict]:
        return self._progress.latest() or (
            self._start,
            {"batch": None, "sizes": [0] * len(self._start.clusters)},
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return prepare_points(stream_df, self._start.features).select(
            *self._start.features
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        model, metadata = self._current()
        if metadata["batch"] == batch_name:
            return
        [batch_stats] = evaluate_models(batch_df, [model])
        cluster_sizes = batch_stats.sizes + metadata["sizes"]
        batch_weights = (batch_stats.sizes / np.maximum(cluster_sizes, 1))[:, None]
        updated_model = model.moved_to(
            batch_weights * batch_stats.means + (1 - batch_weights) * model.centres
        )
        self._progress.save(
            updated_model, batch=batch_name, sizes=cluster_sizes.tolist()
        )

    def read(self) -> DataFrame:
        model, metadata = self._current()
        return centres_to_frame(
            self.folder.spark, model, points=("bigint", metadata["sizes"])
        )
