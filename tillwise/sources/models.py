"""Persistence for k-means models, and checkpoints for resuming fits."""

from __future__ import annotations

import json
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.clustering.model import Model
from tillwise.functions.identifiers import quoted
from tillwise.session import create_local_frame
from tillwise.sources.folders import Folder, VersionedFolder
from tillwise.sources.stored import AppendTable

MAX_CENTRES = 100_000


def read_models(centres_df: DataFrame) -> dict[int, Model]:
    """Load models, keyed by ID, from a DataFrame of ``model_id``, ``cluster`` and the ordered feature columns."""
    features = tuple(
        name for name in centres_df.columns if name not in ("model_id", "cluster")
    )
    rows = (
        centres_df.select("model_id", "cluster", *features)
        .limit(MAX_CENTRES + 1)
        .collect()
    )
    if not rows:
        raise ValueError("No model has been saved")
    if len(rows) > MAX_CENTRES:
        raise ValueError(
            f"Cannot load more than {MAX_CENTRES} centres at once; select the models that are needed"
        )
    models = {}
    for model_id, model_rows in groupby(
        sorted(rows, key=lambda row: row[:2]), key=lambda row: row[0]
    ):
        centre_by_cluster = {row[1]: np.hstack(row[2:]) for row in model_rows}
        models[model_id] = Model(
            features,
            tuple(centre_by_cluster),
            np.array(list(centre_by_cluster.values()), dtype=float),
        )
    return models


def read_active_model(centres_df: DataFrame) -> Model:
    """Return the model with the highest ID."""
    models = read_models(centres_df)
    return models[max(models)]


def centres_to_frame(
    spark: SparkSession, model: Model, **extra_columns: tuple[str, object]
) -> DataFrame:
    """Return one row per centre with ``cluster``, the features and any ``extra_columns``.

    Each extra column is a ``(data_type, values)`` pair, where ``values`` is a scalar or one value per centre.
    """
    has_array_features = model.width > len(model.features)
    feature_fields = [
        f"{quoted(name)} {'array<double>' if has_array_features else 'double'}"
        for name in model.features
    ]
    schema = ", ".join(
        [
            "cluster int",
            *feature_fields,
            *(f"{name} {data_type}" for name, (data_type, _) in extra_columns.items()),
        ]
    )
    coordinates = (
        [model.centres.tolist()] if has_array_features else model.centres.T.tolist()
    )
    extra_values = [
        np.broadcast_to(values, len(model.clusters)).tolist()
        for _, values in extra_columns.values()
    ]
    return create_local_frame(
        spark, zip(model.clusters, *coordinates, *extra_values), schema
    )


class ModelTable:
    """An append-only table of models with the schema that :func:`read_models` expects. Saved models are immutable."""

    def __init__(self, folder: Folder):
        self._table = AppendTable(folder)

    def models(self) -> dict[int, Model]:
        return (
            read_models(self._table.read()) if any(self._table.folder.names()) else {}
        )

    def save(self, model: Model, model_id: int | None = None) -> int:
        """Save the model under ``model_id`` (by default, the next ID) and return the ID. Each ID is written only once."""
        if model_id is None:
            model_id = max(self.models(), default=0) + 1
        centres_df = centres_to_frame(self._table.spark, model).coalesce(1)
        self._table.append(
            centres_df.select(lit(model_id).cast("bigint").alias("model_id"), "*"),
            f"model{model_id}",
        )
        return model_id


class Progress:
    """Stores the model and any metadata needed to resume a fit after each completed step."""

    _FILE = "progress.json"

    def __init__(self, folder: Folder):
        self._versions = VersionedFolder(folder)

    def save(self, model: Model, **notes: object) -> None:
        model_state = {
            "features": model.features,
            "clusters": model.clusters,
            "centres": model.centres.tolist(),
        }
        with self._versions.publish() as version:
            (version.folder / self._FILE).write_text(
                json.dumps({"model": model_state, "notes": notes})
            )

    def latest(self) -> tuple[Model, dict] | None:
        """Return the model and metadata from the latest checkpoint, or None if no step has completed."""
        latest_version = self._versions.newest()
        if latest_version is None:
            return None
        checkpoint = json.loads((latest_version.folder / self._FILE).read_text())
        model_state = checkpoint["model"]
        return (
            Model(
                tuple(model_state["features"]),
                tuple(model_state["clusters"]),
                np.array(model_state["centres"]),
            ),
            checkpoint["notes"],
        )
