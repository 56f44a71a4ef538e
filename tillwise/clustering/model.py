"""The k-means model, its fit statistics and its training settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from numpy.typing import ArrayLike

# Up to this many dimensions, distances are compiled Spark SQL; wider points go through Arrow and NumPy.
MAX_NARROW_WIDTH = 4


@dataclass(frozen=True, eq=False)
class Model:
    """Cluster centres over named features.

    Row i of ``centres`` is the centre of ``clusters[i]``. Cluster IDs are ascending, so ties go to the lowest ID.
    ``features`` names one numeric column per coordinate, or a single array column that holds them all.
    """

    features: tuple[str, ...]
    clusters: tuple[int, ...]
    centres: np.ndarray

    @classmethod
    def numbered(cls, features: Sequence[str], centres: ArrayLike) -> Model:
        """Build a model with IDs from 0, sorting centres from last coordinate to first (ascending spend for RFM)."""
        centres = np.asarray(centres, dtype=float)
        return cls(
            tuple(features), tuple(range(len(centres))), centres[np.lexsort(centres.T)]
        )

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    @property
    def is_narrow(self) -> bool:
        return self.width == len(self.features) and self.width <= MAX_NARROW_WIDTH

    def moved_to(self, centres: np.ndarray) -> Model:
        return replace(self, centres=np.asarray(centres, dtype=float))


@dataclass(frozen=True, eq=False)
class Fit:
    """A model evaluated on all points, with the size, inertia and mean of each cluster.

    Inertia is the sum of squared distances to the centre. An empty cluster uses its centre as its mean.
    """

    model: Model
    sizes: np.ndarray
    inertias: np.ndarray
    means: np.ndarray

    @classmethod
    def of_nothing(cls, features: Sequence[str]) -> Fit:
        """Return the fit for an empty dataset, which has no centres."""
        empty = np.empty((0, len(features)))
        return cls(
            Model(tuple(features), (), empty),
            np.empty(0, dtype=int),
            np.empty(0),
            empty,
        )

    @property
    def points(self) -> int:
        return int(self.sizes.sum())

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())

    @property
    def shifts(self) -> np.ndarray:
        """The squared distance from each centre to its cluster's mean."""
        return ((self.means - self.model.centres) ** 2).sum(axis=1)

    def has_settled(self, tolerance: float) -> bool:
        """Return whether the fit has converged with no empty clusters; see :class:`FitSettings`."""
        within_tolerance = (
            self.shifts @ self.sizes <= tolerance**2 * self.inertia / self.model.width
        )
        return self.sizes.all() and (within_tolerance or not self.inertia)

    def next_model(self) -> Model:
        """Return the model for the next iteration, with each centre updated to its cluster's mean."""
        return self.model.moved_to(self.means)


@dataclass(frozen=True)
class FitSettings:
    """K-means settings: keep the best of ``starts`` seeded runs, each limited to ``max_iterations``.

    A fit has converged when the size-weighted RMS centre shift is at most ``tolerance`` times the within-cluster
    standard deviation. Using the overall standard deviation would let a single outlier stop the fit early.
    """

    seed: int = 42
    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 0.02

    def __post_init__(self) -> None:
        if self.starts < 1 or self.max_iterations < 1:
            raise ValueError("A fit needs at least one start and one iteration")
