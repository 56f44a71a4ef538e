"""The NumPy routines that tasks run on their own bounded share of the data."""

from __future__ import annotations

import math
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tillwise.clustering.model import MAX_NARROW_WIDTH

# The share of the inertia that moving a single cell must save to be worth another iteration.
_MIN_TRANSFER_GAIN = 1e-3


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long arrays, one per row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The squared distance from each row of ``left`` to each row of ``right``."""
    if left.shape[1] > MAX_NARROW_WIDTH:
        # The matrix product loses digits far from the origin, so move the origin into the data.
        origin = np.median(min(left, right, key=len), axis=0)
        left, right = left - origin, right - origin
        return np.maximum(
            (left**2).sum(axis=1)[:, None]
            + (right**2).sum(axis=1)
            - 2 * left @ right.T,
            0,
        )
    offsets = left.T[:, :, None] - np.ascontiguousarray(right.T)[:, None, :]
    return np.einsum("alr,alr->lr", offsets, offsets)


def propose_initial_centres(
    cells: np.ndarray,
    weights: np.ndarray,
    k: int,
    starts: int,
    max_iterations: int,
    random: np.random.Generator,
) -> list[np.ndarray]:
    """Starting centres, each from its own k-means run on weighted cells. Runs that end alike are given once.

    All runs can share one fault, such as leaving a few trade buyers without a centre. So one more start comes from
    the most promising run, after it has tried giving up each centre for a distant cell (Kanungo et al., 2004).
    """
    if len(cells) <= k:
        return [cells]

    def run(centres: np.ndarray) -> tuple[float, np.ndarray]:
        centres = _run_local_kmeans(cells, weights, centres, max_iterations)
        return (
            squared_distances(centres, cells).min(axis=0) @ weights,
            centres[np.lexsort(centres.T)],
        )

    firsts = random.choice(cells, size=(starts, 1), p=weights / weights.sum())
    tries = 2 + int(math.log(k))
    runs = [
        run(_add_kmeans_pp_centres(first, cells, weights, k, tries, random))
        for first in firsts
    ]
    best = min(runs, key=itemgetter(0))
    for swap in range(2 * starts if len(best[1]) == k > 1 else 0):
        others = np.delete(best[1], swap % k, axis=0)
        best = min(
            best,
            run(_add_kmeans_pp_centres(others, cells, weights, k, 1, random)),
            key=itemgetter(0),
        )
    return list({centres.tobytes(): centres for _, centres in [best, *runs]}.values())


def _add_kmeans_pp_centres(
    centres: np.ndarray,
    cells: np.ndarray,
    weights: np.ndarray,
    k: int,
    tries: int,
    random: np.random.Generator,
) -> np.ndarray:
    """Add centres up to k as in k-means++ (Arthur and Vassilvitskii, 2007), each the best of a few far cells."""
    nearest = squared_distances(centres, cells).min(axis=0)
    while len(centres) < k and (pull := weights * nearest).any():
        drawn = random.choice(cells, size=tries, p=pull / pull.sum())
        outcomes = np.minimum(nearest, squared_distances(drawn, cells))
        best = (outcomes @ weights).argmin()
        centres = np.vstack([centres, drawn[best]])
        nearest = outcomes[best]
    return centres


def _run_local_kmeans(
    cells: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Lloyd's iteration, going on with single transfers wherever it comes to rest."""
    owners = mass = None
    for _ in range(max_iterations):
        distances = squared_distances(centres, cells)
        previous = owners
        owners = distances.argmin(axis=0)
        if np.array_equal(previous, owners) and not _try_hartigan_transfer(
            owners, distances, weights, mass
        ):
            break
        members = (owners == np.arange(len(centres))[:, None]) * weights
        mass = members.sum(axis=1, keepdims=True)
        np.divide(members @ cells, mass, out=centres, where=mass > 0)
    return centres


def _try_hartigan_transfer(
    owners: np.ndarray, distances: np.ndarray, weights: np.ndarray, mass: np.ndarray
) -> bool:
    """Give one cell to another cluster if that pays once both centres have followed (Hartigan and Wong, 1979).

    This matters among a handful of customers, where each of them shifts a centre a long way.
    """
    own = owners, np.arange(len(owners))
    own_mass = mass[owners, 0]
    saved = distances[own] * own_mass / np.maximum(own_mass - weights, 1)
    gains = weights * (saved - distances * mass / (mass + weights))
    gains[own] = 0
    cluster, cell = np.unravel_index(gains.argmax(), gains.shape)
    pays = gains[cluster, cell] > _MIN_TRANSFER_GAIN * (distances[own] @ weights)
    if pays:
        owners[cell] = cluster
    return pays
