"""Optimal banding of a numeric column: one-dimensional k-means with a proven error bound.

Spark aggregates the values into a histogram of bounded size, and dynamic programming finds the optimal cuts
between bins. The possible gain from cutting inside a bin is bounded; bins where it could exceed the tolerance
are subdivided and the histogram is recomputed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwise.functions.numbers import exact_mean, exact_variance
from tillwise.session import create_local_frame
from tillwise.sources.scratch import cached

BANDS_SCHEMA = "band int, lowest_value double, highest_value double, points bigint, mean_value double, within_ss double"

_BINS_PER_PASS = 256


def with_bins(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Add ``<column>_bin`` for each column: the number of its ascending bin edges strictly below the value."""
    splits = [
        [-np.inf, *np.nextafter(np.asarray(values, float), np.inf), np.inf]
        for values in edges.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(edges),
        outputCols=[f"{name}_bin" for name in edges],
    )
    return bucketizer.transform(df)


def min_partition_costs(cost: np.ndarray, num_intervals: int) -> list[np.ndarray]:
    """Return a table whose entry [p][j] is the minimum cost of splitting the first j bins into p + 1 intervals.

    ``cost[i, j]`` is the cost of the interval covering bins i to j - 1, or infinity if that interval is invalid.
    """
    min_costs = [cost[0]]
    for _ in range(num_intervals - 1):
        min_costs.append((min_costs[-1][:, None] + cost).min(axis=0))
    return min_costs


def find_optimal_cuts(cost: np.ndarray, num_intervals: int) -> list[int]:
    """Return the cut indices, from 0 to the bin count, of the minimum-cost split into exactly ``num_intervals``."""
    cuts = [len(cost) - 1]
    for prefix_costs in reversed(min_partition_costs(cost, num_intervals)[:-1]):
        cuts.append(int((prefix_costs + cost[:, cuts[-1]]).argmin()))
    return [0, *reversed(cuts)]


def optimal_bands(
    df: DataFrame, column: str, num_bands: int = 3, tolerance: float = 1e-3
) -> DataFrame:
    """Return ascending bands whose total within-band sum of squares is within ``tolerance`` of the optimum.

    Equal values share a band, so the number of bands is capped by the number of distinct values.
    """
    spark = df.sparkSession
    with cached(df.select(col(column).cast("double").alias("value"))) as values_df:
        edges = values_df.approxQuantile(
            "value", np.linspace(0, 1, _BINS_PER_PASS).tolist(), 0.25 / _BINS_PER_PASS
        )
        if not edges:
            return create_local_frame(spark, [], BANDS_SCHEMA)
        while True:
            lows, highs, sizes, means, within_ss = _histogram(
                values_df, np.unique(edges)
            )
            cost = _interval_costs(sizes, means, within_ss)
            cuts = find_optimal_cuts(cost, min(num_bands, len(sizes)))
            centres = [
                means[i] + np.average(means[i:j] - means[i], weights=sizes[i:j])
                for i, j in pairwise(cuts)
            ]
            bin_costs = (
                within_ss + sizes * (means - np.repeat(centres, np.diff(cuts))) ** 2
            )
            needs_split = (
                _cost_lower_bounds(cost, lows < highs, num_bands) * (1 + tolerance)
                < bin_costs.sum()
            )
            if not needs_split.any():
                break
            edges = [
                *highs,
                *_refine_bin_edges(
                    lows[needs_split], highs[needs_split], bin_costs[needs_split]
                ),
            ]

    band_rows = (
        (
            band,
            lows[start],
            highs[end - 1],
            int(sizes[start:end].sum()),
            centres[band],
            cost[start, end],
        )
        for band, (start, end) in enumerate(pairwise(cuts))
    )
    return create_local_frame(spark, band_rows, BANDS_SCHEMA)


def _refine_bin_edges(
    lows: np.ndarray, highs: np.ndarray, bin_costs: np.ndarray
) -> np.ndarray:
    """Allocate a fixed number of new edges to bins in proportion to their contribution to the sum of squares.

    One wide bin in a long tail loosens the lower bounds of all other bins. It receives nearly all the new edges,
    which tightens those bounds.
    """
    cumulative_counts = np.rint(
        2 * _BINS_PER_PASS * bin_costs.cumsum() / bin_costs.sum()
    ).astype(int)
    allocations = zip(lows, highs, np.diff(cumulative_counts, prepend=0), strict=True)
    # An edge at a bin's maximum value would not split the bin.
    edges = (
        np.linspace(low, high, n + 2)[1:-1].clip(max=np.nextafter(high, low))
        for low, high, n in allocations
    )
    return np.concatenate(list(edges))


def _histogram(values_df: DataFrame, edges: np.ndarray) -> np.ndarray:
    """Return the min, max, count, mean and sum of squared deviations of each non-empty bin, in bin order."""
    bins = with_bins(values_df, {"value": edges}).groupBy("value_bin")
    size = count("*")
    stats_df = bins.agg(
        F.min("value"),
        F.max("value"),
        size,
        exact_mean("value"),
        size * exact_variance("value"),
    )
    return np.array(sorted(stats_df.collect())).T[1:]


def _interval_costs(
    sizes: np.ndarray, means: np.ndarray, within_ss: np.ndarray
) -> np.ndarray:
    """Return the sum of squares of every bin interval, shifting by its first bin's mean to preserve precision."""
    cost = np.full((len(sizes) + 1, len(sizes) + 1), np.inf)
    for start in range(len(sizes)):
        size = sizes[start:]
        offset = means[start:] - means[start]
        shifted_ss = np.cumsum(within_ss[start:] + size * offset**2)
        cost[start, start + 1 :] = shifted_ss - np.cumsum(
            size * offset
        ) ** 2 / np.cumsum(size)
    return cost


def _cost_lower_bounds(
    cost: np.ndarray, is_splittable: np.ndarray, num_bands: int
) -> np.ndarray:
    """Return, for each bin, a lower bound on the cost of any split with a cut inside that bin.

    The bound holds because dropping the bins that are cut leaves only whole bins and cannot increase the cost.
    """
    relaxed = cost.copy()
    np.fill_diagonal(relaxed, 0)
    ends = np.flatnonzero(is_splittable) + 1
    trimmed = relaxed.copy()
    trimmed[:, ends] = np.minimum(relaxed[:, ends], relaxed[:, ends - 1])

    lower_bounds = np.full(len(cost), np.inf)
    suffix_costs = relaxed[:, -1]
    for prefix_costs in reversed(min_partition_costs(trimmed, num_bands)[:-1]):
        lower_bounds = np.minimum(lower_bounds, prefix_costs + suffix_costs)
        suffix_costs = (trimmed + suffix_costs).min(axis=1)
    return np.where(is_splittable, lower_bounds[1:], np.inf)
