"""Brute-force reference implementations of the library's distributed computations."""

import csv
import io
import re
from datetime import datetime

import numpy as np

from tests.support import to_tuples, sql
from tillwise.operators.rfm import FEATURES
from tillwise.queries.sql_parts import POINTS_CTE


def to_feature_matrix(pdf) -> np.ndarray:
    return pdf[list(FEATURES)].to_numpy(dtype=float)


def load_extract_points(data_dir) -> np.ndarray:
    return to_feature_matrix(
        sql(data_dir, f"WITH {POINTS_CTE} FROM points").to_pandas()
    )


def squared_distances(points, centres) -> np.ndarray:
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def inertia(points, centres) -> float:
    return squared_distances(points, centres).min(axis=1).sum()


def means(points, labels) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def within_ss(points, labels) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def update_centres(points, centres) -> np.ndarray:
    labels = squared_distances(points, centres).argmin(axis=1)
    return np.array(
        [
            points[labels == label].mean(axis=0) if label in labels else centre
            for label, centre in enumerate(centres)
        ]
    )


def best_kmeans_inertia(points, k, starts=20) -> float:
    """Return the lowest inertia across ``starts`` k-means++ runs."""
    if len(np.unique(points, axis=0)) <= k:
        return 0.0
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(starts):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            min_sq_distances = squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        while not np.array_equal(
            new_centres := update_centres(points, centres), centres
        ):
            centres = new_centres
        best_inertia = min(best_inertia, inertia(points, centres))
    return best_inertia


def silhouette_scores(points, labels) -> np.ndarray:
    membership = labels[:, None] == np.unique(labels)
    distance_sums = np.array(
        [np.linalg.norm(points - point, axis=1) @ membership for point in points]
    )
    cluster_sizes = membership.sum(axis=0)
    peer_counts = membership @ cluster_sizes - 1
    intra_dist = distance_sums[membership] / np.maximum(peer_counts, 1)
    nearest_dist = np.where(membership, np.inf, distance_sums / cluster_sizes).min(
        axis=1
    )
    return np.where(
        peer_counts > 0,
        (nearest_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, nearest_dist), 1e-300),
        0,
    )


def calinski_harabasz(points, labels) -> float:
    k = len(np.unique(labels))
    wcss = within_ss(points, labels)
    return (
        (points.var(axis=0).sum() * len(points) - wcss)
        / (k - 1)
        / (wcss / (len(points) - k))
    )


def davies_bouldin(points, labels) -> float:
    clusters = [
        (mean, np.linalg.norm(points[labels == label] - mean, axis=1).mean())
        for label, mean in zip(np.unique(labels), means(points, labels))
    ]
    return np.mean(
        [
            max((s + t) / np.linalg.norm(a - b) for b, t in clusters if b is not a)
            for a, s in clusters
        ]
    )


def _parse_integer(text, bits):
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**bits) <= int(text) < 2**bits:
        raise ValueError(text)
    return int(text)


def _parse_timestamp(text):
    if str(timestamp := datetime.strptime(text, "%Y-%m-%d %H:%M:%S")) != text:
        raise ValueError(text)
    return timestamp


def parse_upload(text) -> list[tuple] | None:
    """Parse an upload into typed records with the standard library CSV reader. Return None if it is invalid."""
    parsers = {
        "customer_id": lambda field: _parse_integer(field, 63),
        "product_code": str,
        "quantity": lambda field: _parse_integer(field, 31),
        "purchase_time": _parse_timestamp,
    }
    csv.field_size_limit(2**30)
    try:
        header, *records = filter(
            None, csv.reader(io.StringIO(text, newline=""), strict=True)
        )
        if sorted(header) != sorted(parsers):
            return None
        rows = [dict(zip(header, record, strict=True)) for record in records]
        return [
            tuple(
                parse(row[name]) if row[name] else None
                for name, parse in parsers.items()
            )
            for row in rows
        ]
    except (csv.Error, ValueError):
        return None


def expected_uploads(data_dir):
    """Return the expected records and ledger entries after loading all uploads."""
    records, ledger = [], []
    for upload_id, store_id, text in to_tuples(
        sql(data_dir, "SELECT DISTINCT upload_id, store_id, csv_text FROM pos_uploads")
    ):
        parsed = parse_upload(text)
        records += [
            (upload_id, record_number, store_id, *record)
            for record_number, record in enumerate(parsed or [], 1)
        ]
        ledger.append(
            (upload_id, "rejected", 0)
            if parsed is None
            else (upload_id, "loaded", len(parsed))
        )
    return records, ledger
