"""Small synthetic datasets shared across test modules."""

from datetime import datetime
from decimal import Decimal

import numpy as np

from tests.support import pos_row, product_row

PRODUCT = [
    product_row(*entry)
    for entry in [
        ("A", "10"),
        ("B", "25.5"),
        ("C", None),
        ("D", "1"),
        ("D", "2"),
        (None, "9"),
    ]
]
POS = [
    pos_row(1, "A", 2, "2024-12-01 10:00"),
    pos_row(1, "B", 1, "2024-12-01 10:00"),
    pos_row(1, "A", 1, "2024-12-31 23:00"),
    pos_row(2, "B", 2, "2024-01-01"),
    pos_row(2, "B", 2, "2024-01-01"),
    pos_row(2, "Z", 1, "2024-12-30"),
    pos_row(None, "A", 5, "2024-06-01"),
    pos_row(3, "C", 1, "2024-12-30 00:00:01"),
    pos_row(4, "A", -1, "2025-01-02 12:00"),
    pos_row(5, "A", 3, None),
    pos_row(6, "D", 1, "2025-01-01 12:00"),
    pos_row(7, None, 1, "2024-06-01"),
    pos_row(8, "A", None, "2024-12-31"),
    pos_row(8, "A", 1, "2024-12-01"),
]
# Expected RFM rows for the POS data above, calculated by hand.
EXPECTED_RFM = [
    (1, 0, 2, Decimal("55.50")),
    (2, 366, 1, Decimal(102)),
    (3, 1, 1, None),
    (4, -1, 1, Decimal(-10)),
    (5, None, 0, Decimal(30)),
    (6, 0, 1, Decimal(3)),
    (8, 1, 2, Decimal(10)),
]

NOTES_SCHEMA = "id bigint, `unit price` decimal(12,2), seen timestamp_ntz, note string"
NOTES = [
    (1, Decimal("0.01"), datetime(2024, 9, 8, 0, 30, 0, 1), ' a, "b"\n'),
    (2, Decimal("-9999999999.99"), None, ""),
    (None, None, datetime(1999, 12, 31, 23, 59, 59, 999999), "Ünï  "),
    (None, None, None, None),
]

AXES = ("x", "y", "z")

# Three well-separated clusters of three customers each, as (recency, frequency, spend).
NINE_POINTS = np.array(
    [
        *[(300, 1, 500), (320, 1, 1000), (340, 1, 1500)],
        *[(60, 3, 11000), (70, 4, 12000), (80, 5, 13000)],
        *[(5, 8, 29000), (10, 10, 30000), (15, 12, 31000)],
    ],
    dtype=float,
)


def _generate_distributions(size=6000):
    rng = np.random.default_rng(3)
    gaussian_points = rng.normal(size=(size, 3))
    blobs = gaussian_points + 6 * rng.integers(0, 2, (size, 1))
    return {
        "ball": gaussian_points,
        "heavy tails": rng.lognormal(0, 1.5, (size, 3)),
        "one huge outlier": np.vstack([blobs, [(0, 0, 1e13)]]),
        "a remote third of copies": np.vstack([blobs, np.full((size // 2, 3), 1e9)]),
        "far from the origin": blobs + 1e9,
        "vast": blobs * 1e120,
    }


DISTRIBUTIONS = _generate_distributions()
