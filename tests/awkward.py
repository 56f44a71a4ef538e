"""Small synthetic tables with many nulls, duplicates, ties and boundary values."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import product_row, write_tables

HEADER = "customer_id,product_code,quantity,purchase_time"

# Synthetic CSV uploads mapped to their expected rejection reason (None if valid).
UPLOAD_CASES = {
    f"{HEADER}\n1,A,2,2025-01-01 10:00:00\n1,A,2,2025-01-01 10:00:00": None,
    f'\r\n{HEADER}\r\n\r\n+007," a,""b""\r\n\n c ",-0,2024-02-29 23:59:59\r\n\n': None,
    '"quantity",purchase_time,"product_code",customer_id\n"3","","\\é",-9223372036854775808\n,,,\n': None,
    f'{HEADER}\n1,"""",2147483647,2024-09-08 00:30:00\n2,NULL,1,\n': None,
    f'{HEADER}\n1,"{"x," * 100_000}",1,\n' + "2,B,1,\n" * 5000: None,
    HEADER: None,
    None: "empty file",
    "": "empty file",
    "\n\r\n": "empty file",
    f'{HEADER}\n1,"A,1,': "unclosed quote",
    "1,A,2,2025-01-01 10:00:00": "wrong header",
    f"{HEADER},quantity\n": "wrong header",
    HEADER.replace("quantity", "customer_id"): "wrong header",
    HEADER.replace(",", ", "): "wrong header",
    HEADER.upper(): "wrong header",
    f"{HEADER}\n1,A,1,\n1,A,1": "record 2: wrong field count",
    f"{HEADER}\n1,A,1,,": "record 1: wrong field count",
    f"{HEADER}\n \n": "record 1: wrong field count",
    f'{HEADER}\n""\n': "record 1: wrong field count",
    f'{HEADER}\n1,"A"x,1,': "record 1: broken quoting",
    f"{HEADER}\n9223372036854775808,A,1,": "record 1: customer_id is no bigint",
    f"{HEADER}\n１,A,1,": "record 1: customer_id is no bigint",
    f'{HEADER}\n"1\n",A,1,': "record 1: customer_id is no bigint",
    f"{HEADER}\n1,A,2147483648,": "record 1: quantity is no int",
    f"{HEADER}\n1,A, 1,": "record 1: quantity is no int",
    f"{HEADER}\n1,A,1.0,": "record 1: quantity is no int",
    f"{HEADER}\n1,A,1,2025-02-29 10:00:00": "record 1: purchase_time is no timestamp_ntz",
    f"{HEADER}\n1,A,1,2025-01-01 24:00:00": "record 1: purchase_time is no timestamp_ntz",
    f"{HEADER}\n1,A,1,2025-01-01T10:00:00": "record 1: purchase_time is no timestamp_ntz",
}

# Synthetic feature strings: those that must parse as numbers, and malformed ones that must not.
VALID_NUMBERS = {
    " 12 ": 12.0,
    "1e3": 1000.0,
    "+7.00": 7.0,
    "007": 7.0,
    ".5": 0.5,
    "5.": 5.0,
    "-4.5E-1": -0.45,
    "1e-999": 0.0,
}
INVALID_NUMBERS = [None, "", " ", "abc", "NaN", "Infinity", "-inf", "1e999"]
INVALID_NUMBERS += ["1d", "1f", "1,000", "1_000", "0x10", "１２", "1\n"]

_PRODUCT_CODES = ["A", "B", "C", "D", "E", "", "é", "a", "A ", "unlisted", "new", None]
_ONE_MICROSECOND = timedelta(microseconds=1)


def _generate_pos(rng: random.Random) -> list:
    boundaries = [
        datetime(2025, 1, 1),
        datetime(2024, 2, 1),
        datetime(2024, 10, 1),
        datetime(2024, 1, 11),
    ]
    boundaries += [
        datetime(2025, 1, 1) - timedelta(days=days) for days in (90, 180, 450)
    ]
    timestamps = [
        boundary + offset * _ONE_MICROSECOND
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    timestamps += [
        None,
        None,
        datetime(2000, 1, 1),
        datetime(2024, 9, 8, 0, 30),
        datetime(2025, 1, 9, 23),
    ]
    delays = [
        timedelta(0),
        timedelta(minutes=5),
        timedelta(days=7),
        timedelta(days=7) + _ONE_MICROSECOND,
        timedelta(days=400),
    ]
    rows = []
    for _ in range(500):
        customer_id = rng.choice([None, 99, 99, *[rng.randrange(60)] * 3])
        ts, quantity = rng.choice(timestamps), rng.choice([None, 0, -1, 1, 1, 2, 7])
        sale = (
            customer_id,
            rng.choice(_PRODUCT_CODES),
            quantity,
            ts,
            rng.choice([None, 1, 1, 2]),
        )
        rows += [
            (*sale, (ts or boundaries[1]) + rng.choice(delays))
            for _ in range(rng.choice([1, 1, 3]))
        ]
    null_time_sale = (70, "A", 1, None, 1)
    null_price_sale = (71, "C", 1, timestamps[0], 1)
    unmatched_sale = (72, "unlisted", 1, timestamps[0], 1)
    only_sale_in_store = (73, "A", 1, timestamps[0], 3)
    basket_sales = [
        (customer_id, code, 1, ts, 1)
        for customer_id in (7, 99)
        for ts in timestamps[:6]
        for code in "ABD"
    ]
    return rows + [
        (*sale, boundaries[0])
        for sale in (
            null_time_sale,
            null_price_sale,
            unmatched_sale,
            only_sale_in_store,
            *basket_sales[2:],
        )
    ]


def _generate_price_changes(rng: random.Random) -> list:
    timestamps = [
        datetime(2024, 2, 1),
        datetime(2024, 10, 1),
        datetime(2024, 10, 1) + _ONE_MICROSECOND,
        datetime(2023, 1, 1),
    ]
    rows = []
    for change_id in range(260):
        code = "B" if change_id % 4 else rng.choice(["A", "D", "new", "a"])
        ts = rng.choice(timestamps) + timedelta(
            days=rng.choice([0, rng.randrange(300)]) if code == "B" else 0
        )
        price = None if rng.random() < 0.15 else Decimal(rng.randrange(5000)) / 100
        rows += [(change_id, code, price, rng.random() < 0.15, ts)] * rng.choice(
            [1, 1, 2]
        )
    return rows


def _generate_rfm_extract(rng: random.Random) -> list:
    def to_noisy_string(value):
        return (
            rng.choice([*VALID_NUMBERS, *INVALID_NUMBERS])
            if rng.random() < 0.1
            else str(value)
        )

    load_dates = [date(2024, 7, 1), date(2025, 1, 1)]
    rows = [(7, "10", "2", "999.5", load_dates[0])] * 100
    rows += [(8, "x", "1", "1", date(2025, 4, 1)), (9, "0", "0", "6000", load_dates[0])]
    for _ in range(200):
        recency = rng.randrange(-5, 400)
        frequency = rng.randrange(12)
        features = (
            recency,
            frequency,
            rng.choice([1000, 12000, 30000]) + rng.randrange(-6, 7) * 500,
        )
        rows.append(
            (
                rng.choice([None, *range(40)]),
                *map(to_noisy_string, features),
                rng.choice(load_dates),
            )
        )
    return rows


def _generate_segment_history(rng: random.Random) -> list:
    def generate_assignments(count):
        spends = ["-10.01", "4999.99", "5000", "10000", "20000", "31000.55"]
        return [
            (
                rng.choice([None, *range(30)]),
                rng.choice([-3, 89, 90, 400]),
                rng.randrange(9),
                spends[spend_idx],
                cluster,
            )
            for spend_idx in (rng.randrange(6) for _ in range(count))
            for cluster in [rng.choice([spend_idx // 2 * 3, spend_idx // 2 * 3, 3])]
            * rng.choice([1, 1, 2])
        ]

    runs = [
        [(customer_id, 5, 5, "20000", 0) for customer_id in range(5)],
        [
            (customer_id, 0, 1, "0.10" if customer_id else "7.30", 4)
            for customer_id in range(10)
        ],
        [
            (
                customer_id,
                1,
                3,
                "5000.10" if customer_id < 3 else "0.10",
                customer_id // 3,
            )
            for customer_id in range(9)
        ],
        [(100, 1, 1, "1.10", 0), (101, 2, 2, "2.70", 1)],
        [
            (1, 1, 1, "1.10", 0),
            (100, 4, 2, "2.70", 0),
            (2, 2, 1, "1.85", 1),
            (3, 3, 2, "1.95", 1),
        ],
        generate_assignments(40),
        generate_assignments(60) + [(500, 0, 400, "400000", 9)],
        generate_assignments(200)
        + [(7, 95, 6, "25000", 6)] * 250
        + [(501, 2, 40, "90000", 6)],
    ]
    return [
        (customer_id, recency, frequency, Decimal(spend), cluster, date(2022, month, 1))
        for month, run in enumerate(runs, 1)
        for customer_id, recency, frequency, spend, cluster in run
    ]


def _generate_embeddings(rng: random.Random) -> list:
    centres = [[rng.uniform(-9, 9) for _ in range(64)] for _ in range(10)]
    vectors = [
        [value + rng.random() for value in rng.choice(centres)] for _ in range(150)
    ] + [centres[0]] * 50
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([1.0] * 63 + [last] for last in (None, float("nan"), float("inf"))),
    ]
    return list(enumerate(vectors + invalid_vectors))


def write_edge_case_tables(directory: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    products = [
        product_row("A", "1000.01", ' a, "b"\r\n\\', "food"),
        product_row("B", "25.50", "", "FOOD"),
        product_row("C", None, "NULL", "food "),
        product_row("D", "1.00", "#x\ry\n", None),
        product_row("D", "200.00", "ü" * 9000, "toys"),
        *[product_row("E", "0.00", '""', "")] * 3,
        product_row("E", None, "\\", "toys"),
        product_row("", "3.00", " "),
        product_row("é", "0.07"),
        product_row("never sold", None),
        product_row(None, "9.00"),
        product_row(None, None),
    ]
    centres = {
        1: [(0, 50, 5, 9000)],
        2: [
            (0, 90, 5, 6000),
            (1, 90, 5, 6000),
            (2, 4000, 1, -250000),
            (3, 20, 10, 25000),
        ],
        7: [(5, 0, 0, 1000), (2, 0, 0, 11000), (9, 30, 16, 26000)],
    }
    return write_tables(
        directory,
        pos=_generate_pos(rng),
        product=products,
        price_changes=_generate_price_changes(rng),
        rfm_extract=_generate_rfm_extract(rng),
        segment_history=_generate_segment_history(rng),
        saved_centres=[
            (model_id, cluster, *map(Decimal, coords))
            for model_id, model in centres.items()
            for cluster, *coords in model
        ],
        pos_uploads=[
            (upload_id, upload_id % 3 or None, datetime(2025, 2, 1), text)
            for upload_id, text in enumerate(UPLOAD_CASES)
        ]
        * 2,
        embeddings=_generate_embeddings(rng),
    )
