"""Synthetic test datasets with deliberate data quality issues."""

from __future__ import annotations

import random
from datetime import date, timedelta
from math import inf, nan
from fundtrail.models.layers import Weights
from fundtrail.operators.feed import HEADER
from fundtrail.settings import GraphSettings

TINY_GRAPH = GraphSettings(
    memory_dim=6,
    time_dim=4,
    node_hidden_dim=3,
    neighbors=3,
    train_batch=40,
    export_batch=50,
)

# IDs that differ only by case or padding, look like numbers, or sort differently in UTF-16.
EDGE_CASE_IDS = ["", " hub", "HUB", "007", "1e5", "a,b", "～", "\U0001f9fe"]
ACCOUNTS = ["hub", *EDGE_CASE_IDS, *(f"a{i:02}" for i in range(70))]

# Pairs of (raw line, expected status).
LINE_CASES = [
    (HEADER, "skipped"),
    (HEADER + "\r", "skipped"),
    ("", "skipped"),
    ("\r", "skipped"),
    ("a00,new1,122,9:05:00,1000.0,TWD,N,", "loaded"),
    (
        '"a,b","say ""hi""","+123","23:00:00","1.5e3",""," Y","back\\slash\\"\r',
        "loaded",
    ),
    (",,,,,,,", "loaded"),
    (" a00 ,hub,-2147483648,24:00:00,-5,usd,y,two\r\r", "loaded"),
    ("hub,a01,3,01:02:03,40000,,Y," + '"' + 'x,""' * 3000 + '"', "loaded"),
    ("hub,hub,007,12:00:00,1e999,TWD,Y,", "loaded"),
    ("a,b,2147483648,12:00:00,1,TWD,N,", "bad_number"),
    ("a,b, 5,12:00:00,1,TWD,N,", "bad_number"),
    ("a,b,5.0,12:00:00,1,TWD,N,", "bad_number"),
    ("a,b,５,12:00:00,1,TWD,N,", "bad_number"),
    ("a,b,5,12:00:00,NaN,TWD,N,", "bad_number"),
    ("a,b,5,12:00:00,1d,TWD,N,", "bad_number"),
    ('a,b,5,12:00:00,"1,000",TWD,N,', "bad_number"),
    ("a,b,5,12:00:00,1,TWD,N", "bad_shape"),
    ("a,b,5,12:00:00,1,TWD,N,,", "bad_shape"),
    ('a,b,5,12:00:00,1,TWD,N,"open', "bad_shape"),
    ('a,b,5,12:00:00,1,TWD,N,in"side', "bad_shape"),
    ('a,b,5,12:00:00,1,TWD,N,"closed" ', "bad_shape"),
    (" ", "bad_shape"),
]


def make_dirty_transfers(
    num_rows: int, days: list[int], accounts: list[str], seed: int
) -> list[tuple]:
    """Generate roughly date-ordered transfers with late rows, ties, duplicates and invalid values.

    The data is skewed: one payee receives about a third of the transfers.
    """
    rng = random.Random(seed)
    times = [
        "00:00:00",
        "5:59:59",
        "06:00:00",
        "9:5:0",
        "10:00:00",
        "21:59:59",
        "22:00:00",
        "23:00:00",
    ]
    amounts = [
        0.0,
        0.05,
        5.0,
        47.5,
        1000.0,
        1000.5,
        30000.0,
        30000.01,
        1e7,
        3913273544.12,
    ]
    invalid_fields = [
        (1, None),
        (2, None),
        (3, None),
        (4, None),
        (4, "24:00:00"),
        (4, "1:02:03\n"),
        (4, "14:05"),
    ]
    invalid_fields += [(5, None), (5, nan), (5, inf), (5, -20.0)]
    rows = []
    for i in range(num_rows):
        day_index = i * len(days) // num_rows
        row = [
            i * 7 - 50,
            rng.choice(accounts),
            "hub" if rng.random() < 0.35 else rng.choice(accounts),
            days[rng.randint(0, day_index) if rng.random() < 0.1 else day_index],
            rng.choice(
                [
                    *times,
                    f"{rng.randrange(24)}:{rng.randrange(60):02}:{rng.randrange(60):02}",
                ]
            ),
            rng.choice([*amounts, rng.randrange(10**7) / 100]),
            rng.choice(
                ["TWD"] * 8 + ["USD", "MXN", "EUR", "ZAR", "SEK", "twd", "TWD ", None]
            ),
            rng.choice(["Y", "N", "UNK", "y", None]),
            rng.choice([None, 'line\nbreak, "quoted"']),
        ]
        if rng.random() < 0.06:
            field_index, value = rng.choice(invalid_fields)
            row[field_index] = value
        if rows and rng.random() < 0.05:
            row[1:-1] = rows[-1][1:-1]
        rows.append(tuple(row))
    return rows


TINY_TRANSFERS = make_dirty_transfers(140, [-1, 0, 6, 7, 23], ACCOUNTS[:30], seed=2)
TINY_EMBEDDINGS = {
    "hub": [0.5, -0.25, 0.0, 1.0, -1.0, 0.125],
    "a03": [0.25] * 6,
    "idle": [0.75] * 6,
}


def weight_rows(weights: Weights) -> list[tuple]:
    return [
        (name, *matrix.shape, matrix.ravel(), bias)
        for name, (matrix, bias) in weights.items()
    ]


def _make_rate_rows() -> list[tuple]:
    closing_rates = [
        *(("USD", "TWD", day, 30 + day / 64) for day in (-3, 1, 9, 31, 70)),
        ("USD", "TWD", 1, 29.0),
        ("USD", "TWD", 9, 30 + 9 / 64),
        *(
            ("USD", "TWD", 0, invalid_rate)
            for invalid_rate in (None, 0.0, -1.0, nan, inf)
        ),
        ("MXN", "TWD", 1, 99.0),
        *(("MXN", "USD", day, 0.0591) for day in (2, 200)),
        ("EUR", "USD", 200, 1.1),
        ("TWD", "EUR", 200, 0.03),
        ("TWD", "TWD", 200, 2.0),
        ("ZAR", "TWD", 1430, 1.7),
    ]
    return [
        (base, quote, date(2024, 1, 1) + timedelta(day), rate)
        for base, quote, day, rate in closing_rates
    ]


def _make_score_rows(rng: random.Random) -> list[tuple]:
    scores = [
        0.0,
        0.01,
        0.05,
        0.2,
        0.5,
        0.8,
        0.95,
        0.99,
        0.9999995,
        1.0,
        None,
        nan,
        -0.1,
        1.5,
    ]
    stable_rows = [
        (1, iteration, acct, i % 5 == 0, scores[i % 10])
        for iteration in range(1, 15)
        for i, acct in enumerate(ACCOUNTS)
    ]
    uncertain_rows = [
        (2, 1, "a40", False, 0.9),
        (2, 1, "a41", False, 0.1),
        (2, 1, "hub", True, 0.92),
        (2, 3, "a40", False, 0.8),
    ]
    noisy_rows = [
        (3, iteration, acct, i % 3 == 0, rng.choice(scores))
        for iteration in (1, 2, 4)
        for i, acct in enumerate(ACCOUNTS)
    ]
    return [
        *stable_rows,
        *uncertain_rows,
        (2, 4, "hub", True, 0.5),
        *noisy_rows,
        *noisy_rows[::9],
        (4, 1, "hub", False, None),
    ]
