"""Edge-case rows for the input tables. All data, including the malformed lines, is synthetic.

Values are sampled from small pools to produce key collisions, timestamps on every window boundary,
and skew towards one hot card, account and grid cell.
"""

import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import product
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.schemas import COORDINATES, INPUT_TABLES, MEASUREMENTS

# The last two values sort in opposite order by UTF-16 code unit and by code point.
TEXTS = ["", " ", "Travel", "travel", "café", "café", "～", "\U0001f600"]
LABELS = [0, 0, 0, 1, 1, None, -1]
AMOUNTS = [
    0.0,
    -0.0,
    -12.5,
    0.25,
    19.99,
    89.99,
    90.0,
    100.0,
    100.0,
    50_000.0,
    50_000.01,
]
FEED_AMOUNTS = [*AMOUNTS, 1.005, None, nan]
GAP_SECONDS = [
    0,
    0,
    1,
    599,
    600,
    601,
    1200,
    3599,
    3600,
    3601,
    7200,
    86_400,
    604_800,
    30 * 86_400,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2019-02-30 10:00:00",
    "2019-03-01 24:00:00",
    "2019-3-1 1:00:00",
    "soon",
]
PLACES = [
    (None, None, None, None),
    (None, None, None, None),
    (1.005, -1.005, 1.1, -1.1),
    (1.01, -1.01, 1.2, -1.0),
    (-0.001, 0.0, 0.0, 0.0),
    (0.0, 0.0, 0.0, 180.0),
    (40.0, None, 40.0, -0.05),
    (40.7, -74.0, -40.7, 106.0),
]
PROBABILITIES = [
    0.0,
    0.05,
    0.15,
    0.25,
    0.35,
    0.45,
    0.5,
    0.7,
    0.7499,
    0.75,
    0.9,
    0.9,
    1.0,
]

DELIVERIES = {
    "odd/fraudTrain.csv": [
        "is_fraud,trans_num,amt,trans_date_trans_time,channel,memo",
        '1,a,10.5,2019-03-10 02:30:00,web,"says ""hi"", twice"',
        '1,a,10.5,2019-03-10 02:30:00,web,"says ""hi"", twice"',
        "",
        "is_fraud,trans_num,amt,trans_date_trans_time,channel,memo",
        "yes,b,1e2,2019-03-10 02:30:00,,back\\slash",
        '0,c,"12,50",2019-03-10 02:30:00,web,',
        "0,,NaN,2019-03-10 02:30:00,web,",
        "0,d,3,2019-02-30 00:00:00,web,",
        '0,e,3,2019-03-10 02:30:00,web,"never closed',
        '0,f,3,2019-03-10 02:30:00,web,in"side',
        "0,g,3",
        "0,h,3,2019-03-10 02:30:00,web,,one too many",
    ],
    "_odd folder/100% +/creditcard.csv": [
        '"Time",Amount',
        "-1.5,7",
        ",8",
        "1e3,$4.10",
        '"",""',
    ],
    "odd/PS_2017 header only.csv": ["step,type,amount,nameOrig,isFraud"],
    "PS_2017.csv": [
        "step,nameOrig,isFraud,Type",
        "1.5,C1,0,x",
        "3,,1,y",
        "9" * 20 + ",C,,",
    ],
    "odd/ps_2017_other_case.csv": ["step,amount", "1,2"],
}


def write_with_edge_cases(
    source_dir: Path, target_dir: Path, rows_per_table: int
) -> str:
    """Copy the input tables, mixing roughly `rows_per_table` edge-case rows into each."""
    rng = random.Random(7)
    history = list(_generate_history(rng, rows_per_table))
    edge_cases_by_table = {
        "card_txns": _generate_card_rows(rng, rows_per_table),
        "anon_txns": _generate_anonymised_rows(rng, rows_per_table // 4),
        "wallet_txns": _generate_wallet_rows(rng, rows_per_table),
        "landing_lines": _lines(),
        "txn_history": history,
        "score_log": _generate_scores(rng, history),
        "txn_updates": _generate_updates(rng, history),
    }
    for table_name, edge_case_rows in edge_cases_by_table.items():
        source_rows = pq.read_table(source_dir / f"{table_name}.parquet").to_pylist()
        rows = [*source_rows, *edge_case_rows]
        rng.shuffle(rows)
        write_table(target_dir, table_name, rows)
    return str(target_dir)


def write_table(data_dir: Path, table_name: str, records: list[dict]) -> None:
    """Write records to Parquet using the input table's schema; missing columns are null."""
    table = pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[table_name]))
    pq.write_table(table, data_dir / f"{table_name}.parquet")


def _generate_card_rows(rng: random.Random, count: int) -> Iterator[dict]:
    # These timestamp sequences cross midnight and include the hour skipped by daylight saving time.
    starts = [datetime(2019, 3, 9, 23, 50), datetime(2019, 3, 10, 1, 30)]
    timestamps = [
        str(start + timedelta(seconds=gap))
        for start, gap in product(starts, GAP_SECONDS)
    ]
    for _ in range(count):
        yield {
            "trans_num": rng.choice([None, "", "1C1", *(f"t{n}" for n in range(12))]),
            "trans_date_trans_time": rng.choice(timestamps + INVALID_TIMESTAMPS),
            "card_id": rng.choice([1, 1, 1, 2, 3, 4, 5, None]),
            "merchant": rng.choice([None, *TEXTS]),
            "category": rng.choice([None, *TEXTS]),
            "amt": rng.choice(FEED_AMOUNTS),
            "is_fraud": rng.choice(LABELS),
            **dict(zip(COORDINATES, rng.choice(PLACES), strict=True)),
        }


def _generate_anonymised_rows(rng: random.Random, count: int) -> list[dict]:
    row_pool = [
        {
            "time_sec": rng.choice([None, -1.5, -0.5, 0.0, 0.9, 3600.0]),
            "amount": rng.choice(FEED_AMOUNTS),
            "class_label": rng.choice(LABELS),
            **{name: rng.choice([None, nan, 0.0, 0.5]) for name in MEASUREMENTS},
        }
        for _ in range(count // 3 + 1)
    ]
    return rng.choices(row_pool, k=count)


def _generate_wallet_rows(rng: random.Random, count: int) -> Iterator[dict]:
    accounts = [None, *TEXTS, *["C1"] * 8, *(f"C{n}" for n in range(2, 14))]
    for _ in range(count):
        row = {
            "step": rng.choice(
                [None, -25, -1, 0, 1, 11, 23, 24, 25, 47, 48, 49, 72, 200]
            ),
            "txn_type": rng.choice(
                [*["TRANSFER", "CASH_OUT"] * 3, "CASH_IN", "transfer", None]
            ),
            "amount": rng.choice(FEED_AMOUNTS),
            "name_orig": rng.choice(accounts),
            "old_balance": rng.choice([None, 0.0, 100.0]),
            "new_balance": rng.choice([None, 0.0, 10.0, 200.0]),
            "name_dest": rng.choice(accounts),
            "is_fraud": rng.choice([0] * 12 + LABELS),
        }
        yield from [row] * rng.choice([1, 1, 1, 2])


def _lines() -> Iterator[dict]:
    for path, lines in DELIVERIES.items():
        for line_no, line in enumerate(lines, start=1):
            yield {"file_path": path, "line_no": line_no, "line_text": line}


def _generate_payment_keys() -> list[tuple]:
    starts = [
        datetime(2018, 10, 31, 23, 30, 0, 250_000),
        datetime(2018, 11, 4, 0, 59, 59, 750_000),
    ]
    timestamps = {
        start + timedelta(seconds=gap) for start, gap in product(starts, GAP_SECONDS)
    }
    ids = [*TEXTS, *(f"p{n}" for n in range(24))]
    return [
        *product(ids, [None, *sorted(timestamps)]),
        *product([None], sorted(timestamps)),
    ]


def _generate_payment(rng: random.Random, key: tuple) -> dict:
    return {
        "transaction_id": key[0],
        "ts": key[1],
        "amount": rng.choice(AMOUNTS),
        "transaction_type": rng.choice(TEXTS),
        "fraud_label": rng.choice(LABELS),
        "source_tag": rng.choice(["kaggle_primary", "paysim", "odd"]),
        **dict(zip(COORDINATES, rng.choice(PLACES), strict=True)),
    }


def _generate_history(rng: random.Random, count: int) -> Iterator[dict]:
    return (
        _generate_payment(rng, key)
        for key in rng.sample(_generate_payment_keys(), count)
    )


def _generate_scores(rng: random.Random, history: list[dict]) -> Iterator[dict]:
    unmatched_payment = _generate_payment(
        rng, ("never booked", datetime(2018, 11, 2))
    ) | {"source_tag": "stray"}
    for payment, version in product([*history, unmatched_payment], (1, 2, 7)):
        if payment["ts"] and (payment is unmatched_payment or rng.random() < 0.6):
            probability = rng.choice(PROBABILITIES)
            score = payment | {
                "fraud_probability": probability,
                "prediction": float(probability > rng.choice([0.5, 0.8])),
                "model_version": version,
                "scored_at": payment["ts"] + timedelta(seconds=rng.choice([0, 0, 60])),
            }
            yield from [score] * rng.choice([1, 1, 3])


def _generate_updates(rng: random.Random, history: list[dict]) -> Iterator[dict]:
    existing_keys = [(payment["transaction_id"], payment["ts"]) for payment in history]
    keys = existing_keys[: len(existing_keys) // 3] + rng.sample(
        _generate_payment_keys(), len(existing_keys) // 10
    )
    keys = [key for key in keys if key[0] is not None]
    for update_number in rng.sample(range(1, len(history) + 1), len(history)):
        key = rng.choice(keys)
        delay = timedelta(
            seconds=rng.choice([0, 59.5, 60, 30 * 86_400, 30 * 86_400 + 60.5])
        )
        update = _generate_payment(rng, key) | {
            "update_id": -update_number,
            "received_at": (key[1] or datetime(2018, 12, 1)) + delay,
            "change_kind": rng.choice(
                ["chargeback", "chargeback", "late", "void", "VOID"]
            ),
        }
        yield from [update] * rng.choice([1, 1, 2])
