"""Schemas of the input tables and the tables shared between jobs.

Timestamps are timezone-naive and interpreted as UTC. A label is 1 for fraud and 0 for a
legitimate payment; any other value means unlabelled.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, dtype) for name, dtype in types.items()]


# Composite key of a payment, compared with null-safe equality.
PAYMENT_KEY = ("transaction_id", "ts")
COORDINATES = ("lat", "lon", "merch_lat", "merch_long")
MEASUREMENTS = tuple(f"v{i}" for i in range(1, 29))

CARD_FEED = StructType(
    _fields(trans_num=_TEXT, trans_date_trans_time=_TEXT, card_id=_LONG)
    + _fields(merchant=_TEXT, category=_TEXT, amt=_DOUBLE)
    + _fields(**dict.fromkeys(COORDINATES, _DOUBLE))
    + _fields(memo=_TEXT, is_fraud=_INT)
)

ANON_FEED = StructType(
    _fields(time_sec=_DOUBLE)
    + _fields(**dict.fromkeys(MEASUREMENTS, _DOUBLE))
    + _fields(amount=_DOUBLE, class_label=_INT)
)

WALLET_FEED = StructType(
    _fields(step=_INT, txn_type=_TEXT, amount=_DOUBLE)
    + _fields(name_orig=_TEXT, old_balance=_DOUBLE, new_balance=_DOUBLE)
    + _fields(name_dest=_TEXT, is_fraud=_INT)
)

DELIVERED_LINES = StructType(_fields(file_path=_TEXT, line_no=_LONG, line_text=_TEXT))

_PAYMENT_BASE_FIELDS = _fields(
    transaction_id=_TEXT, ts=_TIME, amount=_DOUBLE, transaction_type=_TEXT
)

PAYMENTS = StructType(
    _PAYMENT_BASE_FIELDS
    + _fields(fraud_label=_INT, source_tag=_TEXT)
    + _fields(**dict.fromkeys(COORDINATES, _DOUBLE))
)

SILVER = StructType(PAYMENTS.fields + _fields(is_outlier=_INT))

GOLD = StructType(
    SILVER.fields
    + _fields(hour_of_day=_INT, day_of_week=_INT, is_weekend=_INT)
    + _fields(tx_velocity=_LONG, card_merchant_dist=_DOUBLE)
)

SCORES = StructType(
    _PAYMENT_BASE_FIELDS
    + _fields(source_tag=_TEXT, fraud_probability=_DOUBLE, prediction=_DOUBLE)
)

SCORE_LOG = StructType(SCORES.fields + _fields(model_version=_INT, scored_at=_TIME))

UPDATES = StructType(
    _fields(update_id=_LONG, received_at=_TIME, change_kind=_TEXT)
    + PAYMENTS.fields
    + _fields(memo=_TEXT)
)

INPUT_TABLES = {
    "card_txns": CARD_FEED,
    "anon_txns": ANON_FEED,
    "wallet_txns": WALLET_FEED,
    "landing_lines": DELIVERED_LINES,
    "txn_history": PAYMENTS,
    "score_log": SCORE_LOG,
    "txn_updates": UPDATES,
}
