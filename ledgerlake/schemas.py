"""Schemas of the data delivered by the bank's source systems. Dates and timestamps arrive as strings."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_TEXT = StringType()
_MONEY = DoubleType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CLIENT = _build_schema(
    client_id=_ID, full_name=_TEXT, city=_TEXT, segment=_TEXT, reg_date=_TEXT
)
ACCOUNT = _build_schema(
    account_id=_ID,
    client_id=_ID,
    acc_type=_TEXT,
    balance=_MONEY,
    open_date=_TEXT,
    status=_TEXT,
)
TRANSACTION = _build_schema(
    tx_id=_ID,
    account_id=_ID,
    amount=_MONEY,
    tx_type=_TEXT,
    merchant=_TEXT,
    status=_TEXT,
    ts=_TEXT,
)

CLIENT_UPDATE = _build_schema(
    client_id=_ID, full_name=_TEXT, city=_TEXT, segment=_TEXT, extract_date=DateType()
)
ACCOUNT_UPDATE = StructType([*ACCOUNT.fields, StructField("extract_date", DateType())])

FRAUD_CLAIM = _build_schema(tx_id=_ID, noted_on=DateType(), outcome=_TEXT)

CSV_LINE = _build_schema(file_name=_TEXT, line_no=LongType(), line_text=_TEXT)
MESSAGE = _build_schema(
    msg_partition=LongType(),
    msg_offset=LongType(),
    arrived_at=TimestampType(),
    payload=BinaryType(),
)
