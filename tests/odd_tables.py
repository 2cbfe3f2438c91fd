"""Small source tables covering the edge cases that their schemas allow.

All clients, merchants and malformed payloads are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.sources.parquet import DELIVERED_TABLES, delivered_path

CLIENT_IDS = [None, -7, 0, 2**63 - 1, -(2**63), *range(1, 40)]
ACCOUNT_IDS = [None, -1, 0, 2**63 - 1, *range(100, 170)]
BUSY_CLIENT, BUSY_ACCOUNT = 1, 100

NAMES = [
    None,
    "",
    "Анна",
    "анна",
    'ИП "Щит, и меч"',
    "￮",
    "😀",
    "back\\slash",
    "x" * 1200,
]
CITIES = [
    None,
    "",
    "  ",
    "Тверск",
    " Тверск ",
    "Тверск\t",
    "ТВЕРСК",
    "Омель",
    "Омель ",
    "mass",
    "a||b",
]
SEGMENTS = [None, "", "mass", "mass", "affluent", "private", "Mass"]
DATES = [
    None,
    "",
    "2020-02-29",
    " 2021-05-06\t",
    "2023-02-29",
    "31-02-2026",
    "2022",
    "2022-1-5",
    "2022-01-05T00:00:00",
    "0000-01-01",
    "1500-03-01",
    "2024-01-08",
    "2024-01-15",
    "2030-01-01",
    "2019-12-31",
    "2022-07-01",
]
AMOUNTS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -5.0,
    0.004,
    0.005,
    1.005,
    0.1,
    0.2,
    *[100.0] * 3,
    500_000.0,
    987654321.99,
]
MERCHANTS = [
    None,
    "",
    "Шоп",
    "Шоп",
    "Шоп",
    "шоп",
    "Шоп ",
    'q"u,o\\te',
    "line\nbreak",
    "￮",
    "😀",
]
TYPES = [
    None,
    "purchase",
    "purchase",
    "purchase",
    "refund",
    "refund",
    "transfer",
    "Purchase",
]
STATUSES = [
    None,
    "completed",
    "completed",
    "completed",
    "completed",
    "failed",
    "failed",
    "pending",
    "completed ",
]
OUTCOMES = [None, "open", "confirmed", "rejected"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "нет",
    "2024-02-30T11:00:00",
    "2024-01-19T24:00:00",
    "2024-01-19T10:00:60",
    "2024-01-19",
    "2024-01-19T10:00",
    "2024-01-19T10:00:00Z",
    "2024-01-19T10:00:00+03:00",
    "2024-01-19T10:00:00.",
    "0000-01-01T00:00:00",
]
BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 50),
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
]
# Every time threshold used by the jobs, so events fall exactly on each boundary and a microsecond to either side.
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 60, 600, 1800, 3600, 86_400, 30 * 86_400, 31 * 86_400)
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"[1, 2]",
    b"null",
    b"7",
    b"{}",
    b'[{"tx_id": 1}]',
    b'{"tx_id": 1, "amount":',
    b"{'tx_id': 1}",
    b'{"tx_id": 1, "account_id": 100, "amount": 5} trailing',
    b'{"tx_id": 1}{"tx_id": 2}',
    b'{"tx_id": "1", "account_id": 100, "amount": 5}',
    b'{"tx_id": 1.0, "account_id": 100, "amount": 5}',
    b'{"tx_id": 9001, "account_id": 99999999999999999999, "amount": 5}',
    b'{"tx_id": 9002, "account_id": 100, "amount": "5"}',
    b'{"tx_id": 9003, "account_id": 100, "amount": 5, "ts": 17, "merchant": {"b": [1, true], "a": null}}',
    b' {"amount": 5e0, "x": {"status": "failed"}, "account_id": 100, "TX_ID": 4, "tx_id": 9004} ',
]
EDGE_CASE_LINES = [
    "",
    "  ",
    "\t",
    ",,,,",
    "5",
    " +6 ,7,x, 1e3 ",
    "1.0,2,x,NaN",
    "99999999999999999999,3,x,1d",
    '"","","",""',
    "#8,9",
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all source tables to ``data_dir``. Tables that are not provided are written empty."""
    for name in DELIVERED_TABLES:
        write_file(
            Path(delivered_path(str(data_dir), name)), name, tables.get(name, [])
        )
    return str(data_dir)


def write_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the given source table."""
    schema = to_arrow_schema(DELIVERED_TABLES[table_name], timestamp_utc=False)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate skewed rows for every source table, with a hot account, a hot client and a heavily duplicated row."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_client() -> tuple:
        return (
            choice(CLIENT_IDS),
            choice(NAMES),
            choice(CITIES),
            choice(SEGMENTS),
            choice(DATES),
        )

    def random_account() -> tuple:
        client_id = choice(
            [BUSY_CLIENT, choice(CLIENT_IDS), choice([*CLIENT_IDS, 777])]
        )
        account_type = choice([None, "debit", "credit"])
        status = choice([None, "active", "active", "blocked"])
        return (
            choice(ACCOUNT_IDS),
            client_id,
            account_type,
            choice(AMOUNTS),
            choice(DATES),
            status,
        )

    def random_timestamp() -> datetime:
        return (
            choice(BASE_TIMESTAMPS)
            + choice(TIME_OFFSETS)
            + timedelta(microseconds=choice([0, 0, 1, -1]))
        )

    def random_event() -> tuple:
        event_time = random_timestamp()
        ts_variants = [
            event_time.isoformat(),
            event_time.isoformat(" "),
            f" {event_time.isoformat(timespec='microseconds')}999\t",
        ]
        ts = choice(INVALID_TIMESTAMPS) if rng.random() < 0.1 else choice(ts_variants)
        tx_id = (
            choice([None, -3, 0, 2**63 - 1])
            if rng.random() < 0.03
            else rng.randrange(2_500)
        )
        account_id = choice(
            [BUSY_ACCOUNT, choice(ACCOUNT_IDS), choice([*ACCOUNT_IDS, 999])]
        )
        return (
            tx_id,
            account_id,
            choice(AMOUNTS),
            choice(TYPES),
            choice(MERCHANTS),
            choice(STATUSES),
            ts,
        )

    def random_payload() -> bytes:
        fields = dict(zip(DELIVERED_TABLES["tx_events"].names, random_event()))
        if fields["amount"] is not None and not -inf < fields["amount"] < inf:
            del fields["amount"]
        return json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()

    def make_csv_lines(table_name: str, rows: list[tuple]) -> list[tuple]:
        lines = [
            _csv_line(
                row[: choice([3, 9, 9])] + choice([(), ("surplus",)]),
                rng.random() < 0.2,
            )
            for row in rows
        ]
        lines += EDGE_CASE_LINES
        header = ",".join(DELIVERED_TABLES[table_name].names)
        return [
            (f"part {part}.csv", line_number, line)
            for part in range(3)
            for line_number, line in enumerate([header, *lines[part::3]], start=1)
        ]

    def random_extract_date() -> date:
        return date(2024, 1, 1) + timedelta(weeks=choice([0, 1, 2, 3, 4, 13]))

    duplicate_event = (
        5,
        BUSY_ACCOUNT,
        100.0,
        "purchase",
        "Шоп",
        "completed",
        "2024-02-01T00:00:00",
    )
    payloads = [random_payload() for _ in range(1_500)] + MALFORMED_PAYLOADS
    payloads += rng.sample(payloads, 200)
    rng.shuffle(payloads)
    return {
        "client_extract": [
            (BUSY_CLIENT, "", "Тверск", "mass", "2020-01-01"),
            *[random_client() for _ in range(70)],
        ],
        "account_extract": [
            (BUSY_ACCOUNT, BUSY_CLIENT, "", 1.0, None, "active"),
            *[random_account() for _ in range(170)],
        ],
        "tx_events": [random_event() for _ in range(3_000)] + [duplicate_event] * 300,
        "client_updates": [
            (*random_client()[:4], random_extract_date()) for _ in range(260)
        ],
        "account_updates": [
            (*random_account(), random_extract_date()) for _ in range(120)
        ],
        "client_csv": make_csv_lines(
            "client_extract", [random_client() for _ in range(90)]
        ),
        "account_csv": make_csv_lines(
            "account_extract", [random_account() for _ in range(250)]
        ),
        "tx_messages": [
            (index % 3, 50 + index // 3, random_timestamp(), body)
            for index, body in enumerate(payloads)
        ],
        "tx_recent": [random_event() for _ in range(400)],
        "fraud_claims": [
            (random_event()[0], random_extract_date(), choice(OUTCOMES))
            for _ in range(3_000)
        ],
    }


def _csv_line(row: tuple, quote_all: bool) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
    ).writerow(row)
    return buffer.getvalue()
