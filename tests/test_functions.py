from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import money, parsing, utc
from ledgerlake.session import temporary_settings
from tests.support import make_df, collect_tuples

# The malformed strings are synthetic test data.
PARSER_CASES = {
    parsing.parse_long: {
        "7": 7,
        " +007 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.0": None,
        "1e3": None,
        "\t7": None,
        "7\n": None,
        "٧": None,
        "": None,
    },
    parsing.parse_double: {
        "1": 1.0,
        " -.5 ": -0.5,
        "2.": 2.0,
        "1E-2": 0.01,
        "1d": None,
        "NaN": None,
        "Infinity": None,
        "1,5": None,
    },
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "\t2024-02-29 \n": date(2024, 2, 29),
        "2023-02-29": None,
        "2024": None,
        "2024-2-9": None,
        "2024-02-29 10:00": None,
        "31-02-2026": None,
        "0000-01-01": None,
        "": None,
    },
    parsing.parse_timestamp: {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-01-01 23:59:59.9999999\t": datetime(2024, 1, 1, 23, 59, 59, 999999),
        "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500000),
        "2024-01-01T24:00:00": None,
        "2024-01-01T10:00:60": None,
        "2024-01-01": None,
        "2024-01-01T10:00": None,
        "2024-01-01T10:00:00Z": None,
        "2024-01-01T10:00:00.": None,
        "now": None,
    },
}


@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
@pytest.mark.parametrize(
    ("zone", "ansi"), [("UTC", "true"), ("America/New_York", "false")]
)
def test_parsers_accept_only_well_formed_strings(spark, parse, zone, ansi):
    cases = {**PARSER_CASES[parse], None: None}
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        df = make_df(spark, "text string", [(text,) for text in cases])
        assert dict(collect_tuples(df.select("text", parse(F.col("text"))))) == cases


def test_day_boundary_is_midnight_utc(spark, far_from_utc):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 999999),
        datetime(2024, 2, 1),
        datetime(1969, 12, 31, 6, 0, 0, 1),
    ]
    df = make_df(spark, "ts timestamp", [(ts,) for ts in timestamps])
    actual = collect_tuples(
        df.select(utc.to_date("ts"), utc.month_start("ts"), utc.day_part("ts"))
    )
    assert actual == [
        (ts.date(), ts.date().replace(day=1), ts.hour // 6) for ts in timestamps
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_total_is_exact_at_any_magnitude_and_rounds_half_up(spark, ansi):
    expected_totals = {
        (0.1,) * 10: 1.0,
        (1.005,): 1.01,
        (0.004, 0.001): 0.01,
        (1e15, 0.01, -1e15): 0.01,
        (None,): 0.0,
        (0.0049996, 10.0): 10.0,
        (1e32, 10.0): 1e32,
        (1.5e300, 1.5e300): 3e300,
        (99999999999999.98, 0.02, 1e14): 2e14,
    }
    df = make_df(
        spark,
        "case long, amount double",
        [(i, amount) for i, case in enumerate(expected_totals) for amount in case],
    )
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(
            collect_tuples(df.groupBy("case").agg(money.total("amount")))
        ) == dict(enumerate(expected_totals.values()))
        assert df.limit(0).agg(money.total("amount")).first()[0] == 0.0


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.decimals(0, 10**13, places=12), st.integers(1, 10**12)),
        min_size=1,
        max_size=30,
    )
)
def test_money_mean_avoids_double_rounding(spark, cases):
    cases = [
        *cases,
        (Decimal("2.01"), 2),
        (Decimal("10049996"), 10_000_000),
        (Decimal("1.004999999999"), 1),
    ]
    df = make_df(
        spark,
        f"total {money.EXACT_TYPE}, count long",
        [((total, 0.0), count) for total, count in cases],
    )
    expected = [
        (float((total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)),)
        for total, count in cases
    ]
    assert (
        collect_tuples(df.select(money.mean(F.col("total"), F.col("count"))))
        == expected
    )
