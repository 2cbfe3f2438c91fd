"""Boundary tests for the analytics reports, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from ledgerlake import schemas
from ledgerlake.analytics import accounts, payments, segments
from ledgerlake.bank import BankTables
from ledgerlake.models import volume
from ledgerlake.operators.scd2 import OPEN_END
from ledgerlake.plans.history import account_history
from tests import odd_tables
from tests.support import assert_same_rows, make_df, collect_tuples

START = datetime(2024, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def make_payment(
    tx_id, offset=timedelta(), tx_type="purchase", amount=10.0, account_id=1
):
    return (
        tx_id,
        account_id,
        amount,
        tx_type,
        "shop",
        "completed",
        (START + offset).isoformat(),
    )


@pytest.fixture
def bank_with(spark, tmp_path):
    """Return a factory that builds ``BankTables`` from events, with a single client who holds account 1."""

    def build(*events):
        client = (1, "name", "city", "mass")
        account = (1, 1, "debit", 0.0, None, "active")
        tables = {
            "client_extract": [client],
            "account_extract": [account],
            "tx_events": list(events),
        }
        return BankTables.from_landed(
            spark, odd_tables.write_tables(tmp_path, **tables)
        )

    return build


def test_largest_transactions_skip_orphans_with_larger_amounts(bank_with):
    orphans = [
        make_payment(tx_id, amount=1000.0, account_id=9) for tx_id in range(100, 200)
    ]
    bank = bank_with(
        make_payment(1, amount=5000.0), make_payment(2), make_payment(3), *orphans
    )
    assert_same_rows(
        payments.get_largest_transactions(bank, count=2).select("row_no", "tx_id"),
        [(1, 1), (2, 2)],
    )


def test_duplicate_charge_window_includes_one_minute_boundary(bank_with):
    minute = timedelta(minutes=1)
    bank = bank_with(
        make_payment(1),
        make_payment(1),
        make_payment(2),
        make_payment(3, minute),
        make_payment(4, 2 * minute + ONE_MICROSECOND),
    )
    duplicates_df = payments.double_charges(bank).select(
        "tx_id", "previous_tx_id", "gap_seconds"
    )
    assert_same_rows(duplicates_df, [(2, 1, 0.0), (3, 2, 60.0)])


def test_refund_matches_latest_purchase_in_inclusive_30_day_lookback(bank_with):
    lookback = timedelta(days=30)
    refunds = [
        make_payment(tx_id, offset, "refund")
        for tx_id, offset in enumerate(
            [-ONE_MICROSECOND, timedelta(), lookback, lookback + ONE_MICROSECOND]
        )
    ]
    matched_df = payments.match_refunds(
        bank_with(make_payment(8), make_payment(9), *refunds)
    )
    assert_same_rows(
        matched_df.select("refund_tx_id", "purchase_tx_id"),
        [(0, None), (1, 9), (2, 9), (3, None)],
    )


def test_blocked_since_ignores_balance_and_holder_changes(spark, bank_with):
    def make_extract_row(day, client_id, balance, status):
        return 1, client_id, "debit", balance, "2020-01-01", status, date(2024, 1, day)

    snapshot_df = make_df(
        spark, schemas.ACCOUNT, [make_extract_row(1, 1, 0.0, "blocked")]
    )
    updates = [
        make_extract_row(3, 1, 0.0, "active"),
        make_extract_row(5, 1, -9.0, "blocked"),
        make_extract_row(7, 2, 0.0, "blocked"),
    ]
    history_df = account_history(
        snapshot_df,
        make_df(
            spark,
            schemas.ACCOUNT_UPDATE,
            [*updates, make_extract_row(9, 2, 0.0, "active")],
        ),
    )
    bank = bank_with(
        *[make_payment(day, timedelta(days=day - 1)) for day in (2, 3, 5, 8, 9)]
    )
    result_df = accounts.find_completed_while_blocked(bank, history_df).select(
        "tx_id", "client_id", "blocked_since"
    )
    assert_same_rows(
        result_df, [(2, 1, None), (5, 1, date(2024, 1, 5)), (8, 2, date(2024, 1, 5))]
    )


def test_balance_is_forward_filled_for_months_without_extract(spark):
    rows = [
        (1, 1, 10.0, date(2024, 1, 30)),
        (1, 1, -1.0, date(2024, 2, 9)),
        (1, 2, 0.01, date(2024, 3, 2)),
    ]
    extracts_df = make_df(
        spark,
        schemas.ACCOUNT_UPDATE,
        [(*row[:2], "debit", row[2], None, None, row[3]) for row in rows],
    )
    assert_same_rows(
        accounts.compute_monthly_balances(extracts_df).drop("account_id"),
        [
            (date(2024, 1, 1), 1, 2, 10.0, 10.0, 10.0),
            (date(2024, 2, 1), 1, 29, 10.0, 10.0, 10.0),
            (date(2024, 3, 1), 2, 2, 5.01, 0.01, 0.01),
        ],
    )


def test_detects_heavy_hitter_exactly_at_threshold(spark):
    ids = [(-1 if i % 200 == 0 else i,) for i in range(20_000)] + [(None,)] * 500
    assert collect_tuples(
        accounts.find_heavy_hitter_accounts(make_df(spark, "account_id long", ids))
    ) == [(-1, 100, 20_000)]


@pytest.mark.parametrize("known_days", [3, 14, 35])
def test_constant_volume_gives_flat_forecast_even_with_short_history(
    bank_with, known_days
):
    bank = bank_with(
        *[
            make_payment(tx_id, timedelta(days=tx_id // 2))
            for tx_id in range(2 * known_days)
        ]
    )
    forecast_df = volume.forecast_volume(
        bank, date(2024, 1, 1) + timedelta(days=known_days)
    )
    assert [row[3] for row in collect_tuples(forecast_df)] == pytest.approx([2.0] * 14)


def test_forecast_uses_oldest_week_of_history(bank_with):
    baseline = [make_payment(day, timedelta(days=day)) for day in range(140)]
    first_week_spike = [
        make_payment(1_000 + i, timedelta(days=i % 7)) for i in range(21)
    ]
    start = date(2024, 1, 1) + timedelta(days=140)
    assert [
        row[3]
        for row in collect_tuples(volume.forecast_volume(bank_with(*baseline), start))
    ] == pytest.approx([1.0] * 14)
    assert all(
        0.5 < row[3] < 0.99
        for row in collect_tuples(
            volume.forecast_volume(bank_with(*baseline, *first_week_spike), start)
        )
    )


def test_forecast_is_zero_for_weekday_without_transactions(bank_with):
    bank = bank_with(
        *[make_payment(day, timedelta(days=day)) for day in range(28) if day % 7 < 6]
    )
    forecast_df = volume.forecast_volume(bank, date(2024, 1, 29), days=7).orderBy("dt")
    assert [row[3] for row in collect_tuples(forecast_df)] == pytest.approx(
        [1.0] * 6 + [0.0]
    )


def test_days_after_last_client_change_are_aggregated_before_history_join(
    spark, tmp_path, monkeypatch
):
    extracts = {"client_extract": [(1,)], "account_extract": [(1, 1, "debit", 0.0)]}
    events = [make_payment(day, timedelta(days=day)) for day in range(30)] + [
        make_payment(99, OPEN_END - START.date())
    ]
    bank = BankTables.from_landed(
        spark, odd_tables.write_tables(tmp_path, **extracts, tx_events=events)
    )
    versions = [
        (1, None, date(2024, 1, 3)),
        (1, date(2024, 1, 3), OPEN_END),
        (2, None, OPEN_END),
    ]
    captured_dfs = []
    original_client_days = segments._client_days
    monkeypatch.setattr(
        segments,
        "_client_days",
        lambda *args: captured_dfs.append(original_client_days(*args))
        or captured_dfs[-1],
    )
    history_df = make_df(
        spark, "client_id long, valid_from date, valid_to date", versions
    )
    revenue_df = segments.revenue_by_version(bank, history_df)
    assert_same_rows(
        revenue_df,
        [(*versions[0], 2, 20.0), (*versions[1], 28, 280.0), (*versions[2], 0, 0.0)],
    )
    assert captured_dfs[0].count() == 4
