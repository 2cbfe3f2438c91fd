"""Check that the approximate reports stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from ledgerlake.analytics import queries as analytics
from tests.support import fetch_sql_records, sample_dir, collect_tuples


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request):
    return (
        sample_dir("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_approx_active_clients_within_error_bound(spark, folder):
    clients_by_day = defaultdict(list)
    for fact in fetch_sql_records("facts", folder):
        if fact["dt"]:
            clients_by_day[fact["dt"]].append(fact["client_id"])
    rows = collect_tuples(analytics.approx_active_clients(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(clients_by_day)
    for day, tx_count, daily_active, monthly_active in rows:
        window_clients = set().union(
            *[
                ids
                for other_day, ids in clients_by_day.items()
                if 0 <= (day - other_day).days < 30
            ]
        )
        assert tx_count == len(clients_by_day[day])
        assert daily_active == pytest.approx(len(set(clients_by_day[day])), rel=0.02)
        assert monthly_active == pytest.approx(len(window_clients), rel=0.02)


def test_approx_amount_quantiles_within_error_bound(spark, folder):
    amounts_by_group = defaultdict(list)
    for fact in fetch_sql_records("facts", folder):
        amounts_by_group[fact["segment"], fact["tx_type"]].append(fact["amount"])
    rows = collect_tuples(analytics.approx_amount_quantiles(spark, folder))
    assert len(rows) == len(amounts_by_group)
    for segment, tx_type, count, min_amount, max_amount, *estimates in rows:
        amounts = sorted(amounts_by_group[segment, tx_type])
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
