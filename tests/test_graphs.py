from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from ledgerlake.analytics import queries as analytics
from ledgerlake.operators import graphs
from tests.support import make_df, fetch_sql_records, collect_tuples


def test_connected_components_of_chain_star_and_cycle(spark):
    chain_nodes = random.Random(3).sample(range(300), 300)
    star_edges = [(1_999, leaf) for leaf in range(1_000, 1_200)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-2, -1),
        (5_000, 5_000),
    ]
    roots = collect_tuples(
        graphs.connected_components(make_df(spark, "node long, other long", edges))
    )
    expected = [(-2, -3), (-1, -3), *[(node, 0) for node in range(1, 300)]]
    assert sorted(roots) == expected + [
        (node, 1_000) for node in (*range(1_001, 1_200), 1_999)
    ]


def reference_exposure(data_dir):
    is_blocked = {
        row["account_id"]: row["status"] == "blocked"
        for row in fetch_sql_records("silver_accounts", data_dir)
    }
    merchants_by_account = defaultdict(set)
    accounts_by_merchant = defaultdict(set)
    for fact in fetch_sql_records("facts", data_dir):
        if fact["merchant"] is not None:
            merchants_by_account[fact["account_id"]].add(fact["merchant"])
            accounts_by_merchant[fact["merchant"]].add(fact["account_id"])
    account_scores = {
        account: float(is_blocked[account]) for account in merchants_by_account
    }
    for _ in range(10):
        merchant_scores = {
            merchant: fmean(account_scores[account] for account in accounts)
            for merchant, accounts in accounts_by_merchant.items()
        }
        account_scores = {
            account: 0.15 * is_blocked[account]
            + 0.85 * fmean(map(merchant_scores.get, merchants_by_account[account]))
            for account in merchants_by_account
        }
    return sorted(
        (
            account,
            is_blocked[account],
            pytest.approx(account_scores[account], abs=1e-12),
        )
        for account in merchants_by_account
    )


@pytest.mark.parametrize(
    "fixtures", [["sample"], ["odd", "at_scale"], ["empty"]], ids="-".join
)
def test_exposure_matches_reference_implementation(spark, request, fixtures):
    data_dir, *_ = map(request.getfixturevalue, fixtures)
    assert sorted(
        collect_tuples(analytics.blocked_account_exposure(spark, data_dir))
    ) == reference_exposure(data_dir)
