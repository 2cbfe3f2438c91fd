from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from ledgerlake import rules
from ledgerlake.sources.parquet import read_delivered
from ledgerlake.synthetic import defects, generators
from ledgerlake.synthetic import queries as synthetic
from tests.support import (
    assert_same_rows,
    row_multiset,
    fetch_sql_records,
    collect_tuples,
)

AS_OF = date(2024, 4, 1)


def assert_matches_weights(values, weights):
    """Assert that all values appear in ``weights`` and their frequencies are roughly proportional to those weights."""
    weights = weights if isinstance(weights, dict) else dict.fromkeys(weights, 1)
    counts = Counter(values)
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        probability = weight / sum(weights.values())
        assert (
            abs(counts[value] - probability * counts.total())
            <= 4 * (counts.total() * probability * (1 - probability)) ** 0.5 + 2
        )


def assert_uniform(values, low, high):
    assert all(low <= value <= high for value in values)
    assert_matches_weights(
        [min(int(5 * (value - low) / (high - low)), 4) for value in values], range(5)
    )


def columns(df):
    rows = collect_tuples(df)
    return {name: [row[index] for row in rows] for index, name in enumerate(df.columns)}


def ages_in_days(iso_dates):
    return [(AS_OF - date.fromisoformat(iso_date)).days for iso_date in iso_dates]


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_generate_clients(spark, folder):
    generated = columns(synthetic.generate_clients(spark, folder))
    assert sorted(generated["client_id"]) == list(
        range(1, read_delivered(spark, folder, "client_extract").count() + 1)
    )
    assert_matches_weights(
        generated["full_name"],
        map(" ".join, product(generators.FIRST_NAMES, generators.SURNAMES)),
    )
    assert_matches_weights(generated["city"], generators.CITIES)
    assert_matches_weights(
        generated["segment"], {"mass": 3, "affluent": 1, "private": 1}
    )
    assert_uniform(ages_in_days(generated["reg_date"]), 30, 2_000)


def test_generate_accounts(spark, folder):
    generated = columns(synthetic.generate_accounts(spark, folder))
    assert set(generated["client_id"]) == {
        row["client_id"] for row in fetch_sql_records("silver_clients", folder)
    }
    assert len(
        {account_id for account_id in generated["account_id"] if account_id > 0}
    ) == len(generated["account_id"])
    assert_matches_weights(Counter(generated["client_id"]).values(), [1, 2])
    assert_matches_weights(
        generated["acc_type"], {"debit": 2, "credit": 1, "savings": 1}
    )
    assert_matches_weights(generated["status"], {"active": 3, "blocked": 1})
    assert_uniform(generated["balance"], 0, 500_000)
    assert_uniform(ages_in_days(generated["open_date"]), 1, 1_500)
    assert all(balance == round(balance, 2) for balance in generated["balance"])


def test_generate_transactions(spark, folder, far_from_utc):
    generated = columns(synthetic.generate_transactions(spark, folder))
    account_ids = set(
        columns(read_delivered(spark, folder, "account_extract"))["account_id"]
    ) - {None}
    assert sorted(generated["tx_id"]) == list(
        range(1, read_delivered(spark, folder, "tx_events").count() + 1)
    )
    assert_matches_weights(generated["account_id"], account_ids)
    assert_matches_weights(
        generated["tx_type"],
        {"purchase": 3, "withdrawal": 1, "transfer": 1, "refund": 1},
    )
    assert_matches_weights(
        generated["status"], {"completed": 3, "pending": 1, "failed": 1}
    )
    assert_matches_weights(generated["merchant"], generators.MERCHANTS)
    assert_uniform(generated["amount"], 10, 50_000)
    timestamps = [datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S") for ts in generated["ts"]]
    assert_uniform(
        [(synthetic.AS_OF - ts) / timedelta(seconds=1) for ts in timestamps], 0, 86_400
    )


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    def generate(seed, num_partitions):
        clients_df = generators.clients(spark, 300, seed, AS_OF).repartition(
            num_partitions
        )
        accounts_df = generators.accounts(
            clients_df, seed, AS_OF, max_per_client=3
        ).repartition(num_partitions)
        events_df = generators.transactions(
            accounts_df, 1_000, seed, synthetic.AS_OF
        ).repartition(num_partitions)
        corrupted_df = defects.inject_defects(
            events_df, "tx_id", defects.DEFECTS["transactions"], seed
        )
        return row_multiset(
            defects.inject_duplicates(corrupted_df, "source_tx_id", seed, exact=True)
        )

    assert generate(1, 2) == generate(1, 7) != generate(2, 2)


def test_cleaning_removes_exactly_the_corrupted_transactions(spark, folder):
    corrupted_df = synthetic.inject_defects(spark, folder)
    clean_by_id = {
        row["tx_id"]: row for row in fetch_sql_records("silver_transactions", folder)
    }
    column_by_defect = {
        None: None,
        "no_tx_id": "tx_id",
        "no_account_id": "account_id",
        "bad_amount": "amount",
    }
    rows = collect_tuples(corrupted_df)
    assert sorted(row[0] for row in rows) == sorted(clean_by_id)
    assert_matches_weights(
        [row[1] for row in rows], {**dict.fromkeys(column_by_defect, 1), None: 57}
    )
    for source_tx_id, defect, *values in rows:
        changed_cols = [
            name
            for (name, before), after in zip(clean_by_id[source_tx_id].items(), values)
            if before != after
        ]
        assert changed_cols == ([column_by_defect[defect]] if defect else [])
        assert defect != "bad_amount" or values[2] == 0 or -5_000 <= values[2] <= -1
    assert_same_rows(
        rules.TRANSACTIONS.clean(corrupted_df), [row for row in rows if row[1] is None]
    )


def test_cleaning_handles_client_and_account_defects(spark):
    clients_df = rules.CLIENTS.clean(generators.clients(spark, 600, 1, AS_OF))
    accounts_df = generators.accounts(clients_df, 1, AS_OF)
    corrupted_df = defects.inject_defects(
        accounts_df, "account_id", defects.DEFECTS["accounts"], seed=1, rate=1.0
    )
    assert rules.ACCOUNTS.clean(corrupted_df).isEmpty()
    corrupted_df = defects.inject_defects(
        clients_df, "client_id", defects.DEFECTS["clients"], seed=1, rate=0.5
    )
    outcomes = {
        (row[1], row[4] == "", row[6] is None)
        for row in collect_tuples(rules.CLIENTS.clean(corrupted_df))
    }
    assert outcomes == {
        (None, False, False),
        ("blank_city", True, False),
        ("bad_date", False, True),
    }


def test_injects_duplicates_at_expected_rate(spark, folder):
    rows = collect_tuples(synthetic.inject_duplicates(spark, folder))
    for table, table_rules in rules.RULES_BY_TABLE.items():
        key_counts = {key: count for name, key, count in rows if name == table}
        assert set(key_counts) == {
            row[table_rules.key] for row in fetch_sql_records(f"silver_{table}", folder)
        }
        assert_matches_weights(key_counts.values(), {1: 97, 2: 3})
        assert (
            table == "transactions"
            or sum(key_counts.values()) == len(key_counts) + 3 * len(key_counts) // 100
        )


def test_exact_duplicate_count_is_unaffected_by_floating_point_error(spark):
    clients_df = generators.clients(spark, 100, 1, AS_OF)
    duplicated_df = defects.inject_duplicates(
        clients_df, "client_id", seed=1, rate=0.29, exact=True
    )
    assert duplicated_df.count() == 129
    assert_same_rows(duplicated_df.distinct(), clients_df)


def test_bronze_preserves_generated_defects_and_duplicates(spark, folder):
    report = {
        row[:2]: row[2:]
        for row in collect_tuples(synthetic.generate_landing(spark, folder))
    }
    client_count, event_count = (
        read_delivered(spark, folder, name).count()
        for name in ("client_extract", "tx_events")
    )
    assert len(report) == 12
    for table, expected_count in {
        "clients": client_count,
        "accounts": None,
        "transactions": event_count,
    }.items():
        generated_counts = {
            defect: counts[0]
            for (name, defect), counts in report.items()
            if name == table
        }
        total = sum(generated_counts.values())
        duplicate_count = (
            sum(report[table, defect][1] for defect in generated_counts) - total
        )
        assert total == expected_count or (
            expected_count is None and client_count <= total <= 2 * client_count
        )
        assert_matches_weights(
            Counter(generated_counts).elements(),
            {defect: 57 if defect == "none" else 1 for defect in generated_counts},
        )
        assert duplicate_count == pytest.approx(
            total * 3 // 100, abs=total**0.5 if table == "transactions" else 0
        )
    assert len(set(report["transactions", "null_id"])) == 1
