from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.bank import BankTables, read_landed
from ledgerlake.plans import gold, incremental, silver
from ledgerlake.quality import reconciliation
from ledgerlake.session import temporary_settings
from ledgerlake.sources import layouts
from ledgerlake.sources.versioned import VersionedTable
from tests import odd_tables
from tests.support import assert_same_rows, executed_plan, make_df, collect_tuples


def make_payment(
    tx_id, account_id, amount, day=1, tx_type="purchase", status="completed"
):
    return (
        tx_id,
        account_id,
        amount,
        tx_type,
        "shop",
        status,
        f"2024-01-0{day}T12:00:00",
    )


def make_bank(spark, data_dir, *payments):
    """Build ``BankTables`` with seven clients in one city, each holding a blocked account with the same ID."""
    return BankTables.from_landed(
        spark,
        odd_tables.write_tables(
            data_dir,
            client_extract=[(i, "name", "city", "mass") for i in range(1, 8)],
            account_extract=[
                (i, i, "debit", 0.0, None, "blocked") for i in range(1, 9)
            ],
            tx_events=list(payments),
        ),
    )


def test_revenue_counts_deduplicated_completed_transactions_of_known_clients(
    spark, tmp_path
):
    included = [
        make_payment(1, 1, 1.00, tx_type="refund"),
        make_payment(2, 2, 1.01, day=0),
    ]
    excluded = [
        make_payment(3, 8, 5.0),
        make_payment(4, 9, 5.0),
        make_payment(5, 1, 5.0, status="Completed"),
    ]
    bank = make_bank(spark, tmp_path, *included, *included, *excluded)
    assert collect_tuples(gold.revenue_by_segment(bank.client_totals())) == [
        ("mass", 2.01, 2, 1.01)
    ]
    assert collect_tuples(gold.daily_transactions(gold.day_totals(bank.facts))) == [
        (None, 1, 1.01),
        (date(2024, 1, 1), 1, 1.0),
    ]
    assert_same_rows(
        reconciliation.find_orphan_transactions(bank).select("tx_id", "reason"),
        [(3, "no_client"), (4, "no_account")],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_revenue_includes_extreme_amounts(spark, tmp_path, ansi):
    bank = make_bank(
        spark, tmp_path, make_payment(1, 1, 1e32), make_payment(2, 2, 10.0)
    )
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert collect_tuples(gold.revenue_by_segment(bank.client_totals())) == [
            ("mass", 1e32, 2, 5e31)
        ]


def test_leaderboard_breaks_revenue_ties_by_client_id(spark, tmp_path):
    bank = make_bank(
        spark, tmp_path, *[make_payment(i, i, 10 + i / 10_000) for i in range(1, 8)]
    )
    gold.build_marts(bank, f"{tmp_path}/gold")
    leaderboard_df = gold.city_leaderboard(spark, f"{tmp_path}/gold", "city")
    assert collect_tuples(leaderboard_df.select("rank_in_city", "client_id")) == [
        (rank, rank) for rank in range(1, 6)
    ]
    assert gold.city_leaderboard(spark, f"{tmp_path}/gold", "City").isEmpty()


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    bank = make_bank(
        spark,
        tmp_path,
        make_payment(1, 1, 9.0, day=1),
        make_payment(2, 1, 9.0, day=2),
        make_payment(3, 1, 9.0, day=3),
    )
    transactions = silver.load_table(
        bank.transactions, f"{tmp_path}/silver", "transactions"
    )
    table = VersionedTable(spark, f"{tmp_path}/daily")
    mart = incremental.IncrementalTotals(
        table, layouts.by_date("dt"), transactions, bank.holders, gold.day_totals
    )
    mart.refresh()
    for event in (make_payment(1, 1, 5.0, day=2), make_payment(4, 1, 1.0, day=4)):
        silver.merge_transactions(
            transactions, make_df(spark, schemas.TRANSACTION, [event])
        )

    new_version = mart.refresh()
    assert new_version.rows_written == 2 and mart.refresh().number == new_version.number
    rewritten_dates = {
        date(1970, 1, 1) + timedelta(partition)
        for partition in new_version.parts_unlike(table.version(0))
    }
    assert rewritten_dates == {date(2024, 1, day) for day in (1, 2, 4)}
    assert_same_rows(
        incremental.daily_mart_with_previous(table, 0),
        [
            (date(2024, 1, 2), 2, 14.0, 1, 9.0),
            (date(2024, 1, 3), 1, 9.0, 1, 9.0),
            (date(2024, 1, 4), 1, 1.0, None, None),
        ],
    )

    silver.load_table(
        make_df(spark, schemas.TRANSACTION, [make_payment(7, 2, 3.0)]),
        f"{tmp_path}/silver",
        "transactions",
    )
    mart.refresh()
    assert collect_tuples(gold.daily_transactions(table.read())) == [
        (date(2024, 1, 1), 1, 3.0)
    ]


def test_refresh_aggregates_only_merged_rows_unless_a_merge_was_missed(spark, tmp_path):
    bank = make_bank(
        spark, tmp_path, *[make_payment(tx_id, 1, 9.0) for tx_id in range(100)]
    )
    transactions = silver.load_table(
        bank.transactions, f"{tmp_path}/silver", "transactions"
    )
    table = VersionedTable(spark, f"{tmp_path}/daily")
    input_counts = []

    def day_totals_spy(facts_df, weight):
        input_counts.append(facts_df.count())
        return gold.day_totals(facts_df, weight)

    def merge_correction(tx_id):
        return silver.merge_transactions(
            transactions,
            make_df(spark, schemas.TRANSACTION, [make_payment(tx_id, 1, 5.0, 2)]),
        )

    mart = incremental.IncrementalTotals(
        table, layouts.by_date("dt"), transactions, bank.holders, day_totals_spy
    )
    mart.refresh()
    merge_result = merge_correction(1)
    assert mart.refresh(merge_result).number == mart.refresh(merge_result).number
    merge_correction(2)
    mart.refresh(merge_correction(3))
    assert input_counts == [100, 2, 200]
    assert collect_tuples(gold.daily_transactions(table.read())) == [
        (date(2024, 1, 1), 97, 873.0),
        (date(2024, 1, 2), 3, 15.0),
    ]


@pytest.mark.parametrize(
    "spoil",
    [
        pytest.param(
            lambda df: df.withColumn("daily_revenue", F.col("daily_revenue") + 0.01),
            id="a cent off",
        ),
        pytest.param(lambda df: df.filter("dt IS NOT NULL"), id="a day missing"),
        pytest.param(lambda df: df.union(df), id="days doubled"),
    ],
)
def test_reconciliation_fails_on_corrupted_mart(spark, tmp_path, spoil):
    bank = make_bank(
        spark, tmp_path, make_payment(1, 1, 9.0, day=1), make_payment(2, 1, 9.0, day=0)
    )
    with pytest.raises(reconciliation.MartMismatchError):
        reconciliation.reconcile(
            bank, spoil(gold.daily_transactions(gold.day_totals(bank.facts)))
        )


def test_export_is_globally_sorted_in_filename_order(spark, sample, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported_df = gold.export_facts(
            BankTables.from_landed(spark, sample).facts, f"{tmp_path}/facts"
        )
    paths = sorted(tmp_path.glob("facts/*.parquet"))
    row_numbers = [
        row_no for path in paths for row_no in pq.read_table(path)["row_no"].to_pylist()
    ]
    assert len(paths) > 1 and row_numbers == list(range(1, exported_df.count() + 1))


def test_marts_push_down_status_filter_and_prune_columns(spark, odd, tmp_path):
    silver.load_layer(spark, odd, str(tmp_path), read_landed)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            gold.top_clients(
                BankTables.from_silver(spark, str(tmp_path)).client_totals()
            )
        )
    assert "EqualTo(status,completed)" in plan
    assert "struct<account_id:bigint,amount:double,status:string>" in plan
    assert "row_number(), 5, Partial" in plan


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, odd):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(BankTables.from_landed(spark, odd).transactions)
    assert plan.count("Exchange") == 1 and "row_number(), 1, Partial" in plan
    assert "GreaterThan(amount,0.0)" in plan


def test_marts_truncate_timestamps_to_utc_day_before_join(
    spark, tmp_path, monkeypatch, far_from_utc
):
    timestamps = [
        "1969-12-31T23:59:59.5",
        "2024-01-01T00:00:00",
        "2024-01-01T23:59:59.999999",
        None,
    ]
    bank = make_bank(
        spark,
        tmp_path,
        *[
            (*make_payment(tx_id, 1, 1.0)[:-1], ts)
            for tx_id, ts in enumerate(timestamps)
        ],
    )
    join_inputs, original_enrich = [], bank.enrich
    monkeypatch.setattr(
        bank, "enrich", lambda df: join_inputs.append(df) or original_enrich(df)
    )
    daily_df = gold.build_marts(bank, f"{tmp_path}/gold")["daily_transactions"]
    assert_same_rows(
        daily_df,
        [(date(1969, 12, 31), 1, 1.0), (date(2024, 1, 1), 2, 2.0), (None, 1, 1.0)],
    )
    assert_same_rows(
        join_inputs[0].select("ts").distinct(),
        [(datetime(1969, 12, 31),), (datetime(2024, 1, 1),), (None,)],
    )
