"""End-to-end tests from generated source data to the serving tables, using the library API and the CLI."""

from __future__ import annotations

import json
import re
import subprocess
import sys
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from ledgerlake import cli, schemas
from ledgerlake.bank import SOURCE_TABLE_NAMES, BankTables
from ledgerlake.plans import bronze, gold, queries, serving, silver
from ledgerlake.plans.pipeline import STAGES, Pipeline
from ledgerlake.quality import reconciliation
from ledgerlake.reports import REPORTS
from ledgerlake.session import temporary_settings
from ledgerlake.sources import events, files, parquet
from ledgerlake.sources.topics import FolderTopic, KafkaTopic
from ledgerlake.sqltext import load_statement
from ledgerlake.streaming.jobs import JOBS
from tests import odd_tables
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_matches_sql,
    assert_same_rows,
    row_multiset,
    get_parquet_codecs,
    inject_task_failure,
    make_df,
    fetch_sql_records,
    collect_tuples,
)

# Reports that have an equivalent SQL statement with no parameters.
STATEMENT_BY_REPORT = {
    "heavy-accounts": "approx_heavy_accounts",
    "linked-clients": "linked_client_groups",
    "reconciliation": "revenue_reconciliation",
    "orphans": "orphan_transactions",
    "client-revenue": "client_revenue",
    "statements": "account_running_turnover",
    "velocity": "account_velocity",
    "double-charges": "double_charges",
    "refunds": "refund_matching",
    "largest-transactions": "largest_transactions",
    "merchant-statuses": "merchant_status_rates",
    "top-merchants": "top_merchants_by_city",
    "client-profiles": "client_profile",
    "cohorts": "cohort_activity",
    "revenue-deciles": "client_revenue_deciles",
    "revenue-cube": "revenue_cube",
    "revenue-trend": "daily_revenue_trend",
    "revenue-by-past-segment": "revenue_by_segment_as_of",
    "segment-migration": "segment_migration",
    "restatement": "changed_client_transactions",
}


def collect_serving_rows(pipeline):
    return collect_tuples(gold.union_marts(serving.read_layer(pipeline.namespace)))


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("pipeline")
    database = files.unique_name("test")
    source_args = ["--landing", f"{folder}/landing", "--topic", f"{folder}/topic"]
    cli.main(
        [
            "generate",
            *source_args,
            "--clients",
            "500",
            "--events",
            "5000",
            "--as-of",
            "2024-04-01",
        ]
    )
    topic = FolderTopic(f"{folder}/topic")
    duplicate_charges = [
        (tx_id, 1, 9.99, "purchase", "shop", "completed", "2024-03-31T10:00:00")
        for tx_id in (-1, -2)
    ]
    conflicting_rows = [(-3, 1, amount) for amount in (1.0, 2.0)]
    topic.publish(
        events.encode_events(
            make_df(
                spark, schemas.TRANSACTION, duplicate_charges * 20 + conflicting_rows
            )
        )
    )
    cli.main(["run", *source_args, "--lake", f"{folder}/lake", "--database", database])
    client_updates = [
        (client_id, "name", "Elsewhere", "private", date(2024, 3, 30))
        for client_id in range(1, 20)
    ]
    odd_tables.write_file(folder / "moves.parquet", "client_updates", client_updates)
    cli.main(["load-history", "--lake", f"{folder}/lake", f"{folder}/moves.parquet"])
    return Pipeline(spark, f"{folder}/lake", f"{folder}/landing", topic, database)


@pytest.fixture(scope="module")
def delivered(spark, finished, tmp_path_factory):
    """Write the ingested data as the source tables that the SQL statements read."""
    bronze_rows = {
        name: collect_tuples(finished.table(f"bronze.{table}"))
        for table, name in SOURCE_TABLE_NAMES.items()
    }
    client_updates = collect_tuples(
        spark.read.parquet(str(Path(finished.root).with_name("moves.parquet")))
    )
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("delivered"),
        **bronze_rows,
        client_updates=client_updates,
    )


def test_rerun_is_idempotent_and_preserves_history(finished):
    rows_before = collect_serving_rows(finished)
    counts = {
        (stage, table): count for stage, table, count in collect_tuples(finished.run())
    }
    assert_same_rows(collect_serving_rows(finished), rows_before)
    assert {stage for stage, _ in counts} == set(STAGES)
    assert (
        counts["bronze", "clients"] == 515 and 480 < counts["silver", "clients"] < 500
    )
    assert counts["history", "client_history"] > counts["silver", "clients"]
    assert (
        counts["serving", "revenue_by_segment"] == 3
        and counts["history", "closed_versions"] == 0
    )


@pytest.mark.parametrize(
    "victim", ["bronze/accounts", "gold/top_clients", "held_back/top_clients"]
)
def test_rerun_recovers_from_failed_write(finished, tmp_path, monkeypatch, victim):
    pipeline = replace(finished, root=str(tmp_path), database=files.unique_name("test"))
    original_write = parquet.replace_table

    def write_or_fail(df, path):
        return original_write(
            (
                inject_task_failure(df.sparkSession.range(9), "id = 8")
                if path.endswith(victim)
                else df
            ),
            path,
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(parquet, "replace_table", write_or_fail)
        pipeline.run()
    pipeline.run()
    assert_same_rows(collect_serving_rows(pipeline), collect_serving_rows(finished))


def test_run_accepts_single_stage_and_rejects_unknown_stage(spark, finished):
    assert {
        row[0] for row in collect_tuples(Pipeline(spark, finished.root).run("gold"))
    } == {"gold"}
    with pytest.raises(ValueError, match="Unknown stage"):
        finished.run("platinum")


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_stored_layers_and_matches_sql(
    spark, finished, delivered, tmp_path, name
):
    as_of_by_report = {
        "dormant-accounts": "2024-07-01",
        "segment-suggestions": "2022-01-01",
        "failure-risk": "2024-03-31",
    }
    options = [
        "--lake",
        finished.root,
        "--as-of",
        as_of_by_report.get(name, "2024-04-01"),
        "--output",
        f"{tmp_path}/report",
    ]
    cli.main(["report", name, *options])
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert not report_df.isEmpty()
    if name in STATEMENT_BY_REPORT:
        assert_matches_sql(
            report_df, load_statement(STATEMENT_BY_REPORT[name]), delivered
        )


@pytest.mark.parametrize("name", JOBS)
def test_streaming_job_commits_and_matches_batch_results(spark, finished, name):
    def snapshot_tables():
        marts_df = gold.union_marts(gold.read_layer(spark, finished.layer("gold")))
        return row_multiset(marts_df), row_multiset(
            silver.table(spark, finished.layer("silver"), "transactions").read()
        )

    batch_snapshot = snapshot_tables()
    cli.main(["stream", name, "--lake", finished.root, "--topic", finished.topic.path])
    assert files.exists(spark, f"{finished.root}/streams/{name}/checkpoint/commits/0")
    assert snapshot_tables() == batch_snapshot


def test_incremental_account_extracts_are_merged(spark, finished, tmp_path):
    new_accounts = [(-1, 1, "debit", 5.0, "2024-04-01", "active", date(2024, 4, 1))]
    odd_tables.write_file(tmp_path / "opened.parquet", "account_updates", new_accounts)
    cli.main(["load-accounts", "--lake", finished.root, f"{tmp_path}/opened.parquet"])
    assert (
        silver.table(spark, finished.layer("silver"), "accounts")
        .read()
        .filter("account_id = -1")
        .count()
        == 1
    )
    finished.run("silver")
    assert finished.table("silver.accounts").filter("account_id = -1").count() == 1


def test_orphan_recovery_is_idempotent(spark, finished, tmp_path):
    orphans_df = reconciliation.find_orphan_transactions(
        BankTables.from_silver(spark, finished.layer("silver"))
    )
    account_id = orphans_df.first()["account_id"]
    extract_date = date(2024, 4, 2)
    extracts_dir = odd_tables.write_tables(
        tmp_path,
        account_updates=[(account_id, -5, "debit", 1.0, None, None, extract_date)],
        client_updates=[(-5, "", "", "", extract_date)],
    )
    for _ in range(2):
        paths = [
            f"{extracts_dir}/{name}_updates.parquet" for name in ("account", "client")
        ]
        cli.main(["recover", "--lake", finished.root, *paths])
    quarantined_df = silver.table(
        spark, finished.layer("silver"), "parked_transactions"
    ).read()
    expected = [
        (row[0], extract_date if row[1] == account_id else None)
        for row in collect_tuples(orphans_df)
    ]
    assert_same_rows(quarantined_df.select("tx_id", "released_on"), expected)


def test_serving_table_is_readable_by_name_from_another_process(finished):
    command = [
        sys.executable,
        "-m",
        "ledgerlake",
        "--master",
        "local[1]",
        "revenue",
        "--lake",
        finished.root,
    ]
    result = subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    expected = collect_tuples(
        serving.revenue_report(finished.namespace).selectExpr(
            "string(row_no)", "segment"
        )
    )
    assert (
        re.findall(r"(?m)^\| *(\d)\| *(\w+)\|", result.stdout) == expected
        and len(expected) == 3
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_preview_returns_stored_rows_in_display_order(
    spark, request, far_from_utc, tables
):
    folder = request.getfixturevalue(tables)
    previews = defaultdict(list)
    for name, row_no, table_rows, row_json in sorted(
        collect_tuples(queries.lake_preview(spark, folder))
    ):
        previews[name].append((row_no, table_rows, json.loads(row_json)))

    def fetch_json_records(name):
        def to_iso_string(value):
            return (
                f"{value.isoformat(timespec='microseconds')}Z"
                if isinstance(value, datetime)
                else value.isoformat()
            )

        return json.loads(
            json.dumps(fetch_sql_records(name, folder), default=to_iso_string)
        )

    for name, limit, sort_key in [
        ("daily_transactions", 10, lambda row: row["dt"] or ""),
        ("revenue_by_segment", 20, lambda row: -row["total_revenue"]),
    ]:
        rows = sorted(fetch_json_records(name), key=sort_key)
        assert previews[name] == [
            (row_no, len(rows), row) for row_no, row in enumerate(rows[:limit], start=1)
        ]
    silver_rows = fetch_json_records("silver_transactions")
    assert [row_no for row_no, *_ in previews["bronze_transactions"]] == [
        1,
        2,
        3,
        4,
        5,
    ][: len(silver_rows)]
    assert sum(
        row_count == len(silver_rows) and row in silver_rows
        for _, row_count, row in previews["silver_transactions"]
    ) == len(silver_rows[:5])


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["versions", "client_history"], "merge"),
        (["preview", "bronze.clients"], "|     1|       515|"),
        (["preview", "gold.daily_transactions"], "2024-03-31"),
        (["revenue"], "mass"),
        (
            ["override", "--where", "client_id = 3", "--city", "Nowhere"],
            "closed_versions=1, inserted_versions=1",
        ),
        (["compact"], "2024-03-31"),
        (["client", "2"], "Elsewhere"),
        (["leaderboard", "Ельмень"], "Ельмень"),
    ],
)
def test_cli_commands_print_results(finished, capsys, command, shown):
    cli.main([*command, "--lake", finished.root])
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["run"], "needs --landing"),
        (["versions", "clients", "--read", "99"], "no version 99"),
    ],
)
def test_invalid_cli_arguments_exit_with_error_message(
    finished, capsys, command, message
):
    with pytest.raises(SystemExit):
        cli.main([*command, "--lake", finished.root])
    assert message in capsys.readouterr().err


def test_parse_topic_accepts_kafka_uri_and_folder_path():
    assert cli.parse_topic("kafka://one:1,two:2/payments") == KafkaTopic(
        "one:1,two:2", "payments"
    )
    assert cli.parse_topic("/data/topic") == FolderTopic("/data/topic")


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_events_use_zstd_unless_session_overrides_codec(
    spark, tmp_path, settings, codec
):
    topic = FolderTopic(f"{tmp_path}/topic")
    bronze_table = bronze.transactions_table(spark, f"{tmp_path}/bronze")
    with temporary_settings(spark, settings):
        topic.publish(
            events.encode_events(make_df(spark, schemas.TRANSACTION, [(1, 1, 1.0)]))
        )
        bronze_table.ingest(topic.stream(spark))
        silver.load_table(bronze_table.read(), f"{tmp_path}/silver", "transactions")
    assert [
        get_parquet_codecs(tmp_path / layer) for layer in ("topic", "bronze", "silver")
    ] == [{codec}] * 3
