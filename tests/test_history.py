from __future__ import annotations

from dataclasses import astuple, replace
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake import schemas
from ledgerlake.bank import BankTables
from ledgerlake.operators.scd2 import OPEN_END, HistoryIntegrityError, format_for_export
from ledgerlake.plans.history import (
    ClientHistory,
    dated_observations,
    build_initial_versions,
    latest_observations,
)
from ledgerlake.rules import CLIENT_HISTORY
from ledgerlake.sqltext import load_statement
from tests import odd_tables
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_matches_sql,
    assert_same_rows,
    inject_task_failure,
    make_df,
    collect_tuples,
)

CLIENT_SCHEMA = (
    "client_id long, full_name string, city string, segment string, reg_date date"
)
VERSION_SCHEMA = "client_id long, valid_from date, valid_to date, is_current boolean, hash_diff string"
JAN = [None, *[date(2024, 1, day) for day in range(1, 10)]]


@pytest.fixture
def history(spark, tmp_path):
    client_history = ClientHistory.in_layer(spark, str(tmp_path))
    client_history.initialise(
        make_df(
            spark,
            CLIENT_SCHEMA,
            [(1, "Ann", "A", "mass", JAN[2]), (2, "Bob", "B", "mass", None)],
        )
    )
    return client_history


def make_extract(spark, *rows):
    return make_df(spark, schemas.CLIENT_UPDATE, rows)


def get_city_history(history, client_id):
    return collect_tuples(
        history.of_client(client_id).select("city", "valid_from", "valid_to")
    )


def test_load_batch_reports_changes_and_is_idempotent(spark, history):
    batch_df = make_extract(
        spark,
        (1, "Ann", " C ", "mass", JAN[3]),
        (2, "Rob", "B", "mass", JAN[3]),
        (3, "", "", "", JAN[3]),
    )
    first_report = history.load_batch(batch_df, JAN[5])
    second_report = history.load_batch(batch_df, JAN[5])
    assert (first_report.closed_versions, first_report.inserted_versions) == (1, 1)
    assert (second_report.closed_versions, second_report.inserted_versions) == (0, 0)
    assert_same_rows(
        history.table.read(second_report.version_no),
        history.table.read(first_report.version_no),
    )
    assert get_city_history(history, 1) == [
        ("A", JAN[2], JAN[5]),
        ("C", JAN[5], OPEN_END),
    ]
    assert_same_rows(
        CLIENT_HISTORY.current(history.read()),
        [(1, "Ann", "C", "mass"), (2, "Bob", "B", "mass")],
    )


def test_load_date_defaults_to_today(spark, history):
    start_date = datetime.now(timezone.utc).date()
    history.load_batch(make_extract(spark, (2, "Bob", "C", "mass", JAN[3])))
    assert (
        start_date
        <= get_city_history(history, 2)[-1][1]
        <= datetime.now(timezone.utc).date()
    )


def test_same_day_changes_create_zero_length_intervals(spark, history):
    for city in "CDE":
        history.load_batch(
            make_extract(spark, (1, "Ann", city, "mass", JAN[3])), JAN[5]
        )
    assert [version[1:] for version in get_city_history(history, 1)] == [
        (JAN[2], JAN[5]),
        (JAN[5], JAN[5]),
        (JAN[5], JAN[5]),
        (JAN[5], OPEN_END),
    ]
    assert CLIENT_HISTORY.verify(history.read())["most_versions"] == 4


def test_backdated_batch_closes_no_versions(spark, history):
    assert (
        history.load_batch(
            make_extract(spark, (1, "Ann", "C", "mass", JAN[1])), JAN[1]
        ).closed_versions
        == 0
    )


def test_swapping_null_between_columns_is_not_detected_as_change(spark, history):
    history.load_extracts(
        make_extract(
            spark, (2, "Bob", "x", None, JAN[3]), (2, "Bob", None, "x", JAN[4])
        )
    )
    assert get_city_history(history, 2) == [
        ("B", None, JAN[3]),
        ("x", JAN[3], OPEN_END),
    ]


def test_failed_commit_leaves_history_unchanged(spark, history):
    batch_df = make_extract(spark, (1, "Ann", "C", "mass", JAN[3]))
    rows_before = collect_tuples(history.read())
    staged = history.stage(latest_observations(batch_df, JAN[5]))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        history.commit(
            replace(
                staged,
                observations=inject_task_failure(staged.observations, "city = 'C'"),
            )
        )
    assert_same_rows(history.read(), rows_before)
    assert history.load_batch(batch_df, JAN[5]).closed_versions == 1


def test_commit_rejects_stale_staged_load(spark, history):
    staged = history.stage(
        latest_observations(
            make_extract(spark, (1, "Ann", "C", "mass", JAN[3])), JAN[5]
        )
    )
    history.commit(staged)
    with pytest.raises(RuntimeError, match="stage it again"):
        history.commit(staged)


def test_staged_override_remains_queryable_by_name_after_history_write(spark, history):
    history.stage_override("city = 'A'", {"city": "S", "segment": "private"}, "moved")
    assert history.table.version().number == 0
    history.load_batch(spark.table("moved"), JAN[5])
    batch_df = spark.sql("SELECT client_id, city, segment, changed FROM moved")
    assert_same_rows(batch_df, [(1, "S", "private", True), (2, "B", "mass", False)])
    assert get_city_history(history, 1)[-1] == ("S", JAN[5], OPEN_END)


def test_load_override_is_idempotent(history):
    reports = [
        history.load_override("client_id = 2", {"segment": "private"}, JAN[5])
        for _ in range(2)
    ]
    assert [
        (report.closed_versions, report.inserted_versions) for report in reports
    ] == [(1, 1), (0, 0)]


def test_late_arriving_rows_split_restore_or_replace_versions(spark, history):
    history.load_extracts(make_extract(spark, (2, "Bob", "B", "mass", JAN[6])))
    late_report = history.load_extracts(
        make_extract(spark, (2, "Bob", "D", "mass", JAN[4]))
    )
    assert get_city_history(history, 2) == [
        ("B", None, JAN[4]),
        ("D", JAN[4], JAN[6]),
        ("B", JAN[6], OPEN_END),
    ]
    conflict_report = history.load_extracts(
        make_extract(spark, (2, "Bob", "C", "mass", JAN[4]))
    )
    assert get_city_history(history, 2)[1] == ("C", JAN[4], JAN[6])
    assert [astuple(report)[1:] for report in (late_report, conflict_report)] == [
        (2, 2, 0),
        (1, 1, 1),
    ]


def test_replay_includes_only_committed_batches(spark, history):
    for city in "DC":
        history.load_batch(
            make_extract(spark, (2, "Bob", city, "mass", JAN[1])), JAN[5]
        )
    history.stage(
        latest_observations(
            make_extract(spark, (2, "Bob", "never", "mass", JAN[1])), JAN[7]
        )
    )
    history.load_extracts(make_extract(spark, (2, "Bob", "E", "mass", JAN[3])))
    assert [version[:2] for version in get_city_history(history, 2)] == [
        ("B", None),
        ("E", JAN[3]),
        ("D", JAN[5]),
        ("C", JAN[5]),
    ]


def test_full_extract_extends_history_only_on_first_load(spark, history):
    clients_df = make_df(
        spark,
        CLIENT_SCHEMA,
        [(1, "Ann", "N", "mass", JAN[2]), (3, "Cy", "C", "mass", JAN[3])],
    )
    assert astuple(history.load_clients(clients_df, JAN[5]))[1:] == (1, 2, 0)
    history.load_extracts(
        make_extract(
            spark, (1, "Ann", "M", "mass", JAN[6]), (3, "Cy", "L", "mass", JAN[4])
        )
    )
    assert astuple(history.load_clients(clients_df, JAN[8]))[1:] == (0, 0, 0)
    assert get_city_history(history, 1) == [
        ("A", JAN[2], JAN[5]),
        ("N", JAN[5], JAN[6]),
        ("M", JAN[6], OPEN_END),
    ]
    assert get_city_history(history, 2) == [("B", None, OPEN_END)]
    assert get_city_history(history, 3) == [
        ("C", JAN[3], JAN[4]),
        ("L", JAN[4], JAN[5]),
        ("C", JAN[5], OPEN_END),
    ]


@pytest.mark.parametrize(
    ("insert_new", "expected"),
    [(False, "scd2_replay"), (True, "scd2_upsert_new_clients")],
)
def test_load_extracts_is_order_independent(spark, odd, history, insert_new, expected):
    history.initialise(BankTables.from_landed(spark, odd).clients)
    rows = odd_tables.generate_edge_case_rows()["client_updates"]
    for offset in (2, 0, 1):
        history.load_extracts(make_extract(spark, *rows[offset::3]), insert_new)
    assert_matches_sql(format_for_export(history.read()), load_statement(expected), odd)


@pytest.mark.parametrize(
    "versions",
    [
        pytest.param([(JAN[1], JAN[2], False)], id="none open"),
        pytest.param(
            [(JAN[1], OPEN_END, True), (JAN[2], OPEN_END, True)], id="two open"
        ),
        pytest.param([(JAN[1], JAN[2], False), (JAN[3], OPEN_END, True)], id="gap"),
        pytest.param([(JAN[1], JAN[4], False), (JAN[3], OPEN_END, True)], id="overlap"),
        pytest.param(
            [(None, JAN[4], False), (None, OPEN_END, True)], id="two unknown starts"
        ),
    ],
)
def test_verify_raises_on_invalid_history(spark, versions):
    with pytest.raises(HistoryIntegrityError, match="client_id 9"):
        CLIENT_HISTORY.verify(
            make_df(spark, VERSION_SCHEMA, [(9, *version, "") for version in versions])
        )


def reference_replay(start_dates, rows, insert_new):
    versions = {
        client_id: [["A", start_date, OPEN_END]]
        for client_id, start_date in start_dates.items()
    }
    for day, client_id in sorted({(row[4], row[0]) for row in rows}):
        city = min(row[2] for row in rows if (row[4], row[0]) == (day, client_id))
        if client_id in versions:
            current = versions[client_id][-1]
            if (current[1] is None or current[1] <= day) and current[0] != city:
                current[2] = day
                versions[client_id].append([city, day, OPEN_END])
        elif insert_new:
            versions[client_id] = [[city, day, OPEN_END]]
    return [
        (client_id, *version, version[2] == OPEN_END)
        for client_id in versions
        for version in versions[client_id]
    ]


_starts = st.dictionaries(st.integers(1, 6), st.sampled_from(JAN), min_size=3)
_rows = st.tuples(
    st.integers(1, 6),
    st.just(""),
    st.sampled_from("ABC"),
    st.just(""),
    st.sampled_from(JAN[1:]),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(_starts, st.lists(_rows, min_size=20), st.booleans())
def test_replay_matches_daily_loads_and_is_idempotent(
    spark, start_dates, rows, insert_new
):
    initial_df = build_initial_versions(
        make_df(
            spark,
            CLIENT_SCHEMA,
            [(client_id, "", "A", "", day) for client_id, day in start_dates.items()],
        )
    )
    observations_df = dated_observations(make_extract(spark, *rows))
    replayed_df = CLIENT_HISTORY.apply(initial_df, observations_df, insert_new)
    actual_df = replayed_df.select(
        "client_id", "city", "valid_from", "valid_to", "is_current"
    )
    assert_same_rows(actual_df, reference_replay(start_dates, rows, insert_new))
    assert_same_rows(
        CLIENT_HISTORY.apply(replayed_df, observations_df, insert_new), replayed_df
    )
