"""Tests for skew-handling operators: correctness against naive implementations and partition balance."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.operators import ranking, sequences
from ledgerlake.operators.skew import (
    DEFAULT_HOT_KEY_ROWS,
    HOT_KEY_ROWS_SETTING,
    ROWS_PER_TASK_SETTING,
    HotKeys,
    salted_join,
    many_to_many_join,
    with_aggregates,
)
from ledgerlake.session import estimated_bytes, temporary_settings
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    largest_partition_share,
    collect_tuples,
)

START = datetime(2024, 1, 1)
# With eight tasks, a balanced partition holds 1/8 of the rows; the hot key alone accounts for half.
MAX_PARTITION_SHARE = 0.25

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture(scope="module")
def events():
    """Generate skewed events: half share one key, and most of those also share a timestamp."""
    rng = random.Random(2)

    def make_event(event_id):
        key = rng.choice([7, rng.choice([None, *range(100, 300)])])
        minute = 500 if key == 7 and rng.random() < 0.7 else rng.randrange(1_000)
        return (
            event_id,
            key,
            START + timedelta(minutes=minute),
            rng.randrange(1, 9),
            rng.choice([event_id, *[None] * 200]),
        )

    return [make_event(event_id) for event_id in range(3_000)]


@pytest.fixture(scope="module")
def stored(spark, events):
    return scratch.materialize(
        make_df(spark, "id long, key long, ts timestamp, value long, mark long", events)
    )


@pytest.fixture(scope="module")
def hot(spark, stored):
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: "200"}):
        return HotKeys.find(stored, "key")


def test_detects_only_frequent_keys_as_hot(stored, hot):
    assert collect_tuples(stored.filter(hot.matches).select("key").distinct()) == [(7,)]


def test_detects_no_hot_keys_below_threshold(spark, stored):
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: "3000"}):
        assert not HotKeys.find(stored, "key")


def test_detects_hot_key_in_highly_compressed_data(spark):
    single_key_df = scratch.materialize(
        spark.range(1_000_000).select(F.lit(7).alias("key"))
    )
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: str(DEFAULT_HOT_KEY_ROWS)}):
        assert estimated_bytes(single_key_df) < 100_000 and HotKeys.find(
            single_key_df, "key"
        )


def test_many_to_many_join_distributes_hot_key_across_partitions(spark, stored):
    left = stored.filter("id < 600").select("key", "id")
    right = stored.filter("id < 400").select("key", "value", "ts")
    joined_df = many_to_many_join(left, right.distinct(), ["key"])
    assert_same_rows(joined_df, left.join(right.distinct(), "key"))
    assert largest_partition_share(joined_df) < MAX_PARTITION_SHARE


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, stored, hot, how):
    dimension_df = make_df(
        spark,
        "key int, name string",
        [(7, "a"), (7, "b"), (100, "c"), (None, "d"), (5, "e")],
    )
    assert_same_rows(
        salted_join(stored, dimension_df, hot, "id", how),
        stored.join(dimension_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, stored, hot):
    dimension_df = spark.range(300).toDF("key")
    assert largest_partition_share(stored.join(dimension_df, "key")) > 0.5
    assert (
        largest_partition_share(salted_join(stored, dimension_df, hot, "id"))
        < MAX_PARTITION_SHARE
    )


def test_salts_are_allocated_in_proportion_to_key_frequency(spark, stored):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "250"}):
        hot_keys = HotKeys.find(stored, "key")
    salt_counts = dict(
        collect_tuples(stored.select("key", hot_keys.salts(1_000)).distinct())
    )
    assert (
        len(hot_keys.sizes) > 100
        and salt_counts[7] > 450
        and sum(salt_counts.values()) < 1_000 + len(salt_counts)
    )


def test_salted_join_rejects_full_outer_join(stored, hot):
    with pytest.raises(ValueError):
        salted_join(stored, stored, hot, "id", "full")


def test_running_values_carry_across_slices(stored, events, hot):
    totals, last_marks, expected = Counter(), {}, []
    for event_id, key, _, value, mark in sorted(
        events, key=lambda event: (event[2], event[0])
    ):
        totals[key] += value
        expected.append((event_id, totals[key], last_marks.get(key)))
        last_marks[key] = last_marks.get(key) if mark is None else mark
    result = sequences.with_running_values(
        stored, hot, ["ts", "id"], {"total": F.col("value")}, {"before": F.col("mark")}
    )
    assert_same_rows(result.select("id", "total", "before"), expected)
    assert largest_partition_share(result) < MAX_PARTITION_SHARE


def test_trailing_sums_include_current_timestamp_and_exclude_window_start(
    stored, events, hot
):
    window_duration = timedelta(minutes=60)
    sums = defaultdict(Counter)
    for _, key, ts, value, _ in events:
        sums[key][ts] += value
    expected = [
        (
            event_id,
            sum(
                value
                for other_ts, value in sums[key].items()
                if ts - window_duration < other_ts <= ts
            ),
        )
        for event_id, key, ts, _, _ in events
    ]
    result = sequences.with_trailing_sums(
        stored, hot, "ts", window_duration, "id", {"total": F.col("value")}
    )
    assert_same_rows(result.select("id", "total"), expected)
    assert largest_partition_share(result) < MAX_PARTITION_SHARE


def test_with_aggregates_adds_group_aggregates_to_every_row(stored, events, hot):
    keyed_events = [event for event in events if event[1] is not None]
    key_counts = Counter(event[1] for event in keyed_events)
    key_ts_counts = Counter(event[1:3] for event in keyed_events)
    levels = {(): {"per_key": F.count("*")}, ("ts",): {"per_instant": F.count("*")}}
    result = with_aggregates(stored.filter("key IS NOT NULL"), hot, "id", levels)
    expected = [
        (event[0], key_counts[event[1]], key_ts_counts[event[1:3]])
        for event in keyed_events
    ]
    assert_same_rows(result.select("id", "per_key", "per_instant"), expected)
    assert largest_partition_share(result) < MAX_PARTITION_SHARE


@pytest.mark.parametrize("size", [2_000, 8_000])
def test_with_aggregates_bounds_partition_size_as_input_grows(spark, size):
    df = spark.range(size).selectExpr(
        "id", "id div 4 AS key", "id % 2 AS side", "id % 4 AS corner"
    )
    levels = {
        extra_keys: {f"count_{n}": F.count("*")}
        for n, extra_keys in enumerate([(), ("side",), ("corner",)])
    }
    with temporary_settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        result = with_aggregates(df, HotKeys(("key",)), "id", levels)
    assert_same_rows(
        result.select("id", "count_0", "count_1", "count_2"),
        [(n, 4, 2, 1) for n in range(size)],
    )
    assert largest_partition_share(result) * size <= 200
    assert executed_plan(result).count("Sort [") == 2


def test_gather_first_deduplicates_skewed_group_before_repartitioning(spark, stored):
    df = stored.withColumn("group", F.col("key") % 50)
    with temporary_settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        deduplicated_df = ranking.gather_first(df, ["group"], ["key"], ["value", "id"])
    assert_same_rows(deduplicated_df, ranking.keep_first(df, ["key"], ["value", "id"]))
    assert "Exchange hashpartitioning(key" in executed_plan(deduplicated_df)


def test_flag_first_matches_keep_first_with_duplicate_rows(stored, hot):
    duplicated_df = stored.union(stored)
    flagged_df = ranking.flag_first(duplicated_df, hot, ["value", "id"], "kept")
    assert_same_rows(
        flagged_df.filter("kept").drop("kept"),
        ranking.keep_first(stored, ["key"], ["value", "id"]),
    )
    assert_same_rows(flagged_df.drop("kept"), duplicated_df)


@pytest.mark.parametrize("partitions", ["8", "40"])
def test_row_numbers_are_consecutive_and_ordered(spark, stored, events, partitions):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": partitions,
    }
    with temporary_settings(spark, settings):
        numbered_df, row_count = ranking.number_rows(
            stored, ["ts", F.desc("id")], "number"
        )
    sorted_events = sorted(events, key=lambda event: (event[2], -event[0]))
    assert row_count == len(events)
    assert collect_tuples(numbered_df.select("number", "id")) == [
        (row_number, event[0]) for row_number, event in enumerate(sorted_events, 1)
    ]
    assert largest_partition_share(numbered_df) < MAX_PARTITION_SHARE
