from __future__ import annotations

from datetime import date

import pytest

from ledgerlake import schemas, scratch
from ledgerlake.plans import bronze
from ledgerlake.session import temporary_settings
from ledgerlake.sources.parquet import read_delivered
from ledgerlake.sources.versioned import VersionedTable
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_same_rows,
    executed_plan,
    inject_task_failure,
    make_df,
    collect_tuples,
)


@pytest.fixture
def target(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path))


def test_compaction_preserves_rows_and_writes_one_file_per_day(
    spark, odd, far_from_utc, target
):
    source_df = scratch.materialize(
        read_delivered(spark, odd, "tx_events").repartition(12)
    )
    bronze.compact_by_day(source_df, target)
    assert_same_rows(target.read().drop("dt"), source_df)
    files_per_day = {
        day: file_count
        for day, _, _, file_count in collect_tuples(
            bronze.compute_partition_stats(target.read())
        )
    }
    assert {None, date(2024, 2, 1)} <= set(files_per_day) and set(
        files_per_day.values()
    ) == {1}
    assert "PartitionFilters: [isnotnull(dt" in executed_plan(
        target.read().filter("dt = DATE '2024-02-01'")
    )


def test_compaction_splits_partition_of_identical_rows(spark, target):
    duplicates = [(1, 1, 1.0, None, None, None, "2024-01-01T00:00:00")] * 2_000
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        bronze.compact_by_day(
            scratch.materialize(make_df(spark, schemas.TRANSACTION, duplicates)),
            target,
            100,
        )
    [(day, row_count, id_count, file_count)] = collect_tuples(
        bronze.compute_partition_stats(target.read())
    )
    assert (day, row_count, id_count) == (date(2024, 1, 1), 2_000, 1) and file_count > 4


def test_failed_compaction_leaves_source_and_target_readable(spark, odd, target):
    source_df = read_delivered(spark, odd, "tx_events")
    bronze.compact_by_day(source_df, target)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        bronze.compact_by_day(inject_task_failure(source_df, "tx_id = 5"), target)
    assert_same_rows(target.read().drop("dt"), source_df)
