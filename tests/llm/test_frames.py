from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.llm.frames import BROADCAST_BYTES_SETTING, attach
from ledgerlake.operators.skew import HOT_KEY_ROWS_SETTING
from ledgerlake.session import estimated_bytes, temporary_settings
from tests.support import assert_same_rows, executed_plan

LIMIT = 100_000


@pytest.mark.parametrize("hot_key_rows", ["5", "1000000"], ids=["salted", "plain"])
@pytest.mark.parametrize(("width", "broadcast"), [(10, True), (10_000, False)])
def test_broadcast_decision_uses_uncompressed_size(
    spark, width, broadcast, hot_key_rows
):
    lookup_df = scratch.materialize(
        spark.range(0, 1_000, 1, 1).withColumn("filler", F.lit("x" * width))
    )
    assert estimated_bytes(lookup_df) < LIMIT
    df = spark.range(30).select((F.col("id") % 3 - 1).alias("id"))
    with temporary_settings(
        spark, {BROADCAST_BYTES_SETTING: str(LIMIT), HOT_KEY_ROWS_SETTING: hot_key_rows}
    ):
        joined_df = attach(df, lookup_df, "id").select("id", F.length("filler"))
        assert ("BroadcastHashJoin" in executed_plan(joined_df)) == broadcast
        assert_same_rows(joined_df, [(-1, None), (0, width), (1, width)] * 10)
