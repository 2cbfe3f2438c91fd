from __future__ import annotations

import pytest

from ledgerlake import scratch
from ledgerlake.bank import BankTables
from ledgerlake.plans import gold, serving
from ledgerlake.sources import files
from ledgerlake.sources.catalog import Namespace, NullSortKeyError
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_same_rows,
    inject_task_failure,
    make_df,
    collect_tuples,
)

SCHEMA = "value string, day int"


@pytest.fixture
def namespace(spark, tmp_path):
    serving_namespace = Namespace(
        spark, files.unique_name("test"), f"{tmp_path}/the bank's tables"
    )
    serving_namespace.publish(
        make_df(spark, SCHEMA, [("b", 2), ("a", 1)]), "mart", ["day"]
    )
    return serving_namespace


def test_published_table_is_sorted_with_key_columns_first(namespace):
    assert collect_tuples(namespace.read("mart")) == [(1, "a"), (2, "b")]


def test_publish_overwrites_rows_and_schema(spark, namespace):
    assert namespace.read("mart").count() == 2
    assert collect_tuples(
        namespace.publish(make_df(spark, SCHEMA, [("c", 3)]), "mart", ["day"])
    ) == [(3, "c")]
    assert collect_tuples(
        namespace.publish(make_df(spark, "flag boolean", [(None,)]), "mart")
    ) == [(None,)]


def test_null_sort_keys_and_failed_writes_leave_table_unchanged(spark, namespace):
    with pytest.raises(NullSortKeyError):
        namespace.publish(make_df(spark, SCHEMA, [("c", None)]), "mart", ["day"])
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        namespace.publish(
            inject_task_failure(
                scratch.materialize(make_df(spark, SCHEMA, [("c", 3)])), "day = 3"
            ),
            "mart",
            ["day"],
        )
    assert collect_tuples(namespace.read("mart")) == [(1, "a"), (2, "b")]


def test_union_of_published_and_rejected_rows_equals_mart(
    spark, odd, namespace, tmp_path
):
    marts = gold.build_marts(BankTables.from_landed(spark, odd), f"{tmp_path}/gold")
    (tmp_path / "gold" / "top_clients" / "notes.txt").write_text("not Parquet")
    first_result = collect_tuples(serving.publish_layer(f"{tmp_path}/gold", namespace))
    assert (
        collect_tuples(serving.publish_layer(f"{tmp_path}/gold", namespace))
        == first_result
    )
    for name in ("top_clients", "daily_transactions"):
        rejected_df = spark.read.parquet(serving.rejected_rows_path(namespace, name))
        assert not rejected_df.isEmpty()
        assert_same_rows(rejected_df.unionByName(namespace.read(name)), marts[name])
