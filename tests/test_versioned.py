from __future__ import annotations

import random

import pytest

from ledgerlake import scratch
from ledgerlake.operators.merge import apply_changes
from ledgerlake.session import temporary_settings
from ledgerlake.sources import files, layouts
from ledgerlake.sources.versioned import (
    VersionNotFoundError,
    SchemaMismatchError,
    VersionedTable,
)
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_same_rows,
    row_multiset,
    inject_task_failure,
    make_df,
    collect_tuples,
)

SCHEMA = "id long, value string"
CHANGE_SCHEMA = f"{SCHEMA}, retired boolean"
A, B, C = (1, "a"), (2, "b"), (None, "c")


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.overwrite(make_df(spark, SCHEMA, [A]))
    return versioned_table


def test_every_version_stays_readable(spark, table):
    table.append(make_df(spark, "value string, id long", [B[::-1]]))
    table.overwrite(make_df(spark, SCHEMA, [C]))
    table.append(make_df(spark, SCHEMA, []))
    assert [
        row_multiset(table.read(version_number)) for version_number in range(4)
    ] == [row_multiset([A]), row_multiset([A, B]), row_multiset([C]), row_multiset([C])]

    history = collect_tuples(VersionedTable(spark.newSession(), table.path).history())
    assert [(entry[0], *entry[2:]) for entry in history] == [
        (3, "append", 0, 1),
        (2, "overwrite", 1, 1),
        (1, "append", 1, 2),
        (0, "overwrite", 1, 1),
    ]
    assert [entry[1] for entry in history] == sorted(
        (entry[1] for entry in history), reverse=True
    )


@pytest.mark.parametrize("number", [-1, 1])
def test_read_raises_on_missing_version(table, number):
    with pytest.raises(VersionNotFoundError):
        table.read(number)


def test_read_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(VersionNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


@pytest.mark.parametrize(
    "columns", ["id int, value string", "id long, other string", "id long"]
)
@pytest.mark.parametrize("write", [VersionedTable.append, VersionedTable.overwrite])
def test_write_rejects_schema_mismatch(spark, table, columns, write):
    with pytest.raises(SchemaMismatchError):
        write(table, make_df(spark, columns, []))
    assert table.version().number == 0


def test_each_version_keeps_its_own_schema(spark, table):
    table.add_column("added", "date")
    table.overwrite(make_df(spark, "flag boolean", [(True,)]), replace_schema=True)
    assert [
        collect_tuples(table.read(version_number)) for version_number in range(3)
    ] == [[A], [(*A, None)], [(True,)]]


@pytest.mark.parametrize("write", [VersionedTable.append, VersionedTable.overwrite])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    df = scratch.materialize(
        make_df(spark, SCHEMA, [(row_id, "x") for row_id in range(50)])
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write(table, inject_task_failure(df, "id = 49"))
    assert collect_tuples(table.read()) == [A]
    assert table.history().count() == 1
    assert write(table, df).number == 1


def test_row_count_mismatch_aborts_commit(spark, table):
    with pytest.raises(ValueError, match="expected 2"):
        table.overwrite(make_df(spark, SCHEMA, [B]), expected_rows=2)
    assert collect_tuples(table.read()) == [A]


def test_history_entry_cannot_be_overwritten(spark, tmp_path):
    files.create_text(spark, f"{tmp_path}/entry", "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{tmp_path}/entry", "second")
    assert files.read_text(spark, f"{tmp_path}/entry") == "first"
    assert files.list_names(spark, str(tmp_path)) == ["entry"]


def two_ids_per_partition_layout(spark):
    with temporary_settings(spark, {layouts.IDS_PER_FOLDER_SETTING: "2"}):
        return layouts.by_id_range(spark, "id")


@pytest.mark.parametrize("in_parts", [True, False])
def test_merges_match_reference_model_at_every_version(spark, table, in_parts):
    table.overwrite(
        table.read(), layout=two_ids_per_partition_layout(spark) if in_parts else None
    )
    rng = random.Random(1)
    model = dict([A])
    snapshots = {}
    for step in range(6):
        sampled_keys = rng.sample([None, 1, 2, 3, 4], 3)
        deletes = [(key, model.pop(key), True) for key in sampled_keys if key in model]
        inserts = [
            (key, f"step {step}", False) for key in sampled_keys if rng.random() < 0.7
        ]
        model.update({key: value for key, value, _ in inserts})
        version = apply_changes(
            table, make_df(spark, CHANGE_SCHEMA, deletes + inserts), ["id"]
        ).version
        assert version.table_rows == len(model)
        snapshots[version.number] = dict(model)
    for version_number, snapshot in snapshots.items():
        assert_same_rows(table.read(version_number), snapshot.items())


def test_read_supports_partition_pruning_and_incremental_scans(spark, table):
    first_version = table.overwrite(
        make_df(spark, SCHEMA, [A, B, C]), layout=two_ids_per_partition_layout(spark)
    )
    second_version = table.replace_parts(
        {1}, make_df(spark, SCHEMA, [(3, "new"), (0, "added")])
    )
    assert (
        second_version.parts_unlike(first_version),
        second_version.rows_written,
        second_version.table_rows,
    ) == ({0, 1}, 2, 4)
    assert_same_rows(
        table.read(parts={0, layouts.NULL_PARTITION}), [A, C, (0, "added")]
    )
    assert_same_rows(
        table.read(without=first_version.number), [(3, "new"), (0, "added")]
    )
    assert_same_rows(
        table.read(first_version.number, without=second_version.number), [B]
    )


def test_append_onto_earlier_version_excludes_later_changes(spark, table):
    table.append(make_df(spark, SCHEMA, [B]))
    assert table.append(make_df(spark, SCHEMA, [C]), onto=0).table_rows == 2
    assert_same_rows(table.read(), [A, C])


def test_progress_is_committed_with_data(spark, table):
    table.append(make_df(spark, SCHEMA, [B]), {"stream": 7})
    table.replace_parts({0}, table.read())
    assert (table.progress("stream"), table.progress("other")) == (7, None)
    table.overwrite(make_df(spark, SCHEMA, []))
    assert table.progress("stream") is None


def test_partitioned_writes_preserve_column_order(spark, table):
    table.overwrite(make_df(spark, SCHEMA, [A, C]), partition_by=["id"])
    table.append(make_df(spark, SCHEMA, [B]))
    assert_same_rows(table.read(), [A, B, C])
