from __future__ import annotations

from types import SimpleNamespace

import pytest

from ledgerlake import scratch
from ledgerlake.session import run_concurrently, temporary_settings
from ledgerlake.sources import files


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    root = scratch.shared_root(spark)
    assert scratch.shared_root(stub_session) == str(tmp_path)
    assert all(
        root.removeprefix("file:") in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_materialize_skips_already_materialized_dataframe(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert scratch.materialize(materialized_df) is materialized_df
    assert (
        scratch.materialize(materialized_df.filter("id > 0")).inputFiles()
        != materialized_df.inputFiles()
    )


def test_scope_deletes_only_folders_created_inside_it(spark):
    before_dir = scratch.create_folder(spark, "test")
    with scratch.scope():
        scoped_dir = scratch.create_folder(spark, "test")
    after_dir = scratch.create_folder(spark, "test")
    assert [
        files.exists(spark, path) for path in (before_dir, scoped_dir, after_dir)
    ] == [True, False, True]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(cluster_session)


def test_temporary_settings_restores_previous_config(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.ledgerlake.example": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.ledgerlake.example", None) is None


def test_run_concurrently_waits_for_remaining_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "bad": lambda: 1 / 0,
                "good": lambda: counts.append(spark.range(5).count()),
            },
        )
    assert counts == [5]
