from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from ledgerlake import scratch
from ledgerlake.llm import packing
from ledgerlake.llm.__main__ import JOBS
from ledgerlake.llm.frames import read_corpus
from tests.llm import corpus
from tests.support import make_df, collect_tuples


@pytest.fixture(scope="module")
def results(spark, odd_corpus):
    """Return the input and each stage's output for edge-case documents with duplicates, null ids and extra columns."""
    docs_df = read_corpus(spark, odd_corpus, "documents")
    null_id_df = make_df(
        spark,
        corpus.TABLE_SCHEMAS["documents"],
        [(None, None), (None, corpus.generate_edge_case_rows()["documents"][1][1])],
    )
    outputs = {
        "input": corpus.with_conflicting_columns(
            docs_df.union(docs_df.filter("doc_id % 7 = 0")).union(null_id_df)
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = scratch.materialize(
            stage(spark, list(outputs.values())[-1], odd_corpus)
        )
    return outputs


def ids(df):
    return Counter(row[0] for row in collect_tuples(df.select("doc_id")))


def test_all_stages_except_last_preserve_input_columns(results):
    *doc_dfs, _ = results.values()
    assert all(df.dtypes == results["input"].dtypes for df in doc_dfs)
    extra_cols_df = doc_dfs[-1].select(
        "score", "_score", "kept", "copy", "_copy", "_rank"
    )
    assert set(collect_tuples(extra_cols_df)) == {tuple(extra_cols_df.columns)}


def test_filters_drop_expected_documents_and_keep_clean_ones(results):
    clean_ids = set(range(200))
    toxic_ids = set(range(200, 280))
    duplicate_ids = set(
        range(340 + len(corpus.EDGE_CASE_TEXTS), 550 + len(corpus.EDGE_CASE_TEXTS))
    )
    known_ids = {*range(340), *duplicate_ids}
    assert (
        ids(results["quality_rules"]).keys() & known_ids
        == clean_ids | toxic_ids | duplicate_ids
    )
    assert ids(results["toxicity"]).keys() & known_ids == clean_ids | duplicate_ids
    deduped_counts = ids(results["simhash_near_dedup"])
    assert deduped_counts.keys() & known_ids == clean_ids | {
        max(duplicate_ids) - 9
    } and set(deduped_counts.values()) == {1}


def test_mixing_upsamples_small_sources_and_every_copy_is_packed(results):
    def web_fraction(df):
        return df.filter("source = 'web'").count() / df.count()

    mixed_counts = ids(results["source_mixing"])
    assert (
        web_fraction(results["source_mixing"])
        < web_fraction(results["simhash_near_dedup"]) - 0.1
    )
    assert (
        mixed_counts.keys() <= ids(results["simhash_near_dedup"]).keys()
        and max(mixed_counts.values()) > 1
    )
    assert ids(results["packing"].filter("start = 0")) == mixed_counts
    assert {
        len(row[0])
        for row in collect_tuples(
            packing.assemble_sequences(results["packing"]).select("token_ids")
        )
    } == {4 * 4096}


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_null_type_text_columns_are_treated_as_empty(spark, tmp_path):
    corpus.write_tables(tmp_path, embeddings=[(20, None)])
    for table in ("documents", "labels", "pages"):
        id_col, *other_cols = StructType.fromDDL(corpus.TABLE_SCHEMAS[table]).names
        pq.write_table(
            pa.table({id_col: [20], **dict.fromkeys(other_cols, [None])}),
            tmp_path / f"{table}.parquet",
        )
    counts = {
        name: len(job(spark, str(tmp_path)).collect()) for name, job in JOBS.items()
    }
    assert counts == {**dict.fromkeys(JOBS, 1), "mix": 0, "neighbours": 0}


def test_workers_can_import_library_when_not_installed(spark, odd_corpus, tmp_path):
    script = f"""
import sys
sys.path.append({str(Path(corpus_pipeline.__file__).parent)!r})
from ledgerlake.llm.__main__ import main
main(["--master", "local[1]", "tokens", {odd_corpus!r}, "counts"])
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
    assert spark.read.parquet(f"{tmp_path}/counts").filter("n_tokens = 0").count() == 3
