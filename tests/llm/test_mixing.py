from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.llm import mixing, queries
from ledgerlake.llm.frames import read_corpus, deterministic_uniform
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    largest_partition_share,
    collect_tuples,
)


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed corpus with 80% of documents in one source. Null-source documents are three times as long."""
    source_expr = (
        "CASE WHEN id % 10 < 8 THEN 'web' WHEN id % 10 = 8 THEN 'books' END AS source"
    )
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", source_expr, "if(id % 10 = 9, 'xxx', 'x') AS text"
    )
    return scratch.materialize(df)


def inverse_poisson(rate, probability):
    k, cdf = -1, 0.0
    while cdf <= probability:
        k += 1
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
    return k


def test_replicates_whole_documents_by_poisson_draw(spark, folder):
    rows = collect_tuples(
        read_corpus(spark, folder, "documents").withColumn(
            "draw", deterministic_uniform(F.lit("0/copies"), "doc_id")
        )
    )
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len((text or "").encode())
    rates = {
        source: sizes.total() / sum(map(math.sqrt, sizes.values())) / size**0.5
        for source, size in sizes.items()
    }
    expected = [
        (*row[:5], copy_index)
        for row in rows
        for copy_index in range(inverse_poisson(rates[row[3]], row[5]))
    ]
    assert_same_rows(queries.source_mix(spark, folder).drop("shuffle_key"), expected)


def test_poisson_sampling_matches_target_source_weights(docs):
    mixed_df = mixing.mix(
        docs,
        mixing.fixed_weights({"web": 2, "books": 1, "absent": 5}, others=1),
        epochs=2,
    )
    sizes = dict(
        collect_tuples(mixed_df.groupBy("source").agg(F.sum(F.length("text"))))
    )
    assert sizes == pytest.approx(
        {"web": 24_000, "books": 12_000, None: 12_000}, rel=0.05
    )
    histogram = Counter(
        Counter(
            row[0]
            for row in collect_tuples(mixed_df.where("source = 'web'").select("doc_id"))
        ).values()
    )
    for n_copies in (1, 2, 3, 4):
        assert histogram[n_copies] == pytest.approx(
            16_000 * 1.5**n_copies / math.e**1.5 / math.factorial(n_copies), rel=0.1
        )


def test_excludes_sources_without_weight_or_text(spark):
    df = make_df(
        spark,
        "doc_id long, source string, text string",
        [(None, "a", "x"), (2, "b", "x"), (3, "c", None)],
    )
    mixed_df = mixing.mix(df, mixing.fixed_weights({"a": 1, "c": 1}), epochs=20)
    assert {row[:2] for row in collect_tuples(mixed_df)} == {(None, "a")}
    assert mixing.mix(df, mixing.fixed_weights({})).isEmpty()


@pytest.mark.parametrize("weight", [math.nan, math.inf])
def test_non_finite_weight_zeroes_rate_for_that_source_only(spark, weight):
    df = make_df(
        spark, "doc_id long, source string, text string", [(1, "a", "x"), (2, "b", "x")]
    )
    rates_df = mixing.compute_sampling_rates(
        df, mixing.fixed_weights({"a": 1, "b": weight})
    )
    assert_same_rows(rates_df.select("source", "rate"), [("a", 2.0), ("b", 0.0)])


def test_mix_depends_on_seed_but_not_partitioning(docs):
    subset_df = docs.where("doc_id < 500")
    weights = mixing.tempered_weights()
    mixed_rows = collect_tuples(mixing.mix(subset_df, weights))
    assert_same_rows(
        mixing.mix(subset_df.union(subset_df).repartition(7), weights), mixed_rows * 2
    )
    assert set(collect_tuples(mixing.mix(subset_df, weights, seed=1))).isdisjoint(
        mixed_rows
    )


def test_single_shuffle_balances_partitions_and_interleaves_sources(docs):
    mixed_df = mixing.mix(docs, mixing.tempered_weights(0))
    plan = executed_plan(mixed_df)
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Pandas|Arrow", plan
    )
    assert largest_partition_share(mixed_df) < 0.15
    head_source_counts = Counter(
        row[0] for row in collect_tuples(mixed_df.select("source"))[:700]
    )
    assert head_source_counts == pytest.approx(
        {"web": 300, "books": 300, None: 100}, abs=40
    )


@pytest.mark.parametrize("flooded", ["7", "NULL"])
def test_distributes_hot_key_across_partitions_without_changing_results(
    spark, request, flooded
):
    columns = (
        f"if(id % 3 = 0, {flooded}, id) AS doc_id",
        "'web' AS source",
        "'x' AS text",
    )
    df = spark.range(0, 1_200, 1, 16).selectExpr(*columns)
    weights = mixing.tempered_weights()
    skewed_df = mixing.mix(df, weights, epochs=8)
    request.getfixturevalue("at_scale")
    balanced_df = mixing.mix(df, weights, epochs=8)
    assert_same_rows(balanced_df, skewed_df)

    def measure_hot_key_skew(mixed_df):
        # Adding the partition ID prevents Spark from pushing the filter down below the shuffle.
        with_partition_id_df = mixed_df.withColumn("task", F.spark_partition_id())
        return largest_partition_share(
            with_partition_id_df.where(f"doc_id <=> {flooded} AND copy = 0")
        )

    assert (
        measure_hot_key_skew(skewed_df) == 1 and measure_hot_key_skew(balanced_df) < 0.3
    )


def test_upsampling_a_tiny_source_is_distributed_across_tasks(spark):
    single_doc_df = make_df(spark, "doc_id long, source string", [(1, "a")])
    replicated_df = mixing.replicate(
        single_doc_df, make_df(spark, "source string, rate double", [("a", 100_000.0)])
    )
    copy_indices = sorted(
        row[0] for row in collect_tuples(replicated_df.select("copy"))
    )
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(100_000, rel=0.02)
    assert largest_partition_share(replicated_df) < 0.25
