from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from ledgerlake.llm import queries, urls
from ledgerlake.sqltext import load_statement
from tests.llm import corpus
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    make_df,
    collect_tuples,
)

MINING_CONFIG = urls.MiningConfig(min_support=0.02, min_confidence=0.9)


def generate_url(rng):
    host = rng.choice(["free-bets", "free-books", "bets-news", "garden"])
    topic = rng.choice(["win", "read", "pills"])
    # All URLs from one spam host, and some from other hosts, exceed the token limit for FP-growth input.
    path_suffix = "/".join(
        str(rng.randrange(10**9))
        for _ in range(20 if host == "free-bets" else rng.choice([1, 1, 20]))
    )
    return f"https://{host}.{rng.choice(['test', 'example'])}/{topic}/{path_suffix}"


def is_spam(url):
    return "free-bets" in url or "/pills/" in url or "garden.example/win/" in url


def tokenize_url(url):
    host, path = url.removeprefix("https://").split("/", 1)
    return {
        f"{part}:{token}"
        for part, text in (("host", host), ("path", path))
        for token in re.findall(r"\w+", text)
    }


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    return [
        (url, is_spam(url) != (rng.random() < 0.02))
        for url in [generate_url(rng) for _ in range(1_000)]
    ]


@pytest.fixture(scope="module")
def mined(spark, labelled):
    noise_rows = [(None, True), ("https://garden.test/", None), *[labelled[0]] * 500]
    return urls.mine_rules(
        make_df(spark, "url string, blocked boolean", labelled + noise_rows),
        MINING_CONFIG,
    )


def test_hosts_paths_and_listed_rules_match_sql(spark, folder):
    classified_df = queries.url_verdicts(spark, folder)
    listed_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(listed_verdicts_df, load_statement("listed_url_rules"), folder)
    unlisted_rows = collect_tuples(
        classified_df.where("rule IS NULL").selectExpr(
            "verdict", "mined_rule IS NOT NULL"
        )
    )
    assert set(unlisted_rows) <= {("allow", False), ("block", True)}


def test_mined_rules_match_brute_force(mined, labelled):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, label in labelled:
        itemsets = [
            itemset
            for size in range(1, 4)
            for itemset in combinations(sorted(tokenize_url(url)), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * label)
    candidate_rules = {
        rule
        for rule, count in blocked_counts.items()
        if count >= 20 and count / total_counts[rule] >= MINING_CONFIG.min_confidence
    }
    minimal_rules = {
        rule
        for rule in candidate_rules
        if not any(set(other_rule) < set(rule) for other_rule in candidate_rules)
    }
    actual = [
        (tuple(tokens), confidence, support)
        for tokens, confidence, support, _ in collect_tuples(mined)
    ]
    assert_same_rows(
        actual,
        [
            (
                rule,
                blocked_counts[rule] / total_counts[rule],
                blocked_counts[rule] / 1_000,
            )
            for rule in minimal_rules
        ],
    )
    assert minimal_rules == {
        ("host:bets", "host:free"),
        ("path:pills",),
        ("host:example", "host:garden", "path:win"),
    }


@pytest.mark.parametrize("fixtures", [[], ["without_broadcasts"]], ids="-".join)
def test_classifies_unseen_urls_by_mined_rules_unless_listed_rule_matches(
    spark, request, mined, fixtures
):
    list(map(request.getfixturevalue, fixtures))
    rng = random.Random(2)
    unseen_urls = [generate_url(rng) for _ in range(100)] + [
        "https://a.test/" + "x/" * 3_000 + "pills/"
    ] * 50
    pages_df = corpus.with_conflicting_columns(
        make_df(spark, "url string", [(url,) for url in unseen_urls])
    )
    classified_df = urls.classify_urls(
        pages_df, [urls.ListedRule(urls.ALLOW, "garden.test")], mined
    )
    expected = [
        (url, "block" if is_spam(url) and "garden.test" not in url else "allow", "_url")
        for url in unseen_urls
    ]
    assert_same_rows(classified_df.select("url", "verdict", "_url"), expected)
    assert not re.search(
        "Python|Pandas|InArrow|NestedLoop|Cartesian", executed_plan(classified_df)
    )


def test_mines_rules_from_long_urls_with_mostly_shared_tokens(spark):
    common_path = "/".join(map(str, range(40)))
    long_urls = [
        (f"https://a.test/{common_path}/{'ab'[i % 2]}/x{i}", i % 2 == 0)
        for i in range(20)
    ]
    assert collect_tuples(
        urls.mine_rules(
            make_df(spark, "url string, blocked boolean", long_urls)
        ).select("tokens")
    ) == [(["path:a"],)]


def test_equal_length_rules_prefer_longer_host_then_block(spark, mined):
    rules = [
        ("block", "test", "/abc"),
        ("allow", "b.test", "/a"),
        ("allow", "c.test", "/"),
        ("block", "c.test", "/"),
    ]
    pages_df = make_df(
        spark, "url string", [("http://b.test/abc",), ("http://c.test/",)]
    )
    classified_df = urls.classify_urls(
        pages_df, [urls.ListedRule(*rule) for rule in rules], mined
    )
    assert_same_rows(
        classified_df.select("rule", "verdict"),
        [("b.test/a", "allow"), ("c.test/", "block")],
    )
