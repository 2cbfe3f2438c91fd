"""URL filtering with a short allow/block list and mined association rules, using only built-in functions.

FP-growth finds frequent itemsets of tokens among blocked URLs. Itemsets that predict blocking with enough
support and confidence become rules. Matching uses an inverted index from tokens to rules, so a URL is compared
only with the rules indexed under one of its tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake import scratch
from ledgerlake.llm.addresses import host, path, tokens
from ledgerlake.llm.frames import (
    attach,
    coalesce_to_empty,
    unique_column_name,
    with_struct_fields,
)
from ledgerlake.operators.frames import empty_frame, union_all
from ledgerlake.operators.ranking import keep_first

ALLOW, BLOCK = "allow", "block"

# Only URLs with at most this many tokens go through FP-growth. This affects how rules are mined, not the result.
_FP_GROWTH_MAX_TOKENS = 16
_RULE_SCHEMA = "tokens array<string>, confidence double, support double, rarest string"


class ListedRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule has up to ``rule_tokens`` tokens. It must hold for at least a ``min_support`` fraction of the labelled URLs
    and at least ``min_urls`` of them. At least ``min_confidence`` of the labelled URLs it matches must be blocked.
    """

    rule_tokens: int = 3
    min_support: float = 0.01
    min_urls: int = 5
    min_confidence: float = 0.95


def _match_listed_rule(
    url_host: Column, url_path: Column, rules: Sequence[ListedRule]
) -> Column:
    """Return ``(rule, verdict)`` for the longest matching rule, or null. Ties prefer the longer host, then block."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A verdict is {ALLOW} or {BLOCK}")
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict == ALLOW,
        ),
    )
    match_exprs = [
        F.when(
            ((url_host == rule.host) | url_host.endswith(f".{rule.host}"))
            & url_path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule:string,verdict:string>")
    )


def label_by_rules(pages: DataFrame, rules: Sequence[ListedRule]) -> DataFrame:
    """Return ``(url, blocked)`` for pages that match a listed rule, for use as labels when mining more rules."""
    parsed_df = pages.select(
        "url", host("url").alias("host"), path("url").alias("path")
    )
    is_blocked = (
        _match_listed_rule(F.col("host"), F.col("path"), rules)["verdict"] == BLOCK
    )
    return parsed_df.select("url", is_blocked.alias("blocked")).filter(
        F.isnotnull("blocked")
    )


def _match_mined_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are all in its ``present`` column, using an inverted index.

    A rule is indexed only under its ``rarest`` token, since a row without that token cannot match it.
    """
    index = rules.groupBy(F.col("rarest").alias("token")).agg(
        F.collect_list(F.struct("*")).alias("postings")
    )
    joined_df = attach(
        df.withColumn("token", F.explode("present")), index, "token", "inner"
    )
    matches = F.filter(
        "postings",
        lambda rule: F.forall(
            rule["tokens"], lambda tok: F.array_contains("present", tok)
        ),
    )
    return joined_df.select(*df.drop("present").columns, F.inline(matches))


def _generate_itemsets(
    baskets: DataFrame, eligible: DataFrame, max_length: int
) -> Iterator[DataFrame]:
    """Yield the sorted itemsets of each basket's ``eligible`` tokens, for each length from 2 to ``max_length``."""
    items = baskets.select(
        F.md5("url").alias("basket"), F.explode("present").alias("token")
    )
    pruned = (
        attach(items, eligible, "token", "inner")
        .groupBy("basket")
        .agg(F.collect_list("token").alias("present"))
    )
    itemsets = pruned.select(
        "present",
        F.explode(F.transform("present", lambda tok: F.array(tok))).alias("tokens"),
    )
    for _ in range(2, max_length + 1):
        suffix = F.explode(
            F.filter("present", lambda tok: tok > F.element_at("tokens", -1))
        )
        itemsets = itemsets.withColumn("token", suffix).withColumn(
            "tokens", F.array_append("tokens", F.col("token"))
        )
        yield itemsets.select("tokens")


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine blocking rules ``(tokens, confidence, support, rarest)`` from all of ``labelled_urls (url, blocked)``.

    FP-growth enumerates itemsets of every length, which is too expensive for very long URLs, so their short
    itemsets are counted directly. A globally frequent itemset is frequent in at least one of the two partitions
    (Savasere, Omiecinski and Navathe, 1995), and all candidates are then evaluated against all URLs.

    URLs are deduplicated and count as blocked if any of their rows is blocked; rows with a null are ignored.
    A rule whose tokens are a superset of another's is pruned. The result is empty if too few URLs are blocked.
    """
    examples = labelled_urls.select(
        F.col("url").cast("string"), F.col("blocked").cast("boolean")
    ).dropna()
    deduped_df = examples.groupBy("url").agg(F.max("blocked").alias("blocked"))
    baskets = scratch.materialize(deduped_df.withColumn("present", tokens("url")))
    is_long = F.col("blocked") & (F.size("present") > _FP_GROWTH_MAX_TOKENS)
    num_urls, num_blocked, num_long = baskets.agg(
        F.count("*"), F.count_if("blocked"), F.count_if(is_long)
    ).first()
    min_hits = max(
        1, config.min_urls, math.ceil(Fraction(str(config.min_support)) * num_urls)
    )
    if num_blocked < min_hits:
        return empty_frame(labelled_urls.sparkSession, StructType.fromDDL(_RULE_SCHEMA))
    min_freq = (min_hits - 0.5) / num_blocked
    aggs = [F.count("*").alias("urls"), F.count_if("blocked").alias("hits")]
    confidence = F.col("hits") / F.col("urls")
    is_frequent = F.col("hits") >= min_hits
    occurrences = baskets.select(F.explode("present").alias("token"), "blocked")
    freq_tokens = scratch.materialize(
        occurrences.groupBy("token").agg(*aggs).filter(is_frequent)
    )

    model = FPGrowth(itemsCol="present", minSupport=min_freq).fit(
        baskets.filter(F.col("blocked") & ~is_long)
    )
    itemsets = [
        model.freqItemsets.select(F.sort_array("items").alias("tokens")).filter(
            F.size("tokens") <= config.rule_tokens
        ),
        freq_tokens.select(F.array("token").alias("tokens")),
    ]
    if num_long:
        # Skip tokens that are already rules on their own, since any longer rule containing them is redundant.
        eligible = freq_tokens.filter(confidence < config.min_confidence).select(
            "token"
        )
        for level in _generate_itemsets(
            baskets.filter(is_long), eligible, config.rule_tokens
        ):
            itemsets.append(
                level.groupBy("tokens")
                .count()
                .filter(F.col("count") >= min_freq * num_long)
                .drop("count")
            )
    items = attach(
        union_all(itemsets).withColumn("token", F.explode("tokens")),
        freq_tokens,
        "token",
        "inner",
    )
    candidates = items.groupBy("tokens").agg(
        F.min(F.struct("urls", "token"))["token"].alias("rarest")
    )

    candidate_stats = (
        _match_mined_rules(baskets.drop("url"), candidates)
        .groupBy("tokens", "rarest")
        .agg(*aggs)
    )
    accepted_df = candidate_stats.filter(
        is_frequent & (confidence >= config.min_confidence)
    )
    rules = scratch.materialize(
        accepted_df.select(
            "tokens",
            confidence.alias("confidence"),
            (F.col("hits") / num_urls).alias("support"),
            "rarest",
        )
    )
    implied = _match_mined_rules(
        rules.select(F.col("tokens").alias("narrow"), F.col("tokens").alias("present")),
        rules,
    )
    redundant_rules = implied.filter(F.col("tokens") != F.col("narrow")).select(
        F.col("narrow").alias("tokens")
    )
    return scratch.materialize(rules.join(redundant_rules, "tokens", "left_anti"))


def match(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return the best mined rule for each distinct ``url`` that matches one, as ``(url, tokens, confidence)``.

    Rules are ranked by descending confidence, then descending support, then ascending tokens.
    """
    matches = _match_mined_rules(
        urls.select("url", tokens("url").alias("present")), mined_rules
    )
    best_matches = keep_first(
        matches, ["url"], [F.desc("confidence"), F.desc("support"), "tokens"]
    )
    return best_matches.select("url", "tokens", "confidence")


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Assign a ``verdict`` to each row's ``url``. Listed rules take precedence; otherwise any mined rule match blocks.

    Adds or replaces ``host``, ``path``, ``rule`` (the listed rule, e.g. ``example.org/es/``), ``verdict``,
    ``mined_rule`` and ``confidence``; the last two are set only when a mined rule determined the verdict. A URL that
    is null or has no ``://`` gets an empty host and path and is allowed. Duplicate rows are preserved and get the
    same verdict.
    """
    join_key, mined_col, listed_col = (
        unique_column_name(pages, name) for name in ("url", "learned", "fitting")
    )
    parsed_df = pages.withColumns(
        {"host": host("url"), "path": path("url"), join_key: coalesce_to_empty("url")}
    )
    checked_df = parsed_df.withColumn(
        listed_col, _match_listed_rule(F.col("host"), F.col("path"), listed_rules)
    )
    matches = match(checked_df.filter(F.isnull(listed_col)), mined_rules)
    lookup = matches.select(
        coalesce_to_empty("url").alias(join_key),
        F.struct("tokens", "confidence").alias(mined_col),
    )
    result_struct = F.struct(
        F.col(listed_col)["rule"].alias("rule"),
        F.coalesce(
            F.col(listed_col)["verdict"],
            F.when(F.isnull(mined_col), ALLOW).otherwise(BLOCK),
        ).alias("verdict"),
        F.array_join(F.col(mined_col)["tokens"], " ").alias("mined_rule"),
        F.col(mined_col)["confidence"].alias("confidence"),
    )
    return with_struct_fields(attach(checked_df, lookup, join_key), result_struct).drop(
        join_key, mined_col, listed_col
    )
