"""Extract the main text of web pages using site style trees.

The method follows Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The
pages of a host are merged into one tree, whose nodes are the DOM paths of the site's template. Entropy measures
how much a node's presentation and content vary across pages, and branches with little variation are pruned from
each page. The merge aggregates hashes by node, so a host's pages are never collected into a single task.

Entropy cannot detect non-article content that is unique to each page, such as comments, and gives no signal for
single-page hosts. A node's importance is therefore also weighted by the semantic role declared in its markup.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.llm import addresses, workers
from ledgerlake.llm.frames import (
    attach,
    fits_broadcast,
    coalesce_to_empty,
    unique_column_name,
)
from ledgerlake.llm.markup import Element, Page, Role, TextBlock, hash_to_long

THRESHOLD = 0.3

# Nodes on at least this fraction of a host's pages are joined to all its pages; rarer nodes are joined only to
# the pages that contain them. This affects the join strategy, never the extracted text.
_COMMON_NODE_PAGE_SHARE = 0.05
# Text counts as pure boilerplate once it appears on this many pages, or on every page of a smaller site.
_MIN_TEMPLATE_PAGES = 4
# Inside article markup, boilerplate must appear on every page, and at least this many: duplicate articles are common.
_MIN_ARTICLE_TEMPLATE_PAGES = 32
# Approximate maximum size of a pool of rotating ads or teasers, and the repeats needed to detect a pool.
_POOL_TEXTS, _POOL_REPEATS = 100, 3
# Importance multiplier for text outside a declared article or main region.
_OUTSIDE_ARTICLE_WEIGHT = 0.05
_MIN_ARTICLE_CHARS = 1_500
# How much presentation entropy can compensate for repeated content.
_PRESENTATION_WEIGHT = 0.5


def _extract_node_observations(html: bytes) -> list[tuple[int, bool, int]]:
    """Return ``(path hash, is_style, value hash)`` for each node's style (its child sequence) and distinct texts."""
    page = Page(html.decode(errors="replace"))
    styles = {
        element.place: hash_to_long("/".join(element.style))
        for element in page.elements
    }
    texts = {
        (block.element.place, False, hash_to_long(block.text)) for block in page.blocks
    }
    return [
        *((path_hash, True, style_hash) for path_hash, style_hash in styles.items()),
        *texts,
    ]


def build_style_trees(pages_df: DataFrame) -> DataFrame:
    """Build a style tree per host from ``pages_df (url, html)``, with one row per node found on two or more pages.

    Returns ``(host, host_pages, place, pages, presentation, spread)``. ``presentation`` is the entropy of the
    node's styles, from 0 (all identical) to 1 (all distinct). ``spread`` is the mean entropy, in nats, of each
    distinct text's distribution over pages: 0 if each appears on one page, log n if each appears on n.

    Single-page nodes are omitted because ``extract`` treats a missing node as having no repeated content.
    """
    html_df = pages_df.select(addresses.host("url").alias("host"), "html").filter(
        F.col("host") != ""
    )
    schema = "array<struct<place:long,is_style:boolean,value:long>>"
    parsed_df = html_df.select(
        "host",
        workers.apply_udf(
            pages_df.sparkSession,
            _extract_node_observations,
            schema,
            workers.to_utf8("html"),
        ),
    )
    grouped = (
        parsed_df.toDF("host", "seen")
        .select("host", F.inline("seen"))
        .groupBy("host", "place", "is_style", "value")
    )
    style_pages = F.when(F.col("is_style"), F.col("count"))
    text_pages = F.when(~F.col("is_style"), F.col("count"))
    # Decimal sums are independent of row order, which keeps results at the threshold deterministic.
    decimal_type = "decimal(28,9)"
    nodes_df = (
        grouped.count()
        .groupBy("host", "place")
        .agg(
            F.sum(style_pages).alias("pages"),
            F.sum((style_pages * F.log(style_pages)).cast(decimal_type))
            .cast("double")
            .alias("concentration"),
            F.coalesce(
                F.avg(F.log(text_pages).cast(decimal_type)).cast("double"), F.lit(0.0)
            ).alias("spread"),
        )
        .filter(F.col("pages") > 1)
    )
    page_counts_df = html_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    style_entropy = F.greatest(
        1 - F.col("concentration") / (F.col("pages") * F.log("pages")), F.lit(0.0)
    )
    joined_df = attach(scratch.materialize(nodes_df), page_counts_df, "host", "inner")
    return joined_df.select(
        "host",
        "host_pages",
        "place",
        "pages",
        style_entropy.alias("presentation"),
        "spread",
    )


def _score_content_importance(
    blocks: list[TextBlock], text_entropy: dict[int, float], host_pages: int
) -> list[float]:
    """Score each block from 0 to 1 by how much the text at its DOM path varies, weighted by its semantic role."""
    semantic_blocks = [
        block for block in blocks if block.element.role is not Role.PLAIN
    ]
    # If even the most varied text appears on several pages, the page has duplicates; do not penalise that entropy.
    baseline_entropy = min(
        text_entropy.get(block.element.place, 0.0)
        for block in semantic_blocks or blocks
    )

    def score_diversity(block: TextBlock) -> float:
        excess = max(0.0, text_entropy.get(block.element.place, 0.0) - baseline_entropy)
        if block.element.role is Role.ARTICLE:
            return max(
                0.0, 1 - excess / math.log(max(host_pages, _MIN_ARTICLE_TEMPLATE_PAGES))
            )
        return max(
            0.0, 1 - excess / math.log(min(max(host_pages, 2), _MIN_TEMPLATE_PAGES))
        ) * (1 - block.link_share)

    scores = list(map(score_diversity, blocks))
    plain_mask = [block.element.role is Role.PLAIN for block in blocks]
    plain_chars = sum(
        len(block.text) * score
        for block, score in compress(zip(blocks, scores), plain_mask)
    )
    # Some sites mark up only their teasers, so skip the penalty when plain text far outweighs the marked-up text.
    if not semantic_blocks or plain_chars > _MIN_ARTICLE_CHARS + 2 * sum(
        len(block.text) for block in semantic_blocks
    ):
        return scores
    return [
        score * _OUTSIDE_ARTICLE_WEIGHT if is_plain else score
        for score, is_plain in zip(scores, plain_mask)
    ]


def _downweight_rotating_content(
    page: Page,
    scored_blocks: list[tuple[TextBlock, float]],
    text_entropy: dict[int, float],
    host_pages: int,
) -> list[tuple[TextBlock, float]]:
    """Downweight plain nodes outside the main content whose texts appear to rotate through a small pool.

    A small crawl contains few repeats from a pool: n pages sampling from k texts have a text entropy of about
    n log(2) / 2k. Only entropy above that of the main content counts, since that baseline comes from duplicate pages.
    """
    weighted_length = Counter()
    for block, importance in scored_blocks:
        weighted_length[block.element.place] += len(block.text) * importance
    main_element = max(
        (block.element for block, _ in scored_blocks),
        key=lambda element: weighted_length[element.place],
    )
    protected_elements = {main_element.container}
    for element in page.elements:
        if (
            element.parent in protected_elements
            or element.role is not Role.PLAIN
            or element.tag == "h1"
        ):
            protected_elements.add(element)
    pool_entropy = math.log(2) * max(
        host_pages / (2 * _POOL_TEXTS), _POOL_REPEATS / host_pages
    )

    def score_novelty(element: Element) -> float:
        excess = text_entropy.get(element.place, 0.0) - text_entropy.get(
            main_element.place, 0.0
        )
        return (
            1.0
            if element in protected_elements or excess <= 0
            else max(0.0, 1 - excess / pool_entropy)
        )

    return [
        (block, min(importance, score_novelty(block.element)))
        for block, importance in scored_blocks
    ]


def _find_noisy_branches(
    page: Page,
    scored_blocks: list[tuple[TextBlock, float]],
    style_entropy: dict[int, float],
    threshold: float,
) -> set[Element]:
    """Return the elements in or under a branch whose composite importance is below ``threshold``."""
    text_length = Counter()
    weighted_length = Counter()
    for block, importance in scored_blocks:
        text_length[block.element] += len(block.text)
        weighted_length[block.element] += len(block.text) * importance
    for element in reversed(page.elements[1:]):
        text_length[element.parent] += text_length[element]
        weighted_length[element.parent] += weighted_length[element]
    # Ancestors of the longest important block also contain boilerplate, so they are never pruned as a whole.
    longest_block, _ = max(
        scored_blocks, key=lambda pair: (pair[1] >= threshold, len(pair[0].text))
    )
    ancestors, element = set(), longest_block.element
    while element:
        ancestors.add(element)
        element = element.parent
    noisy = set()
    for element in page.elements:
        if text_length[element] and element not in ancestors:
            text_score = weighted_length[element] / text_length[element]
            composite = text_score + (
                1 - text_score
            ) * _PRESENTATION_WEIGHT * style_entropy.get(element.place, 1.0)
            if element.parent in noisy or composite < threshold:
                noisy.add(element)
    return noisy


def _extract_main_text(
    threshold: float, html: bytes, tree: dict | None, rare: list[dict] | None
) -> str:
    """Map a page onto its site's style tree and return the text that meets the importance threshold."""
    page = Page(html.decode(errors="replace"))
    blocks = [
        block
        for block in page.blocks
        if block.element.role not in (Role.FORM, Role.FURNITURE)
    ]
    if not blocks:
        return ""
    host_pages, nodes = (
        (tree["host_pages"], tree["common"] + (rare or [])) if tree else (1, [])
    )
    text_entropy, style_entropy = (
        {node["place"]: node[name] for node in nodes}
        for name in ("spread", "presentation")
    )
    scored_blocks = list(
        zip(blocks, _score_content_importance(blocks, text_entropy, host_pages))
    )
    scored_blocks = _downweight_rotating_content(
        page, scored_blocks, text_entropy, host_pages
    )
    noisy = _find_noisy_branches(page, scored_blocks, style_entropy, threshold)
    return "\n".join(
        block.text
        for block, score in scored_blocks
        if score >= threshold and block.element not in noisy
    )


def _extract_path_hashes(html: bytes) -> list[int]:
    return list(
        {element.place for element in Page(html.decode(errors="replace")).elements}
    )


def _attach_page_nodes(
    pages_df: DataFrame, nodes_df: DataFrame, host_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the nodes from ``nodes_df (host, place, node)`` that match each page's DOM paths.

    Pages are keyed by a hash of host and HTML, so they need no ID and duplicates are looked up only once.
    """
    page_key = unique_column_name(pages_df, "page")
    keyed_df = pages_df.withColumn(
        page_key,
        F.unhex(F.sha2(F.concat_ws("/", host_col, coalesce_to_empty("html")), 256)),
    )
    paths = workers.apply_udf(
        pages_df.sparkSession,
        _extract_path_hashes,
        "array<long>",
        workers.to_utf8("html"),
    )
    paths_df = scratch.materialize(
        keyed_df.select(page_key, host_col, paths)
        .toDF(page_key, "host", "places")
        .distinct()
    )
    node_key = F.concat_ws("/", "host", "place").alias("address")
    node_keys_df = paths_df.select(
        page_key, "host", F.explode("places").alias("place")
    ).select(page_key, node_key)
    matched_df = attach(
        node_keys_df, nodes_df.select(node_key, "node"), "address", "inner"
    )
    return attach(
        keyed_df,
        matched_df.groupBy(page_key).agg(F.collect_list("node").alias(output_col)),
        page_key,
    ).drop(page_key)


def extract(
    pages_df: DataFrame,
    trees_df: DataFrame,
    threshold: float = THRESHOLD,
    output_col: str = "text",
) -> DataFrame:
    """Add the main text to each row of ``pages_df (url, html)`` as ``output_col``, replacing it if it exists.

    ``trees_df`` comes from ``build_style_trees``, run on these pages or an earlier crawl. A text block is dropped if
    its content importance, or the composite importance of an enclosing branch, is below ``threshold``. In the
    remaining text, character references are decoded, whitespace is collapsed, and blocks are joined with newlines.

    A null or empty page yields an empty string, and malformed HTML is parsed on a best-effort basis. A page with no
    host, or whose host has no tree, is scored on its markup alone. Duplicate rows are kept and get the same text.

    No row holds a whole tree. Each page is joined to the rare nodes at its own DOM paths and to its host's common
    nodes, which number at most ``1 / _COMMON_NODE_PAGE_SHARE`` times the host's mean node count per page.
    """
    host_col, tree, rare = (
        unique_column_name(pages_df, label) for label in ("host", "tree", "rare")
    )
    nodes_df = trees_df.withColumn("node", F.struct("place", "presentation", "spread"))
    is_rare = F.col("pages") < _COMMON_NODE_PAGE_SHARE * F.col("host_pages")
    keyed_df = pages_df.withColumn(host_col, addresses.host("url"))
    rare_df = nodes_df.filter(is_rare)
    hosts_df = scratch.materialize(
        rare_df.select(F.col("host").alias(host_col)).distinct()
    )
    # Skip the lookup for hosts without rare nodes, unless filtering them out would require shuffling the pages.
    if fits_broadcast(hosts_df):
        matched_df, unmatched_df = (
            keyed_df.join(F.broadcast(hosts_df), host_col, how)
            for how in ("left_semi", "left_anti")
        )
        enriched_df = unmatched_df.unionByName(
            _attach_page_nodes(matched_df, rare_df, host_col, rare),
            allowMissingColumns=True,
        )
    else:
        enriched_df = _attach_page_nodes(keyed_df, rare_df, host_col, rare)
    common = F.collect_list(F.when(~is_rare, F.col("node"))).alias("common")
    sites_df = nodes_df.groupBy(F.col("host").alias(host_col)).agg(
        F.struct(F.max("host_pages").alias("host_pages"), common)
    )
    joined_df = attach(enriched_df, sites_df.toDF(host_col, tree), host_col)
    inputs = (workers.to_utf8("html"), tree, rare)
    text = workers.apply_udf(
        pages_df.sparkSession, partial(_extract_main_text, threshold), "string", *inputs
    )
    return joined_df.withColumn(output_col, text).drop(host_col, tree, rare)
