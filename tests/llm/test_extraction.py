"""Tests for HTML text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re

import pytest

from ledgerlake.llm import extraction, queries
from tests.llm import corpus
from tests.support import make_df, collect_tuples


def extract_page_texts(spark, pages):
    pages_df = make_df(
        spark,
        corpus.TABLE_SCHEMAS["pages"],
        [(page_id, *page) for page_id, page in enumerate(pages)],
    )
    pages_df = corpus.with_conflicting_columns(pages_df).withColumn(
        "text", pages_df["page_id"]
    )
    extracted_df = extraction.extract(pages_df, extraction.build_style_trees(pages_df))
    return [
        text
        for _, text in sorted(collect_tuples(extracted_df.select("page_id", "text")))
    ]


def make_nonsemantic_page(article):
    """Build an HTML page with no semantic markup identifying the article."""
    title, *paragraphs = article.split("\n")
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        "<div><div>Home News Sport Weather</div>"
        f"<div><h1>{title}</h1>{body}<div>Tell a friend about this story</div></div>"
        f"<div><div>{'Our terms apply to all that you read here. ' * 20}</div><div>Visit {len(article)}</div></div></div>"
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    pages = corpus.column(sample, "pages", "html")
    for page_id, _, text, n_chars in collect_tuples(queries.page_texts(spark, sample)):
        article = re.search("<article>(.*)</article>", pages.pop(page_id), re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1|br)>", article)
        ]
        assert (text, n_chars) == ("\n".join(filter(None, blocks)), len(text))
    assert not pages


def test_returns_text_for_every_page(spark, folder):
    extracted = collect_tuples(queries.page_texts(spark, folder))
    assert sorted(row[:2] for row in extracted) == sorted(
        corpus.column(folder, "pages", "url").items()
    )
    assert all(len(text) == n_chars for *_, text, n_chars in extracted)


@pytest.mark.parametrize("fixtures", [[], ["without_broadcasts"]], ids="-".join)
def test_removes_nonsemantic_template_by_entropy(spark, request, fixtures):
    list(map(request.getfixturevalue, fixtures))
    rng = random.Random(3)
    articles = [
        f"{corpus.generate_prose(rng, 5)}\n{corpus.generate_prose(rng, rng.randint(3, 150))}"
        for _ in range(42)
    ]
    articles += [articles[-1]] * 20
    pages = [
        (
            f"http://{'small' if i < 2 else 'large'}.test/",
            make_nonsemantic_page(article),
        )
        for i, article in enumerate(articles)
    ]
    *extracted, single_page_text = extract_page_texts(
        spark, [*pages, ("http://alone.test/", pages[0][1])]
    )
    assert extracted == articles
    assert articles[0] in single_page_text and "Home News" in single_page_text


@pytest.mark.parametrize("fixtures", [[], ["without_broadcasts"]], ids="-".join)
def test_removes_small_section_template_only_from_its_own_host(
    spark, request, fixtures
):
    list(map(request.getfixturevalue, fixtures))
    rng = random.Random(4)
    articles = [
        f"{corpus.generate_prose(rng, 5)}\n{corpus.generate_prose(rng, 40)}"
        for _ in range(300)
    ]
    section_template = "<section><div>Pinned on the wall</div><div><p>{}</div><div>Printed by the club</div></section>"
    templates = [section_template] * 10 + ["<div>Home News</div><div><p>{}</div>"] * 290
    pages = [
        ("http://a.test/", template.format(article.replace("\n", "<p>")))
        for template, article in zip(templates, articles)
    ]
    extra_pages = [
        pages[0],
        ("http://a.test/", None),
        ("http://b.test/", pages[0][1]),
        (None, pages[0][1]),
    ]
    full_text = f"Pinned on the wall\n{articles[0]}\nPrinted by the club"
    assert extract_page_texts(spark, [*pages, *extra_pages]) == [
        *articles,
        articles[0],
        "",
        full_text,
        full_text,
    ]


def test_style_tree_includes_nodes_on_at_least_two_pages(spark):
    pages = ["<h1>twice</h1>"] * 2 + ["<h2>once</h2>"] + ["<p>often</p>"] * 97
    pages_df = make_df(
        spark, "url string, html string", [("http://a.test/", page) for page in pages]
    )
    assert sorted(
        collect_tuples(extraction.build_style_trees(pages_df).select("pages"))
    ) == [(2,), (97,), (100,)]


def test_removes_unmarked_rotating_ads_with_few_repeats(spark):
    rng = random.Random(5)
    ads = [f"Offer {corpus.generate_prose(rng, 6)}" for _ in range(18)]
    # Titles repeat as often as the ads, as in an article series; the unique summary is a sibling of the article body.
    articles = [
        (
            f"Title {i % 18}",
            corpus.generate_prose(rng, 8),
            corpus.generate_prose(rng, 90),
        )
        for i in range(24)
    ]
    template = "<div>{}</div><div><h1>{}</h1></div><div>{}</div><div><p>{}</div>"
    pages = [
        template.format(ads[i % 18], *article).replace("\n", "<p>")
        for i, article in enumerate(articles)
    ]
    assert extract_page_texts(
        spark, [("http://a.test/", page) for page in pages]
    ) == list(map("\n".join, articles))


def test_duplicate_articles_are_not_treated_as_rotating_boilerplate(spark):
    rng = random.Random(6)
    articles = [
        (corpus.generate_prose(rng, 8), corpus.generate_prose(rng, 90))
        for _ in range(18)
    ]
    rows = [(f"Note {i}", *articles[i % 18]) for i in range(24)]
    pages = [
        "<div>{}</div><div>{}</div><div><p>{}</div>".format(*row).replace("\n", "<p>")
        for row in rows
    ]
    assert extract_page_texts(
        spark, [("http://a.test/", page) for page in pages]
    ) == list(map("\n".join, rows))


def test_style_tree_records_style_and_text_entropy(spark):
    pages = [
        f"<div>{'<p>fixed</p>' * (1 + i % 2)}</div><h1>title {i}</h1>" for i in range(4)
    ]
    pages_df = make_df(
        spark, "url string, html string", [("http://a.test/", page) for page in pages]
    )
    nodes = collect_tuples(
        extraction.build_style_trees(pages_df).selectExpr(
            "pages", "round(presentation, 6)", "round(exp(spread), 6)"
        )
    )
    assert sorted(nodes) == [(4, 0.0, 1.0), (4, 0.0, 1.0), (4, 0.0, 4.0), (4, 0.5, 1.0)]


def test_keeps_article_duplicated_on_every_page(spark):
    pages = [
        f"<div>Offer {i}</div><article><h1>Title</h1><p>Story</p></article>"
        for i in range(100)
    ]
    assert set(
        extract_page_texts(spark, [("http://a.test/", page) for page in pages])
    ) == {"Title\nStory"}


def test_parses_html_like_a_browser_and_strips_boilerplate(spark):
    expected = {
        None: "",
        "<nav>only a menu</nav>": "",
        "1 < 2 &amp;&nbsp; 3&#x3E;2 &copy <B>bo</B>ld\r\n\ttext": "1 < 2 & 3>2 © bold text",
        "<P title='a>b'>1<p>2<br>3<ul><li>4<li>5</ul>6</p>7": "1\n2\n3\n4\n5\n6\n7",
        "<title>t</title><style>p{}</style><script>'</p>'</SCRIPT >a<!-- <p>b --><noscript>c</noscript>d": "ad",
        "<header>Site</header><div id='cookieNotice'>Accept</div><div class='has-sidebar'><p>Story</p></div>"
        "<div class='left-sidebar'><p>More</p></div><form><label>Mail</label></form><footer>End</footer>": "Story",
        "<form><article><header><h1>Title</h1></header><p>One <a href=x>link</a><span hidden>not</span></p>"
        "<div class='ad-slot'>Buy</div><p><a href=y>Two</a></p><section class=comments><article>First!</article>"
        "</section></article><aside><article>Teaser</article></aside><div>Stray</div></form>": "Title\nOne link\nTwo",
        "<div><a href=a>Home</a> <a href=b>News</a></div><table><tr><td>a<td>b<tr><td>c</table>": "a\nb\nc",
        "<div>Stray</div><main><div><a href=a>Home</a></div><h1>Title</h1><article>Story</main>": "Title\nStory",
        f"<div>{'long ' * 400}story</div><article>Teaser</article>": f"{'long ' * 400}story\nTeaser",
        "a<span hidden>x<span>y</span>z</span>b<svg><svg/><svg></svg><text>x</text></svg>c": "abc",
        "a<span hidden>x<span>y</span>b<span hidden>z</span>c<script>'<script '</script>d": "abcd",
        "<div>" * 20_000 + "deep": "deep",
        "<span hidden>" * 20_000 + "unclosed": "unclosed",
    }
    assert extract_page_texts(spark, [(None, page) for page in expected]) == list(
        expected.values()
    )
