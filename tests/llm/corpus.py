"""Small corpus tables covering the edge cases their schemas allow. All texts and pages are synthetic test data."""

from __future__ import annotations

import random
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
TEXT_SCHEMA = "doc_id long, text string"
INSULTS = ("blorgnut", "snarfwit", "grubble")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "three\nshort\r\nlines",
    "a b c d",
    "x" * 30_000,
    "la " * 40_000,
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}em\N{NEXT LINE}next\x1cfile\x00null\N{ZERO WIDTH SPACE}zero",
    "ÉTÉ İstanbul ΟΔΟΣ Straße ǅ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} ½²٣ 😀👍🏽 中文文本",
    "it's <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> 'll'd 12.5% #*$%&|<>",
    "same line\nsame line\n same line\n\n\n \n \nsame line\r\nsame line",
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://",
    "http://org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/A",
    "http://notexample.org/es/",
    "http://example.org/en/12?x#y",
    "http://example.org/ES/",
    "http://a.com?/de/",
    "http://a.com#/de/",
    "http://a.com:80/de/",
    "http://Ü.com/de/\nx",
    "a?b://c.com/fr/://d.org/",
    "http://xcom/fr/",
    "http://a.com/de/" + "/".join(map(str, range(5_000))),
]
EDGE_CASE_PAGES = [
    None,
    "",
    "plain text",
    "<",
    "<p",
    "<!-- open",
    "<script>open",
    "</p></div></article>",
    "<div>" * 20_000 + "deep",
    "<p>" + "long " * 100_000,
    "<a href='" * 5_000,
    "<p>&#" + "9" * 5_000 + ";&#xD800;&#0;&bogus;",
]


def generate_prose(rng: random.Random, word_count: int) -> str:
    """Generate sentences of random pseudo-words, a few sentences per line."""
    syllables = [consonant + vowel for consonant in "bdklmnprstv" for vowel in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 2))) for _ in range(word_count)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def generate_nav_text(rng: random.Random, word_count: int) -> str:
    """Generate text that resembles site navigation boilerplate."""
    return generate_prose(rng, word_count).replace(
        " ", rng.choice([" | ", " >> ", "*** "])
    )


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate rows for every corpus table. A third of the documents have the same text, and most share one source."""
    rng = random.Random(0)
    clean = [generate_prose(rng, rng.randint(20, 90)) for _ in range(200)]
    toxic = [
        f"{generate_prose(rng, 20)} {rng.choice(INSULTS)} {generate_prose(rng, 20)}"
        for _ in range(80)
    ]
    low_quality = [generate_nav_text(rng, 40) for _ in range(60)]
    base_text = generate_prose(rng, 1_500)
    texts = [
        *clean,
        *toxic,
        *low_quality,
        *EDGE_CASE_TEXTS,
        *[clean[0]] * 200,
        *[f"{base_text} {suffix}" for suffix in range(10)],
    ]
    sources = [None, "", "rare", *["web"] * 7]
    labels = (
        [(1, 0)] * len(clean)
        + [(1, 1)] * len(toxic)
        + [(0, 0)] * len(low_quality)
        + [(None, None), (0, 1), (7, 7)]
    )
    vectors = (
        [[rng.randint(-3, 3) / 64 for _ in range(9)] for _ in range(150)]
        + [[0.5] * 9] * 80
        + [[0.0] * 9] * 30
    )
    vectors += [
        None,
        *([0.1] * 8 + [invalid_value] for invalid_value in (None, nan, inf, -inf)),
    ] * 9
    rng.shuffle(vectors)
    return {
        "documents": [
            (doc_id, text, rng.choice([None, "xx"]), rng.choice(sources))
            for doc_id, text in enumerate(texts)
        ],
        "labels": [(doc_id, *label) for doc_id, label in enumerate(labels)]
        + [(-1, 1, 1)],
        "pages": [
            (page_id, url, EDGE_CASE_PAGES[page_id % len(EDGE_CASE_PAGES)])
            for page_id, url in enumerate(EDGE_CASE_URLS * 2)
        ],
        "embeddings": list(enumerate(vectors, start=-60)),
    }


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir``. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def column(data_dir: str, table: str, name: str) -> dict:
    """Read one column of a table into a dict keyed by id."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[name].to_pylist()))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names collide with the operators' output and temporary columns."""
    output_names = "score kept n_words n_tokens fingerprint component_id copy shuffle_key size rate rank host rule verdict"
    temp_names = "score measures fields rank key table count first copy order url learned fitting host tree origin"
    extra_cols = {
        name: F.lit(name)
        for name in [
            *output_names.split(),
            *(f"_{name}" for name in temp_names.split()),
            "a.b c",
        ]
    }
    return df.withColumns(extra_cols).withColumn(
        "tokens", F.create_map(F.lit("a"), F.lit(1))
    )
