"""Licence detection by canonical digest.

Text is normalized along the lines of the SPDX matching guidelines: case, whitespace, punctuation and copyright
lines are ignored, and equivalent spellings map to one form. The digest of the normalized text is then
hash-joined to the digests of known licences. Matching applies to whole documents, paragraphs and lines, never
to arbitrary substrings. Paragraph and line matches detect licence headers and one-line notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import known_licenses, workers
from ledgerlake.llm.frames import attach, coalesce_to_empty
from ledgerlake.operators.frames import create_report_frame

DOCUMENT = "document"
PARAGRAPH = "paragraph"
LINE = "line"

# Equivalent spellings and terms in licence text. Words are joined without spaces, so hyphens need no entry.
EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "sublicence": "sublicense",
    "whilst": "while",
}

_WORD = re.compile(r"[^\W_]+|&")
# Matches a copyright holder line, but not a wrapped line that happens to start with "copyright notice".
_COPYRIGHT_LINE = re.compile(
    r"\W{0,40}?(?:copyright\b[\s:]*(?:\(c\)|©|[0-9]{4}|[\[<{])|©|\(c\)\s*[0-9]{4})"
)
_RIGHTS_RESERVED_TEXT = "allrightsreserved"
_SPANS_SCHEMA = "array<struct<scope:string,start:long,end:long,digest:string>>"


class _Line(NamedTuple):
    start: int
    end: int
    canonical: str
    has_words: bool


def _parse_lines(text: str) -> Iterator[_Line]:
    start = 0
    for line in text.split("\n"):
        casefolded = line.casefold()
        words = _WORD.findall(casefolded)
        canonical = "".join(map(EQUIVALENT_WORDS.get, words, words))
        if _COPYRIGHT_LINE.match(casefolded):
            canonical = (
                _RIGHTS_RESERVED_TEXT if _RIGHTS_RESERVED_TEXT in canonical else ""
            )
        yield _Line(start, start + len(line), canonical, bool(words))
        start += len(line) + 1


def _hash_lines(lines: list[_Line]) -> str:
    """Hash the normalized lines, ignoring "All rights reserved" lines unless there is no other text."""
    body = "".join(
        line.canonical for line in lines if line.canonical != _RIGHTS_RESERVED_TEXT
    )
    canonical = body or max(line.canonical for line in lines)
    return blake2b(canonical.encode(), digest_size=16).hexdigest()


def canonical_digest(text: str) -> str:
    """Return a 32-character hex digest of a licence text, ignoring formatting and spelling variants."""
    return _hash_lines(list(_parse_lines(text)))


def _extract_candidate_spans(text: bytes) -> list[tuple[str, int, int, str]]:
    """Return document, paragraph and line spans, skipping any with the same digest as its parent span."""
    lines = list(_parse_lines(text.decode(errors="replace")))
    doc_digest = _hash_lines(lines)
    spans = [(DOCUMENT, 0, lines[-1].end, doc_digest)]
    for has_words, line_group in groupby(lines, lambda line: line.has_words):
        if has_words:
            paragraph = list(line_group)
            if (paragraph_digest := _hash_lines(paragraph)) != doc_digest:
                spans.append(
                    (PARAGRAPH, paragraph[0].start, paragraph[-1].end, paragraph_digest)
                )
            spans += [
                (LINE, line.start, line.end, digest)
                for line in paragraph
                if (digest := _hash_lines([line])) != paragraph_digest
            ]
    return spans


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``(license, digest)`` for common licences, their standard headers and one-line notices."""
    digests = [
        (name, canonical_digest(text))
        for name, text in known_licenses.iter_license_texts()
    ]
    return create_report_frame(
        spark,
        [*digests, *known_licenses.LONG_TEXT_DIGESTS],
        "license string, digest string",
    )


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Build a ``(license, digest)`` catalogue from ``(license, text)`` rows to supplement the built-in one."""
    digest = workers.apply_udf(
        texts.sparkSession, canonical_digest, "string", coalesce_to_empty("text")
    )
    return texts.select("license", digest.alias("digest"))


def _join_spans_to_catalogue(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left-join candidate spans to the catalogue on digest, using the first licence by name if several match."""
    non_empty_entries = catalogue.filter(F.col("digest") != canonical_digest(""))
    license_lookup = non_empty_entries.groupBy("digest").agg(
        F.min("license").alias("license")
    )
    spans = docs.select(
        "doc_id",
        workers.apply_udf(
            docs.sparkSession,
            _extract_candidate_spans,
            _SPANS_SCHEMA,
            workers.to_utf8("text"),
        ),
    )
    return attach(
        spans.toDF("doc_id", "units").select("doc_id", F.inline("units")),
        license_lookup,
        "digest",
    )


def find_spans(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return licence matches as ``(doc_id, license, scope, start, end)``.

    Offsets are zero-based code point positions, and ``end`` is exclusive.
    """
    matches = _join_spans_to_catalogue(docs, catalogue).filter(F.isnotnull("license"))
    return matches.select("doc_id", "license", "scope", "start", "end")


def scan(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Scan ``docs (doc_id, text)`` for licences and return one row per id. Other input columns are dropped.

    ``digest`` covers the full text, and ``is_license`` is true if the full text is a known licence.
    ``licenses`` is the sorted list of matched licences. ``license`` is the longest match, with ties broken by
    name, or null if there is none. Null or empty text matches nothing. Rows with the same id are merged and
    report their minimum digest. Only digests are shuffled, about one per document.
    """
    is_document = F.col("scope") == DOCUMENT
    is_match = F.isnotnull("license")
    match_sort_key = F.when(
        is_match,
        F.struct((F.col("start") - F.col("end")).alias("shortness"), "license"),
    )
    return (
        _join_spans_to_catalogue(docs, catalogue)
        .filter(is_document | is_match)
        .groupBy("doc_id")
        .agg(
            F.min(F.when(is_document, F.col("digest"))).alias("digest"),
            F.max(is_document & is_match).alias("is_license"),
            F.min(match_sort_key)["license"].alias("license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )
