"""Extract URL components with built-in column expressions that never fail or return null."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.llm.frames import coalesce_to_empty


def host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    raw_host = F.regexp_extract(coalesce_to_empty(url_col), "://([^/?#]*)", 1)
    return F.translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)


def path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(coalesce_to_empty(url_col), "://[^/?#]*([^?#]*)", 1)


def tokens(url_col: str) -> Column:
    """The distinct lower-cased runs of letters and digits, each prefixed by its part: ``host:example``."""

    def tokenize(prefix: str, component: Column) -> Column:
        matches = F.regexp_extract_all(F.lower(component), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(matches, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    query = F.regexp_extract(coalesce_to_empty(url_col), r"://[^?#]*\??([^#]*)", 1)
    return F.array_distinct(
        F.concat(
            tokenize("host", host(url_col)),
            tokenize("path", path(url_col)),
            tokenize("query", query),
        )
    )
