"""Tests for license detection. All copyright holders are fictitious."""

from __future__ import annotations

import textwrap
from collections import defaultdict
from importlib.resources import files

import pytest

from ledgerlake.llm import known_licenses, licenses, queries
from tests.llm import corpus
from tests.support import assert_same_rows, make_df, collect_tuples

MIT, BSD = (
    (files("ledgerlake.llm") / "license_texts" / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause")
)
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": known_licenses.ALL_RIGHTS_RESERVED,
}


@pytest.fixture(scope="module")
def catalogue(spark):
    return licenses.built_in_catalogue(spark)


def test_lists_license_notices_for_every_document(spark, folder):
    expected = {
        doc_id: sorted(
            {NOTICES[line] for line in (text or "").split("\n") if line in NOTICES}
        )
        for doc_id, text in corpus.column(folder, "documents", "text").items()
    }
    assert sorted(
        collect_tuples(queries.license_scan(spark, folder).select("doc_id", "licenses"))
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    "respell",
    [
        pytest.param(str.upper, id="case"),
        pytest.param(
            lambda text: text.replace('"', "“")
            .replace(",", " ;")
            .replace("\n", "\r\n"),
            id="punctuation",
        ),
        pytest.param(
            lambda text: f"Copyright (c) 2001 Nobody\n© Someone\nAll rights reserved.\n{text}",
            id="holders",
        ),
        pytest.param(
            lambda text: text.replace("sublicense", "sub-licence").replace(
                "HOLDER", "OWNER"
            ),
            id="spelling",
        ),
        pytest.param(
            lambda text: textwrap.indent(text.replace(" and ", " & "), " * "),
            id="comment",
        ),
    ],
)
def test_equivalent_texts_have_same_digest(respell):
    for text in (MIT, BSD):
        assert licenses.canonical_digest(respell(text)) == licenses.canonical_digest(
            text
        )


def test_digest_ignores_line_wrapping():
    wrapped = [
        textwrap.fill(BSD, width, break_long_words=False) for width in range(1, 100)
    ]
    assert set(map(licenses.canonical_digest, wrapped)) == {
        licenses.canonical_digest(BSD)
    }


def test_canonical_form_is_compatible_with_stored_digests():
    sample = " ".join([MIT, *licenses.EQUIVALENT_WORDS])
    assert licenses.canonical_digest(sample) == "767de908b6ce758f742392621ee1615e"


def test_distinct_licenses_have_distinct_digests():
    names_by_digest = defaultdict(set)
    for name, text in known_licenses.iter_license_texts():
        names_by_digest[licenses.canonical_digest(text)].add(name)
    assert max(map(len, names_by_digest.values())) == 1


def test_matches_only_complete_license_texts_and_notices(spark, catalogue):
    expected = {
        f"MIT License\n\nCopyright 2020 A. Nobody\n\n{MIT}": (True, "MIT"),
        MIT.replace("is hereby granted", "is not granted"): (False, None),
        "It was never released under the MIT License.": (False, None),
        "Copyright 2020 A. Nobody": (False, None),
        "A story.\nCopyright 2020 A. Nobody. All rights reserved.": (
            False,
            known_licenses.ALL_RIGHTS_RESERVED,
        ),
        "License: MIT\nLicense: ISC": (False, "ISC"),
        None: (False, None),
    }
    docs_df = corpus.with_conflicting_columns(
        make_df(spark, corpus.TEXT_SCHEMA, list(enumerate(expected)) * 2)
    )
    result_df = licenses.scan(docs_df, catalogue).select(
        "doc_id", "is_license", "license"
    )
    assert_same_rows(
        result_df,
        [(doc_id, *result) for doc_id, result in enumerate(expected.values())],
    )


def test_finds_spans_for_custom_and_built_in_licenses(spark, catalogue):
    custom_licenses_df = make_df(
        spark,
        "license string, text string",
        [("House", "Do as you\nplease."), ("Void", None)],
    )
    text = "😀 story\n\n# DO AS\n# YOU PLEASE\n\nmore\nSPDX-License-Identifier: GPL-2.0\nthe end"
    docs_df = make_df(spark, corpus.TEXT_SCHEMA, [(1, text), (2, "")])
    spans_df = licenses.find_spans(
        docs_df, catalogue.union(licenses.build_catalogue(custom_licenses_df))
    )
    assert_same_rows(
        [
            (name, scope, text[start:end])
            for _, name, scope, start, end in collect_tuples(spans_df)
        ],
        [
            ("House", "paragraph", "# DO AS\n# YOU PLEASE"),
            ("GPL-2.0", "line", "SPDX-License-Identifier: GPL-2.0"),
        ],
    )
