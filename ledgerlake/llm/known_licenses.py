"""Built-in license texts, headers and notices for the license scan, keyed by SPDX identifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Canonical digests of the official full texts of licenses that are too long to bundle.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "ac57946e719397a5a088006d13ad2b64"),
    ("Apache-2.0", "e6a10242b45f1a03dc93cd93c2632426"),  # without its appendix
    ("CC0-1.0", "0310420cafae28a24499566cdd8c3932"),
    ("GFDL-1.3", "6369048252966d9c52d961ffcebbe60d"),
    ("GPL-2.0", "5b6f880b57fc136d6261ec95c217e439"),
    ("GPL-3.0", "02b8d636f3e3ce8cd6e6e82f821285e3"),
    ("LGPL-2.1", "54bdedd6703e7086930dcbfd13547760"),
    ("LGPL-3.0", "ee8d01004cc90b302b8270c4f05bb908"),
    ("MPL-2.0", "ec81f0db7ef2212fbe615b3e3fb8855a"),
)

# Names used to refer to each license in notices.
_LICENSE_ALIASES = {
    "0BSD": ("0BSD", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD"),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
    "ISC": ("ISC",),
    "MIT": ("MIT",),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib",),
}
# Versioned licenses as (abbreviation, full name, versions).
_VERSIONED_LICENSES = (
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("Apache", "Apache License", ("1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
)
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# The parts of a one-line notice, as in "This work is / licensed under / the MIT License".
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "Text is",
)
_GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_CITATION_TEMPLATES = ("{}", "the {}", "the {} License", "a {} License")
_LABEL_TEMPLATES = ("License: {}", "SPDX-License-Identifier: {}")
_TITLE_TEMPLATES = ("", "{0} License", "The {0} License", "The {0} License ({0})")


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for spdx_id, aliases in _LICENSE_ALIASES.items():
        yield from ((spdx_id, name) for name in aliases)
    for short_name, full_name, versions in _VERSIONED_LICENSES:
        for version, name, version_prefix in product(
            versions, (short_name, full_name), ("", "v", "version")
        ):
            for version_number in {version, version.removesuffix(".0")}:
                yield f"{short_name}-{version}", f"{name} {version_prefix} {version_number}"
    for terms, version in product(_CREATIVE_COMMONS, ("3.0", "4.0")):
        long_name = f"Creative Commons {'-'.join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split('-'))} {version}"
        for name in (f"CC {terms} {version}", long_name, f"{long_name} International"):
            yield f"CC-{terms}-{version}", name


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(SPDX identifier, text)`` for every known variant of each license text and notice."""
    for file in (files(__package__) / "license_texts").iterdir():
        spdx_id, numbered_text = file.name.removesuffix(".txt"), file.read_text(
            encoding="utf-8"
        )
        bulleted_text = re.sub(r"(?m)^[0-9]\. ", "* ", numbered_text)
        for title, body in product(_TITLE_TEMPLATES, (numbered_text, bulleted_text)):
            yield spdx_id, f"{title.format(spdx_id)}\n{body}"
    for spdx_id, name in _iter_license_names():
        for subject, grant, citation in product(
            _NOTICE_SUBJECTS, _GRANT_PHRASES, _CITATION_TEMPLATES
        ):
            yield spdx_id, f"{subject} {grant} {citation.format(name)}"
        yield from ((spdx_id, label.format(name)) for label in _LABEL_TEMPLATES)
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
