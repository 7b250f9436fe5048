"""Licence sentence patterns and the rules that map sentence sequences to licences.

Patterns are regular expressions over normalised sentences: lower case, American spelling, and
single spaces in place of all punctuation except the dots in version numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

PROPRIETARY = "proprietary"
RESTRICTED = "restricted"
UNKNOWN = "unknown"
COPYLEFT = "copyleft"
PERMISSIVE = "permissive"
PUBLIC_DOMAIN = "public_domain"
# Ordered from most to least restrictive.
CATEGORIES = (PROPRIETARY, RESTRICTED, COPYLEFT, PERMISSIVE, PUBLIC_DOMAIN)


class SentencePattern(NamedTuple):
    """A named regex. Each sentence gets the ``identifier`` of the first matching ``pattern``."""

    identifier: str
    pattern: str


class LicenceRule(NamedTuple):
    """A rule matching a ``sequence`` of consecutive sentence ids; a ``?`` suffix means optional."""

    licence: str
    category: str
    sequence: str


_GRANT = (
    r"(?:(?:licensed|released|distributed|published|available|provided|covered|modify it|offered)"
    r" (?:to you )?(?:under|by)|subject to|governed by|license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_VERSION = "(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_OR_LATER = "(?: of the license)? or (?:at your option )?(?:any )?later"


def _build_version_pattern(name_pattern: str, version: str) -> str:
    number_pattern = (
        version.replace(".0", "(?:[.]0)?") if version.endswith(".0") else version
    )
    return rf"(?:{name_pattern}){_VERSION}{number_pattern}(?![.0-9])"


def _generate_gnu_patterns() -> Iterator[tuple[str, str, str]]:
    families = {
        "AGPL": ("affero general public license|agpl", ["3.0"]),
        "LGPL": (
            "(?:lesser|library) general public license|lgpl",
            ["2.0", "2.1", "3.0"],
        ),
        "GPL": ("general public license|gpl", ["2.0", "3.0"]),
        "GFDL": ("free documentation license|g?fdl", ["1.2", "1.3"]),
    }
    for family, (pattern, versions) in families.items():
        pattern = f"(?:gnu )?(?:{pattern})(?: {family.lower()})?"
        for version in versions:
            yield f"{family}-{version}-or-later", COPYLEFT, _build_version_pattern(
                pattern, version
            ) + _OR_LATER
            yield f"{family}-{version}", COPYLEFT, _build_version_pattern(
                pattern, version
            )
        yield family, COPYLEFT, pattern


def _generate_cc_patterns() -> Iterator[tuple[str, str, str]]:
    term_patterns = {
        "NC": "(?:nc|non ?commercial)",
        "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
        "SA": "(?:sa|share ?alike)",
    }
    for terms in (["NC", "ND"], ["NC", "SA"], ["NC"], ["ND"], ["SA"], []):
        family = "-".join(["CC-BY", *terms])
        pattern = " ".join(
            [
                "(?:cc|creative commons) (?:by|attribution)",
                *map(term_patterns.get, terms),
            ]
        )
        category = {"": PERMISSIVE, "SA": COPYLEFT}.get("".join(terms), RESTRICTED)
        for version in ("4.0", "3.0", "2.0"):
            yield f"{family}-{version}", category, _build_version_pattern(
                pattern, version
            )
        yield family, category, pattern


# Licences that a single sentence can grant by name, as (SPDX identifier, category, name pattern).
_NAMED_LICENCES = (
    *_generate_gnu_patterns(),
    *_generate_cc_patterns(),
    ("CC0-1.0", PUBLIC_DOMAIN, "cc0|creative commons (?:zero|cc0)"),
    ("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    ("Apache-2.0", PERMISSIVE, _build_version_pattern("apache(?: software)?", "2.0")),
    ("MPL-2.0", COPYLEFT, _build_version_pattern("mozilla public|mpl", "2.0")),
    ("EPL-2.0", COPYLEFT, _build_version_pattern("eclipse public|epl", "2.0")),
    ("EPL-1.0", COPYLEFT, _build_version_pattern("eclipse public|epl", "1.0")),
    ("BSD-3-Clause", PERMISSIVE, "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    ("BSD-2-Clause", PERMISSIVE, "bsd 2 clause|(?:2 clause|simplified) bsd"),
    ("BSD", PERMISSIVE, "bsd"),
    ("MIT", PERMISSIVE, "mit(?: style)?(?: license|$)"),
    ("ISC", PERMISSIVE, "isc(?: license|$)"),
)

# Apart from the named grants, these are distinctive phrases from the standard licence texts.
SENTENCES = (
    SentencePattern(
        "Denial", r"\b(?:not|never|no longer)(?: been)? (?:licensed|released) under"
    ),
    *(
        SentencePattern(f"Grant:{licence}", rf"{_GRANT}(?:{pattern})\b")
        for licence, _, pattern in _NAMED_LICENCES
    ),
    SentencePattern(
        "MitPermission", "permission is hereby granted free of charge to any person"
    ),
    SentencePattern(
        "MitNotice", "this permission notice shall be included in all copies"
    ),
    SentencePattern(
        "IscPermission",
        "permission to use copy modify and(?: or)? distribute this software",
    ),
    SentencePattern("BsdPreamble", "redistribution and use in source and binary forms"),
    SentencePattern("BsdSource", "redistributions of source code must retain"),
    SentencePattern("BsdBinary", "redistributions in binary form must reproduce"),
    SentencePattern("BsdAdvertising", "all advertising materials mentioning features"),
    SentencePattern("BsdEndorsement", "be used to endorse or promote products"),
    SentencePattern(
        "Unencumbered", "free and unencumbered software released into the public domain"
    ),
    SentencePattern(
        "Waiver",
        "(?:released|dedicated|placed|work is) (?:in|into|to) the public domain",
    ),
    SentencePattern("AsIs", "(?:provided|distributed) (?:by .{1,80} |on an )?as is"),
    SentencePattern("NoWarranty", "without any warranty"),
    SentencePattern("NoLiability", "in no event (?:shall|will) .{1,120} liable"),
    SentencePattern(
        "SeeLicense", "(?:(?:obtain|received) a copy of|^see) the .{0,40}license"
    ),
    SentencePattern(
        "NoCopying",
        "(?:may not|no part .{1,80} may) be (?:reproduced|copied|redistributed)",
    ),
    SentencePattern("AllRightsReserved", "all rights reserved"),
    SentencePattern(
        "Copyright",
        r"^copyright (?:copyright |c )?[0-9]{4}|^copyright (?:copyright|c|by) ",
    ),
)

_BSD = "BsdPreamble BsdSource BsdBinary"

# A rule consumes the sentences it matches, so longer sequences must precede their prefixes.
RULES = (
    LicenceRule("BSD-4-Clause", PERMISSIVE, f"{_BSD} BsdAdvertising BsdEndorsement"),
    LicenceRule("BSD-3-Clause", PERMISSIVE, f"{_BSD} BsdEndorsement"),
    LicenceRule("BSD-2-Clause", PERMISSIVE, _BSD),
    LicenceRule("MIT", PERMISSIVE, "MitPermission MitNotice AsIs? NoLiability?"),
    LicenceRule("MIT-0", PERMISSIVE, "MitPermission AsIs NoLiability?"),
    LicenceRule("ISC", PERMISSIVE, "IscPermission AsIs NoLiability?"),
    LicenceRule("Unlicense", PUBLIC_DOMAIN, "Unencumbered"),
    *(
        LicenceRule(licence, category, f"Grant:{licence}")
        for licence, category, _ in _NAMED_LICENCES
    ),
    LicenceRule("Public-Domain", PUBLIC_DOMAIN, "Waiver"),
)

# Applied only if no rule above matches, as open licences often start with "all rights reserved" too.
FALLBACK_RULES = (
    LicenceRule(
        "All-Rights-Reserved", PROPRIETARY, "Copyright? AllRightsReserved NoCopying?"
    ),
    LicenceRule("All-Rights-Reserved", PROPRIETARY, "NoCopying"),
)

# Word stems that mark a sentence as licence-related, even if it matches no known pattern. Stems
# that are also common in other contexts map to a regex for their legal usage.
LEGAL_STEMS = {
    **dict.fromkeys(
        ["licen", "copyright", "©", "permission", "redistribut", "warrant"]
    ),
    "reserved": r"rights\W+reserved",
    "liable": r"\bliable",
    "domain": r"public\W+domain",
    "reproduced": r"be\W+reproduced",
    "copied": r"be\W+copied",
    "advertising": r"advertising\W+materials",
    "commons": r"creative\W+commons",
    "gpl": r"\b[al]?gpl",
    "fdl": r"\bg?fdl",
    "mpl": r"\bmpl(?:\b|v?\d)",
    "epl": r"\bepl(?:\b|v?\d)",
    "cc": r"\bcc(?:\W+by|0)",
    "under": r"under\W+(?:the\W+)?(?:apache|bsd|cc0?|gnu|isc|mit|[al]?gpl|g?fdl|[em]pl)(?:\b|v\d)",
}

# Every pattern in SENTENCES requires one of these keywords or a legal stem that has no regex.
# Sentences containing neither can therefore be filtered out without missing a match.
SENTENCE_WORDS = tuple(
    """released distributed published available provided covered modify offered subject governed
    advertising endorse domain liable reproduced copied reserved""".split()
)
