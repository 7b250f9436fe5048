"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

_NON_DIGIT = re.compile(r"[^0-9]")
_DIGIT = re.compile(r"[0-9]")


class Mention(NamedTuple):
    """An identifier found at the span ``[start, end)``; ``value`` is its normalised form."""

    kind: str
    start: int
    end: int
    value: str


def _normalize_email(found: str) -> str | None:
    return found.lower() if "@" in found else None


def _normalize_ip(found: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return ".".join(octets) if is_valid else None


def _normalize_card(found: str) -> str | None:
    digits = _NON_DIGIT.sub("", found)
    if not 13 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])
    )
    return None if luhn_sum % 10 else digits


def _normalize_phone(found: str) -> str | None:
    digits = _NON_DIGIT.sub("", found)
    return digits if 9 <= len(digits) <= 15 else None


# Optional suffixes avoid quadratic scans: a long invalid run is rejected once, not per character.
_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], str | None]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _normalize_email,
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _normalize_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _normalize_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _normalize_phone),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)


def find_identifiers(text: str) -> Iterator[Mention]:
    """Yield the leftmost non-overlapping matches of each kind, ordered by kind, then position.

    A match that fails validation is dropped, and its substrings are not retried.
    """
    has_digit = _DIGIT.search(text)
    for kind, (pattern, normalize) in _DETECTORS.items():
        if ("@" in text) if kind == "email" else has_digit:
            for match in pattern.finditer(text):
                if value := normalize(match[0]):
                    yield Mention(kind, *match.span(), value)
