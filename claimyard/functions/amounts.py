"""Thresholds and patterns for detecting corrupt paid amounts."""

from __future__ import annotations

# The year whose files were delivered with shifted columns.
INCIDENT_YEAR = 2018

# Per-row dollar thresholds: implausible, impossible, and clearly an identifier or timestamp.
IMPLAUSIBLE_PAID = 100_000_000
IMPOSSIBLE_PAID = 1_000_000_000
ABSURD_PAID = 1_000_000_000_000

# Upper bound for a typical patient or claim line count in a single row.
MAX_TYPICAL_COUNT = 20_000

# Digit sequences that appear in amounts when columns are shifted.
_CORRUPT_DIGIT_SEQUENCES = ("333333", "444444", "555555", "666666")


def has_repeating_digits(paid: str) -> str:
    """Check whether the amount has a corrupt digit sequence. Small amounts skip the string cast."""
    min_amount = min(map(int, _CORRUPT_DIGIT_SEQUENCES))
    return f"(abs({paid}) >= {min_amount} AND string({paid}) RLIKE '{'|'.join(_CORRUPT_DIGIT_SEQUENCES)}')"


def is_incident_outlier(
    month: str, paid: str, year: int = INCIDENT_YEAR, threshold: int = IMPLAUSIBLE_PAID
) -> str:
    """Check whether a row is in ``year`` and its paid amount exceeds ``threshold``. Never null."""
    return f"((year({month}) = {year} AND {paid} > {threshold}) IS TRUE)"
