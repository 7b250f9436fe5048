"""Procedure code normalization and classification by service category and reporting family."""

from __future__ import annotations

from claimyard.functions.sql import case_when, literal, matches_regex, map_lookup

# Key, name and description of each service category.
SERVICE_CATEGORIES = (
    (1, "ED", "Emergency Department"),
    (2, "IP", "Inpatient"),
    (3, "OP", "Outpatient"),
    (4, "RX", "Pharmacy"),
    (5, "OTHER", "Uncategorized"),
)

# Prefixes for the categories that can be derived from the code alone.
_CATEGORY_PREFIXES = {"RX": ("J",), "OP": ("A0", "G0", "H0", "T")}

# Reporting families for codes with one letter and four digits, keyed by the letter.
_FAMILY_BY_LETTER = {
    "B": "Enteral/Parenteral",
    "C": "Temporary Codes",
    "E": "DME",
    "G": "Temporary Codes",
    "H": "Behavioral Health",
    "J": "Drugs",
    "K": "DME",
    "L": "Orthotics/Prosthetics",
    "P": "Lab",
    "Q": "Temporary Codes",
    "R": "Radiology",
    "S": "Commercial Payer Codes",
    "T": "State Program Codes",
    "V": "Vision/Hearing",
}
# Reporting families for codes starting with a digit. The suffix takes precedence over the first digit.
_FAMILY_BY_SUFFIX = {"F": "CPT-II", "T": "CPT-III", "U": "PLA"}
_FAMILY_BY_DIGIT = {"7": "Radiology", "8": "Lab"}
# Fallback reporting families for all other codes.
_OTHER_LETTERS = "HCPCS Level II"
_OTHER_DIGITS = "CPT"
_MODIFIERS = "Modifiers"
INVALID_FAMILY = "Invalid Codes"

CODE_FAMILIES = tuple(
    sorted(
        {_OTHER_LETTERS, _OTHER_DIGITS, _MODIFIERS, INVALID_FAMILY}.union(
            _FAMILY_BY_LETTER.values(),
            _FAMILY_BY_SUFFIX.values(),
            _FAMILY_BY_DIGIT.values(),
        )
    )
)


def normalize_code(text: str) -> str:
    """Trim and uppercase the code."""
    return f"upper(trim({text}))"


def service_category(code: str) -> str:
    """Map the code to ``RX`` or ``OP`` by prefix. Nulls and all other codes map to ``OTHER``."""
    conditions = {
        category: " OR ".join(f"startswith({code}, '{prefix}')" for prefix in prefixes)
        for category, prefixes in _CATEGORY_PREFIXES.items()
    }
    return case_when(conditions, otherwise="OTHER")


def is_invalid_code(code: str) -> str:
    """Check whether the code is null or matches neither the procedure nor the modifier format."""
    return f"({matches_regex(code, '[A-Z0-9][0-9]{4}|[0-9]{4}[FTU]|[A-Z0-9]{2}')} IS NOT TRUE)"


def code_family(code: str) -> str:
    """Map a normalized code to its reporting family in :data:`CODE_FAMILIES`."""
    prefix = f"substring({code}, 1, 1)"
    suffix = f"substring({code}, 5, 1)"
    alpha_family = (
        f"coalesce({map_lookup(prefix, _FAMILY_BY_LETTER)}, {literal(_OTHER_LETTERS)})"
    )
    numeric_family = (
        f"coalesce({map_lookup(suffix, _FAMILY_BY_SUFFIX)}, {map_lookup(prefix, _FAMILY_BY_DIGIT)},"
        f" {literal(_OTHER_DIGITS)})"
    )
    return (
        f"CASE WHEN {is_invalid_code(code)} THEN {literal(INVALID_FAMILY)}"
        f" WHEN octet_length({code}) = 2 THEN {literal(_MODIFIERS)}"
        f" WHEN {code} >= 'A' THEN {alpha_family} ELSE {numeric_family} END"
    )
