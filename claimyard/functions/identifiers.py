"""Provider identifier normalization, validation and classification of invalid IDs."""

from __future__ import annotations

from claimyard.functions.sql import case_when, matches_regex, is_in

NPI_LENGTH = 10

# The value that larger identifiers are clamped to in a 32-bit integer column.
_INT_OVERFLOW = "2147483647"
# Sequential digits that submitters enter as placeholder identifiers.
_SEQUENTIAL_IDS = ("1234567890", "0123456789")


def padded_id(text: str) -> str:
    """Trim the identifier, then left-pad it with zeros or truncate it to ten characters."""
    text = f"trim({text})"
    return f"if(length({text}) = {NPI_LENGTH}, {text}, lpad({text}, {NPI_LENGTH}, '0'))"


def is_npi_shaped(identifier: str) -> str:
    """Check whether the identifier is exactly ten ASCII digits. Returns null for null input."""
    return matches_regex(identifier, rf"\d{{{NPI_LENGTH}}}")


def classify_legacy_id(identifier: str) -> str:
    """Classify the issuer of a non-NPI identifier by its first letter."""
    return case_when(
        {
            "Agency / Atypical Provider": f"startswith({identifier}, 'A')",
            "Managed Care / County Provider": f"startswith({identifier}, 'M')",
        },
        otherwise="Other Legacy Identifier",
    )


def unmatched_cause(identifier: str) -> str:
    """Return the most likely reason a padded identifier has no match in the registry."""
    return case_when(
        {
            "BLANK": f"{identifier} IS NULL",
            "INT_OVERFLOW": f"{identifier} = '{_INT_OVERFLOW}'",
            "NON_NPI": f"NOT {is_npi_shaped(identifier)} OR startswith({identifier}, '0')",
            "PLACEHOLDER": matches_regex(identifier, r"1234567.*|.*(\d)\1{6}.*"),
            "OUT_OF_RANGE": f"{identifier} >= '3'",
        },
        otherwise="NOT_IN_REGISTRY",
    )


def classify_invalid_id(identifier: str) -> str:
    """Return the scorecard category for an unregistered identifier."""
    return case_when(
        {
            "Malformed": f"NOT {is_npi_shaped(identifier)}",
            "All Zeros": f"{identifier} = '{'0' * NPI_LENGTH}'",
            "Sequential Placeholder": is_in(identifier, _SEQUENTIAL_IDS),
        },
        otherwise="Other Invalid",
    )
