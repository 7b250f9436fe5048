"""US state and ZIP code normalization."""

from __future__ import annotations

from claimyard.functions.sql import matches_regex, is_in, map_lookup

# Postal abbreviations and names of the 50 states.
_STATES = {
    "AL": "ALABAMA",
    "AK": "ALASKA",
    "AZ": "ARIZONA",
    "AR": "ARKANSAS",
    "CA": "CALIFORNIA",
    "CO": "COLORADO",
    "CT": "CONNECTICUT",
    "DE": "DELAWARE",
    "FL": "FLORIDA",
    "GA": "GEORGIA",
    "HI": "HAWAII",
    "ID": "IDAHO",
    "IL": "ILLINOIS",
    "IN": "INDIANA",
    "IA": "IOWA",
    "KS": "KANSAS",
    "KY": "KENTUCKY",
    "LA": "LOUISIANA",
    "ME": "MAINE",
    "MD": "MARYLAND",
    "MA": "MASSACHUSETTS",
    "MI": "MICHIGAN",
    "MN": "MINNESOTA",
    "MS": "MISSISSIPPI",
    "MO": "MISSOURI",
    "MT": "MONTANA",
    "NE": "NEBRASKA",
    "NV": "NEVADA",
    "NH": "NEW HAMPSHIRE",
    "NJ": "NEW JERSEY",
    "NM": "NEW MEXICO",
    "NY": "NEW YORK",
    "NC": "NORTH CAROLINA",
    "ND": "NORTH DAKOTA",
    "OH": "OHIO",
    "OK": "OKLAHOMA",
    "OR": "OREGON",
    "PA": "PENNSYLVANIA",
    "RI": "RHODE ISLAND",
    "SC": "SOUTH CAROLINA",
    "SD": "SOUTH DAKOTA",
    "TN": "TENNESSEE",
    "TX": "TEXAS",
    "UT": "UTAH",
    "VT": "VERMONT",
    "VA": "VIRGINIA",
    "WA": "WASHINGTON",
    "WV": "WEST VIRGINIA",
    "WI": "WISCONSIN",
    "WY": "WYOMING",
}
# The federal district, the territories and the military postal regions.
_OTHER_JURISDICTIONS = {
    "DC": "DISTRICT OF COLUMBIA",
    "PR": "PUERTO RICO",
    "VI": "VIRGIN ISLANDS",
    "GU": "GUAM",
    "AS": "AMERICAN SAMOA",
    "MP": "NORTHERN MARIANA ISLANDS",
    "AE": "ARMED FORCES EUROPE",
    "AA": "ARMED FORCES AMERICAS",
    "AP": "ARMED FORCES PACIFIC",
}
# Alternative territory names used in the registry.
_ALIASES = {"USVI": "VI", "ST CROIX": "VI", "ST THOMAS": "VI", "P RICO": "PR"}

JURISDICTIONS = _STATES | _OTHER_JURISDICTIONS
CONTIGUOUS_STATES = tuple(code for code in _STATES if code not in ("AK", "HI"))

_CODE_BY_NAME = {name: code for code, name in JURISDICTIONS.items()}


def _to_state_code(key: str, code_by_name: dict[str, str]) -> str:
    return f"if({is_in(key, JURISDICTIONS)}, {key}, {map_lookup(key, code_by_name)})"


def state_code(text: str) -> str:
    """Return the state code if the entire string is a code or name (case-insensitive), else null."""
    return _to_state_code(f"upper({text})", _CODE_BY_NAME)


def extracted_state_code(text: str) -> str:
    """Extract the state code from the last comma-separated token matching a code, name or alias."""
    matched_code = _to_state_code("trim(piece)", _CODE_BY_NAME | _ALIASES)
    return (
        f"aggregate(split(upper({text}), ','), CAST(NULL AS string),"
        f" (found, piece) -> coalesce({matched_code}, found))"
    )


def is_contiguous_state(code: str) -> str:
    """Check whether the state code is one of the 48 contiguous states. Never null."""
    return f"({is_in(code, CONTIGUOUS_STATES)} IS TRUE)"


def zip5(text: str) -> str:
    """Return the five-digit ZIP code if the value consists of five to nine digits, else null."""
    return f"if({matches_regex(text, '[0-9]{5,9}')}, substring({text}, 1, 5), NULL)"
