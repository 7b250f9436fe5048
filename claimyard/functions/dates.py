"""Parsing and date arithmetic for claim months and registry dates."""

from __future__ import annotations

from datetime import date

from claimyard.functions.sql import matches_regex, is_in

# Supported date formats, each mapped to its validation regex.
_DATE_FORMATS = {
    "M/d/yyyy": r"\d{1,2}/\d{1,2}/(?!0000)\d{4}",
    "yyyyMMdd": r"(?!0000)\d{8}",
    "yyyy-MM-dd": r"(?!0000)\d{4}-\d{2}-\d{2}",
}

_MONTH_SUFFIXES = [f"-{month:02d}" for month in range(1, 13)]


def date_literal(value: date | None) -> str:
    """Format ``value`` as a SQL date literal."""
    return "CAST(NULL AS date)" if value is None else f"DATE '{value.isoformat()}'"


def lenient_date(text: str) -> str:
    """Trim and parse a date in any supported format, returning null if it is invalid."""
    text = f"trim({text})"
    matches_format = matches_regex(text, "|".join(_DATE_FORMATS.values()))
    combined_format = "".join(f"[{date_format}]" for date_format in _DATE_FORMATS)
    return f"if({matches_format}, try_to_date({text}, '{combined_format}'), NULL)"


def month_start(text: str) -> str:
    """Return the first day of the month. Expects a string that passes :func:`is_month`."""
    return f"try_cast({text} AS date)"


def is_month(text: str) -> str:
    """Check whether ``text`` is a valid month in strict ``YYYY-MM`` format, in year 1 or later.

    The suffix check enforces the format, so the cast can only succeed with a four-digit year.
    """
    has_month_suffix = is_in(f"substring({text}, 5)", _MONTH_SUFFIXES)
    return (
        f"({text} >= '0001' AND {has_month_suffix} AND {month_start(text)} IS NOT NULL)"
    )


def in_range(date_expr: str, start: date, end: date) -> str:
    """Build an inclusive date range predicate that supports partition pruning and file skipping."""
    return (
        f"({date_expr} >= {date_literal(start)} AND {date_expr} <= {date_literal(end)})"
    )


def in_year(date_expr: str, year: int) -> str:
    """Check whether ``date_expr`` falls in ``year``."""
    return in_range(date_expr, date(year, 1, 1), date(year, 12, 31))


def month_index(date_expr: str) -> str:
    """Return a sequential index that increases by one per calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
