"""Lenient numeric parsing for raw strings. Non-numeric values become null.

Spark's built-in casts are too permissive (control characters as padding, non-ASCII digits) and
fail the task on extreme exponents, so input is validated before casting. Plain digit strings take
a fast path, and only the remaining values are matched against the full grammar.

These rules run on every claim, and codegen puts several of them in one Java method. Keep them
short: the JVM does not JIT-compile methods over 8,000 bytes, which then run five times slower.
"""

from __future__ import annotations

from claimyard.functions.sql import matches_regex

AMOUNT_TYPE = "decimal(38,0)"

_MANTISSA = r"(?:\d++\.?+\d*+|\.\d++)"
# A decimal with optional sign, decimal point, exponent and surrounding whitespace. Exponents are
# limited to nine digits because no string has a mantissa long enough to offset a larger one.
_DECIMAL = rf"\s*[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,9}})?\s*"
# An n-digit negative exponent whose magnitude far exceeds the number of integer digits.
_LARGE_NEGATIVE_EXPONENT = "|".join(
    rf"\d{{0,{9 * 10 ** (n - 2)}}}+(?:\.\d*+)?[eE]-0*+\d{{{n},}}" for n in range(5, 11)
)
# A decimal that evaluates to 0 because its mantissa is zero or its exponent causes underflow.
_ZERO_OR_UNDERFLOW = (
    rf"\s*[+-]?(?=\.?\d)(?:0*+\.?0*+[eE][+-]?\d+|{_LARGE_NEGATIVE_EXPONENT})\s*"
)


def _safe_cast_amount(
    text: str, data_type: str = AMOUNT_TYPE, value: str | None = None
) -> str:
    """Cast ``value`` (default: ``text``) to ``data_type`` if ``text`` is a valid decimal."""
    return (
        f"CASE WHEN {matches_regex(text, _ZERO_OR_UNDERFLOW)} THEN 0"
        f" WHEN {matches_regex(text, _DECIMAL)} THEN try_cast({value or text} AS {data_type}) END"
    )


def amount(text: str, scale: int = 0) -> str:
    """Parse an amount to ``scale`` decimal places, rounding half away from zero."""
    data_type = f"decimal(38,{scale})"
    use_fast_path = matches_regex(text, "[0-9.]+")
    return f"if({use_fast_path}, try_cast({text} AS {data_type}), {_safe_cast_amount(text, data_type)})"


def whole_count(text: str) -> str:
    """Parse a count as a bigint, rounding half away from zero. Returns null on overflow."""
    safe_cast = f"try_cast({_safe_cast_amount(text)} AS bigint)"
    return (
        f"if({matches_regex(text, '[0-9]+')}, try_cast({text} AS bigint), {safe_cast})"
    )


def is_number(text: str) -> str:
    """Check whether ``text`` is a number with an absolute value below 10^38. Never null."""
    # Replace long runs of nines with ones to keep the digit count while avoiding rounding overflow.
    rounding_safe = f"replace({text}, '{'9' * 19}', '{'1' * 19}')"
    use_fast_path = f"{matches_regex(text, '[0-9]+')} AND octet_length({text}) <= 38"
    return f"if({use_fast_path}, true, {_safe_cast_amount(text, value=rounding_safe)} IS NOT NULL)"
