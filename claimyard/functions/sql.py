"""SQL expression helpers used to build row-level rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name=sql`` pairs to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal(value: str | None) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether ``text`` equals one of ``values``."""
    return f"({text} IN ({', '.join(map(literal, values))}))"


def matches_regex(text: str, pattern: str) -> str:
    """Check whether all of ``text``, including line breaks, matches the regex ``pattern``."""
    anchored = rf"(?s)\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def apply_replacements(text: str, *replacements: tuple[str, str]) -> str:
    """Apply each regex (pattern, replacement) pair to ``text`` in order."""
    for pattern, replacement in replacements:
        text = f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"
    return text


def trimmed_or_null(text: str) -> str:
    """Trim ``text``, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def map_lookup(key: str, mapping: Mapping[str, str]) -> str:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    entries = ", ".join(f"{literal(k)}, {literal(v)}" for k, v in mapping.items())
    return f"try_element_at(map({entries}), {key})"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` expression that returns the first label whose condition is true."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {cases} ELSE {literal(otherwise)} END"


def over(partition_by: Iterable[str] = (), order: str | None = None) -> str:
    """Build the ``OVER`` clause for a window function."""
    keys = ", ".join(partition_by)
    clauses = [
        f"PARTITION BY {keys}" if keys else "",
        f"ORDER BY {order}" if order else "",
    ]
    return f"OVER ({' '.join(clauses).strip()})"
