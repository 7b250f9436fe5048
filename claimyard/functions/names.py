"""Standard and strict cleaning rules for person and organization names."""

from __future__ import annotations

from claimyard.functions.sql import matches_regex, apply_replacements, trimmed_or_null

_DIGITS_AND_PUNCTUATION = r"[\d\p{Punct}]++"
_PUNCTUATION_RUN = r"\p{Punct}{2,}"
# Unicode control, format and separator characters.
_INVISIBLE_CHARS = r"[\p{Cc}\p{Cf}\p{Z}]"


def _before_comma(text: str) -> str:
    return f"substring_index({text}, ',', 1)"


def is_valid_name(text: str) -> str:
    """Check that ``text`` is not blank, only digits and punctuation, or space-padded punctuation."""
    return "NOT " + matches_regex(text, _DIGITS_AND_PUNCTUATION + r"| *+\p{Punct}*+ *+")


def clean_name(text: str, organization: bool = False) -> str:
    """Remove leading and repeated punctuation, then truncate the name at the first comma.

    Returns null if the name fails :func:`is_valid_name`. For organizations, also strips leading
    zeros attached to the first word.
    """
    prefix_pattern = (
        r"\A(?:0+(?=[A-Za-z])|\p{Punct}+)" if organization else r"\A\p{Punct}+"
    )
    cleaned = apply_replacements(
        f"trim({text})", (prefix_pattern, ""), (_PUNCTUATION_RUN, " ")
    )
    return f"if({is_valid_name(text)}, {_before_comma(cleaned)}, NULL)"


def sanitized_name(text: str, organization: bool = False) -> str:
    """Apply strict cleaning, which also removes invisible characters, periods and repeated spaces.

    For organizations, also strips a leading number that starts with zero, such as a site code.
    """
    visible_text = f"trim({apply_replacements(text, (_INVISIBLE_CHARS, ' '))})"
    name_or_empty = apply_replacements(
        visible_text, (rf"\A{_DIGITS_AND_PUNCTUATION}\z", "")
    )
    prefix_pattern = r"\A(?:0\d*)?[\p{Punct} ]*" if organization else r"\A[\p{Punct} ]+"
    sep_pattern = rf"(?:{_PUNCTUATION_RUN}|[. ])++"
    return trimmed_or_null(
        apply_replacements(
            _before_comma(name_or_empty), (prefix_pattern, ""), (sep_pattern, " ")
        )
    )


def full_name(first: str, middle: str, last: str) -> str:
    """Concatenate the non-null name parts with spaces, returning null if the first name is null."""
    return f"if({first} IS NULL, NULL, trim(concat_ws(' ', {first}, {middle}, {last})))"
