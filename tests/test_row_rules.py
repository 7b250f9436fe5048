"""Test row-level expressions against known examples and Python references on random strings."""

from __future__ import annotations

import random
import re
import string
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from claimyard.functions import (
    amounts,
    codes,
    dates,
    identifiers,
    measures,
    names,
    numbers,
    places,
)
from claimyard.functions.sql import literal

_PUNCTUATION_RUN = re.compile(f"[{re.escape(string.punctuation)}]{{2,}}")


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a rule with Spark codegen and maps inputs to results."""

    def evaluate_rule(rule, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return dict(df.selectExpr("value", rule("value")).collect())

    return evaluate_rule


def _generate_random_strings(alphabet, count=4000, max_length=8):
    rng = random.Random(7)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    }


def _reference_round(text, limit):
    stripped = text.strip(string.whitespace)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped):
        return None
    number = Decimal(stripped)
    if number and number.adjusted() > 40:
        return None
    rounded = int(number.quantize(1, ROUND_HALF_UP, Context(prec=60)))
    return rounded if -limit <= rounded < limit and abs(rounded) < 10**38 else None


def test_number_parsing_matches_python_decimal(evaluate):
    texts = _generate_random_strings("00159..-+eE \t\x01٣") | {
        *(
            "9" * 38,
            "9" * 39,
            "0" * 50 + "7",
            str(2**63),
            str(2**63 - 1),
            str(-(2**63)),
        ),
        *("0e50", "1e37", "1e38", "1e2147483647", "1e-999999999", "12.50", "-12.50"),
        *(
            "7\n",
            "7\x7f",
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "1,200",
            "$5",
            "0.4" + "9" * 21,
        ),
    }
    assert evaluate(numbers.amount, texts) == {
        t: _reference_round(t, 10**38) for t in texts
    }
    assert evaluate(numbers.whole_count, texts) == {
        t: _reference_round(t, 2**63) for t in texts
    }
    is_number = {
        text: _reference_round(text, 10**38) is not None for text in texts
    } | {None: False}
    assert evaluate(numbers.is_number, is_number) == is_number


def test_numeric_range_check_uses_exact_value(evaluate):
    below_limit = "9" * 38 + ".5"
    at_limit = "1" + "0" * 38 + ".0"
    expected = {
        below_limit: True,
        f"-9.{'9' * 45}e37": True,
        at_limit: False,
        "9" * 39: False,
    }
    assert evaluate(numbers.is_number, expected) == expected
    extremes = {
        f"0.{'0' * 10_000}25e10002": 25,
        f"25{'0' * 10_000}e-10001": 3,
        below_limit: None,
    }
    assert (
        evaluate(numbers.amount, extremes)
        == evaluate(numbers.whole_count, extremes)
        == extremes
    )


def test_is_month_accepts_only_valid_yyyy_mm(evaluate):
    years = _generate_random_strings("0129 +-T٣", 1500, 5) | {
        "0000",
        "0001",
        "9999",
        "2018",
    }
    texts = {
        year + suffix
        for year in years
        for suffix in ("-01", "-12", "-13", "-00", "-1", "-1 ", "")
    }
    valid = {text for text in texts if re.fullmatch(r"(?!0000)[0-9]{4}-(01|12)", text)}
    assert {
        text for text, is_valid in evaluate(dates.is_month, texts).items() if is_valid
    } == valid


def _is_digits_or_punctuation(text):
    return text != "" and not text.strip(string.digits + string.punctuation)


def _cleaned(text, organization):
    if _is_digits_or_punctuation(text):
        return None
    text = text.strip(" ")
    if organization and re.match("0+[A-Za-z]", text):
        text = text.lstrip("0")
    return (
        _PUNCTUATION_RUN.sub(" ", text.lstrip(string.punctuation)).split(",")[0] or None
    )


def _sanitized(text, organization):
    invisible_categories = ("Cc", "Cf", "Zs", "Zl", "Zp")
    text = "".join(
        " " if unicodedata.category(c) in invisible_categories else c for c in text
    ).strip(" ")
    if _is_digits_or_punctuation(text):
        return None
    text = text.split(",")[0]
    if organization and text.startswith("0"):
        text = text.lstrip(string.digits)
    text = _PUNCTUATION_RUN.sub(" ", text.lstrip(string.punctuation + " ")).replace(
        ".", " "
    )
    return " ".join(text.split()) or None


@pytest.mark.parametrize("organization", [False, True])
@pytest.mark.parametrize(
    ("rule", "model"),
    [(names.clean_name, _cleaned), (names.sanitized_name, _sanitized)],
)
def test_name_cleaning_matches_python_reference(evaluate, rule, model, organization):
    texts = _generate_random_strings("Aé001..,-'#  \n\t\u200b\xa0")
    actual = evaluate(lambda text: rule(text, organization), texts)
    assert actual == {text: model(text, organization) for text in texts}


_EXAMPLES = {
    dates.lenient_date: {
        " 2020-02-29 ": date(2020, 2, 29),
        "3/4/2021": date(2021, 3, 4),
        "03/04/2021": date(2021, 3, 4),
        "20210304": date(2021, 3, 4),
        "00010101": date(1, 1, 1),
        **dict.fromkeys(
            ["2021-02-29", "2021-3-4", "13/1/2021", "3/4/21", "00000000", "2018-01"]
        ),
    },
    identifiers.padded_id: {
        "8338": "0000008338",
        "123456789012": "1234567890",
        "  ": "0000000000",
        " a565813600 ": "a565813600",
        "é": "000000000é",
        None: None,
    },
    identifiers.unmatched_cause: {
        None: "BLANK",
        "2147483647": "INT_OVERFLOW",
        "0000008338": "NON_NPI",
        "9999999995": "PLACEHOLDER",
        "1234567811": "PLACEHOLDER",
        "4251546810": "OUT_OF_RANGE",
        "1326093090": "NOT_IN_REGISTRY",
    },
    codes.service_category: {
        "J1100": "RX",
        **dict.fromkeys(["A0425", "G0463", "H0031", "T1019"], "OP"),
        **dict.fromkeys(["A4253", "H2015", "99213", "", None], "OTHER"),
    },
    codes.code_family: {
        "7A": "Modifiers",
        "7001F": "CPT-II",
        "70010": "Radiology",
        "99213": "CPT",
        "K0001": "DME",
        "Z0001": "HCPCS Level II",
        **dict.fromkeys(["A001F", "J110", "J1100\n", "", None], "Invalid Codes"),
    },
    places.zip5: {
        "334311234": "33431",
        "3343": None,
        "33431-1234": None,
        " 33431": None,
    },
    places.state_code: {
        "ca": "CA",
        "California": "CA",
        "District of Columbia": "DC",
        **dict.fromkeys(["MIAMI, FLORIDA", "USVI", "APO AE", "ONTARIO", None]),
    },
    places.extracted_state_code: {
        "MIAMI, FLORIDA": "FL",
        "CA, 94566": "CA",
        "Washington, DC": "DC",
        "usvi": "VI",
        **dict.fromkeys(["ZELWICK OH", "OH.", "APO AE", None]),
    },
}


@pytest.mark.parametrize("rule", _EXAMPLES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(evaluate, rule):
    assert evaluate(rule, _EXAMPLES[rule]) == _EXAMPLES[rule]


def test_risk_tier_lower_bounds_are_inclusive(evaluate):
    tiers = {
        0.9: "High Risk",
        0.895: "Medium Risk",
        0.7: "Medium Risk",
        0.699: "Low Risk",
    }
    assert evaluate(measures.risk_tier, [*tiers, None], "double") == tiers | {
        None: None
    }


def test_detects_repeating_digits_anywhere_in_amount(evaluate):
    cases = {7469333333259: True, -333333: True, 33333: False, 777777: False}
    assert evaluate(amounts.has_repeating_digits, cases, "bigint") == cases


def test_percentage_rounds_half_up(evaluate):
    actual = evaluate(
        lambda total: measures.percentage("1", total), [0, 3, 32, 20000], "bigint"
    )
    assert actual == {
        0: None,
        3: Decimal("33.33"),
        32: Decimal("3.13"),
        20000: Decimal("0.01"),
    }


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "o'\\n\\' -- \""
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_reference_lists_have_expected_sizes():
    assert len(places.JURISDICTIONS) == len(set(places.JURISDICTIONS.values())) == 59
    assert len(places.CONTIGUOUS_STATES) == 48
    assert len(codes.CODE_FAMILIES) == 18
