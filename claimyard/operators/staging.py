"""Validate raw claims against a lenient or strict rule and cast them to typed rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from claimyard.functions.codes import normalize_code
from claimyard.functions.dates import is_month, month_start
from claimyard.functions.identifiers import padded_id
from claimyard.functions.numbers import amount, is_number, whole_count
from claimyard.functions.sql import to_aliased_columns

# Reports must include missing and legacy identifiers, so this rule only requires a valid month.
LENIENT_RULE = is_month("claim_from_month")
STRICT_RULE = (
    f"{LENIENT_RULE} AND trim(hcpcs_code) <> '' AND {is_number('billing_provider_npi_num')}"
    f" AND {is_number('servicing_provider_npi_num')}"
)

_CAST_EXPRS = {
    "billing_provider_npi": padded_id("billing_provider_npi_num"),
    "servicing_provider_npi": padded_id("servicing_provider_npi_num"),
    "hcpcs_code": normalize_code("hcpcs_code"),
    "claim_month": month_start("claim_from_month"),
    "total_patients": whole_count("total_patients"),
    "total_claim_lines": whole_count("total_claim_lines"),
}


def cast_claims(
    raw: DataFrame,
    rule: str = LENIENT_RULE,
    keep: Sequence[str] = (),
    paid_scale: int = 0,
) -> DataFrame:
    """Cast the rows that satisfy ``rule``, passing through the columns in ``keep``.

    Unparseable measures become null without dropping the row. Amounts default to whole dollars
    to match the warehouse; set ``paid_scale`` to 2 to keep cents.
    """
    columns = to_aliased_columns(
        **_CAST_EXPRS, total_paid=amount("total_paid", paid_scale)
    )
    return raw.filter(rule).select(*columns, *keep)


def stage_claims(raw: DataFrame) -> DataFrame:
    """Cast the rows that pass strict validation, keeping the source file name."""
    return cast_claims(raw, STRICT_RULE, keep=["source_file_name"])


def get_rejected_claims(raw: DataFrame, rule: str = STRICT_RULE) -> DataFrame:
    """Return exactly the raw rows that :func:`cast_claims` rejects under ``rule``, unmodified."""
    return raw.filter(f"({rule}) IS NOT TRUE")


def filter_raw_claims_by_year(raw: DataFrame, year: int) -> DataFrame:
    """Keep raw rows with a valid month in ``year``; the prefix filter is pushed down to Parquet."""
    return raw.filter(f"startswith(claim_from_month, '{year:04d}-') AND {LENIENT_RULE}")


def filter_raw_claims_between(
    raw: DataFrame, start_month: date | None, end_month: date | None
) -> DataFrame:
    """Keep raw rows in an inclusive month range; the string filters are pushed down to Parquet."""
    for op, bound in ((">=", start_month), ("<=", end_month)):
        if bound is not None:
            raw = raw.filter(
                f"claim_from_month {op} '{bound.year:04d}-{bound.month:02d}'"
            )
    return raw
