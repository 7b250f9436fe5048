"""Quarantine rejected rows for audit, validate incoming claims and apply reviewed corrections."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from claimyard.functions.amounts import IMPLAUSIBLE_PAID, has_repeating_digits
from claimyard.functions.codes import normalize_code
from claimyard.functions.identifiers import is_npi_shaped
from claimyard.functions.measures import safe_divide
from claimyard.functions.numbers import amount
from claimyard.functions.sql import case_when, literal, to_aliased_columns, is_in, over
from claimyard.operators.lookup import Lookup
from claimyard.operators.ranking import first_per_key
from claimyard.operators.staging import STRICT_RULE
from claimyard.schemas import CLAIM_FIELDS
from claimyard.sources.scratch import checkpoint

STRUCTURAL_ERROR = "STRUCTURAL_ERROR"
RELOADED = "RELOADED"
ESCALATED = "ESCALATED"
RETAINED = "RETAINED"

_ID_FIELDS = CLAIM_FIELDS[:2]


def _build_entries(
    df: DataFrame, fields: Collection[str], loaded_at: datetime
) -> DataFrame:
    json_expr = f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'true'))"
    return df.select(
        lit(loaded_at).alias("load_timestamp"),
        "source_file_name",
        *to_aliased_columns(
            error_category=literal(STRUCTURAL_ERROR), raw_row_content=json_expr
        ),
    )


def build_record_entries(rejected: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build quarantine entries for rejected raw claims, serializing their seven fields as JSON."""
    return _build_entries(rejected, CLAIM_FIELDS, loaded_at)


def build_line_entries(malformed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build quarantine entries for malformed lines, as JSON with a single ``line_text`` field."""
    return _build_entries(malformed, ["line_text"], loaded_at)


def count_rejections(raw: DataFrame, rule: str = STRICT_RULE) -> DataFrame:
    """Return the rejected row count and rejection rate for each file with rejections."""
    return (
        raw.groupBy("source_file_name")
        .agg(
            *to_aliased_columns(
                rejected_rows=f"count_if(({rule}) IS NOT TRUE)", file_rows="count(*)"
            )
        )
        .filter("rejected_rows > 0")
        .selectExpr(
            "source_file_name",
            f"{literal(STRUCTURAL_ERROR)} AS error_category",
            "rejected_rows",
            "file_rows",
            f"{safe_divide('rejected_rows', 'file_rows')} AS rejected_share",
        )
    )


def quarantine_history(quarantine: DataFrame, load_ids: Sequence[str]) -> DataFrame:
    """Count quarantine entries by load, file and error category.

    Loads are numbered by their position in ``load_ids``, which includes loads with no entries.
    Each row also has the total for its load and the running total through that load.
    """
    is_malformed_line = """startswith(raw_row_content, '{"line_text":')"""
    per_file = checkpoint(
        quarantine.groupBy(
            "load_id", "load_timestamp", "source_file_name", "error_category"
        )
        .agg(
            *to_aliased_columns(
                rejected_rows="count(*)",
                malformed_lines=f"count_if({is_malformed_line})",
            )
        )
        .withColumn("_loads", lit(list(load_ids)).cast("array<string>"))
        .selectExpr(
            "int(array_position(_loads, load_id)) AS load_no",
            "* EXCEPT (load_id, _loads)",
        )
    )
    running_total = (
        f"sum(load_rejected_rows) {over(order='load_no')} AS quarantine_rows"
    )
    per_load = per_file.groupBy("load_no").agg(
        *to_aliased_columns(load_rejected_rows="sum(rejected_rows)")
    )
    return per_file.join(broadcast(per_load.selectExpr("*", running_total)), "load_no")


def failed_rules(rules: dict[str, str]) -> str:
    """Return SQL for the comma-separated names of rules whose condition is true; empty if none."""
    name_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    return f"concat_ws(',', {name_exprs or 'NULL'})"


def build_amount_rules(paid_col: str, cap: int = IMPLAUSIBLE_PAID) -> dict[str, str]:
    """Map rule names to SQL conditions that flag a suspicious typed amount."""
    return {
        "PAID_OVER_CAP": f"{paid_col} > {cap}",
        "REPEATED_DIGITS": has_repeating_digits(paid_col),
    }


def with_failed_rules(
    raw: DataFrame,
    codes: DataFrame,
    cap: int = IMPLAUSIBLE_PAID,
    waived: Collection[str] = (),
) -> DataFrame:
    """Add a ``failed_rules`` column listing the validation rules each raw claim violates.

    Rules named in ``waived`` are skipped, to support feeds that may omit identifiers or codes.
    """
    code_expr = normalize_code("hcpcs_code")
    rules = {
        "NULL_ID": " OR ".join(f"{field} IS NULL" for field in _ID_FIELDS),
        "BAD_ID": " OR ".join(
            f"NOT {is_npi_shaped(f'trim({field})')}" for field in _ID_FIELDS
        ),
        "NULL_CODE": f"({code_expr} <> '') IS NOT TRUE",
        "UNKNOWN_CODE": f"{code_expr} <> '' AND _listed IS NULL",
        **build_amount_rules("_paid", cap),
    }
    if unknown_rules := set(waived) - set(rules):
        raise ValueError(f"no such rules: {sorted(unknown_rules)}")
    active_rules = {
        name: condition for name, condition in rules.items() if name not in waived
    }
    return (
        Lookup(codes.select("hcpcs_code"), "hcpcs_code")
        .attach(raw, code_expr, _listed="true")
        .selectExpr("*", f"{amount('total_paid')} AS _paid")
        .selectExpr(*raw.columns, f"{failed_rules(active_rules)} AS failed_rules")
    )


def _get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review per ``subject``, a key of the form ``column_name:bad_value``."""
    claim_reviews = reviews.filter(is_in("column_name", CLAIM_FIELDS))
    latest_reviews = first_per_key(
        claim_reviews,
        ["column_name", "bad_value"],
        ["reviewed_at DESC", "review_id DESC"],
    )
    subject_expr = "concat(column_name, ':', bad_value) AS subject"
    return latest_reviews.selectExpr(subject_expr, "decision", "corrected_value")


def apply_reviews(entries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Parse quarantine entries, apply review decisions and assign each entry an ``outcome``.

    Rows that pass validation after correction are RELOADED with the corrected values. All other
    rows keep their original values: they are ESCALATED if a review reports a source error, and
    RETAINED otherwise.
    """
    json_schema = ", ".join(f"{field} string" for field in CLAIM_FIELDS)
    parsed = entries.selectExpr(
        "*", f"from_json(raw_row_content, '{json_schema}') AS delivered"
    )
    lookup_specs = {
        f"concat('{field}:', delivered.{field})": {
            f"{field}_decision": "decision",
            f"{field}_correction": "corrected_value",
        }
        for field in CLAIM_FIELDS
    }
    reviewed = Lookup(_get_latest_reviews(reviews), "subject").attach_each(
        parsed, lookup_specs
    )
    correction_exprs = [
        f"if({field}_decision = 'Correctable', {field}_correction, delivered.{field}) AS {field}"
        for field in CLAIM_FIELDS
    ]
    has_source_error = " OR ".join(
        f"{field}_decision = 'Source Error'" for field in CLAIM_FIELDS
    )
    outcome_expr = case_when(
        {RELOADED: STRICT_RULE, ESCALATED: has_source_error}, otherwise=RETAINED
    )
    output_exprs = [
        f"if(outcome = '{RELOADED}', {field}, delivered.{field}) AS {field}"
        for field in CLAIM_FIELDS
    ]
    return (
        reviewed.selectExpr("*", *correction_exprs)
        .selectExpr("*", f"{outcome_expr} AS outcome")
        .selectExpr(*output_exprs, "outcome", *entries.columns)
    )
