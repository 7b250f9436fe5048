"""The HCPCS procedure code dimension and code usage in claims."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimyard.functions.codes import code_family, normalize_code, service_category
from claimyard.functions.dates import lenient_date
from claimyard.functions.sql import case_when, to_aliased_columns
from claimyard.operators.ranking import first_per_key

_TIE_BREAKERS = ("description", "short_description", "status", "termination_date")


def clean_codes(raw_df: DataFrame) -> DataFrame:
    """Select and normalize the six code columns, keeping every version of each non-null code."""
    return raw_df.filter("hcpc IS NOT NULL").select(
        *to_aliased_columns(
            hcpcs_code=normalize_code("hcpc"),
            description="trim(long_description)",
            short_description="trim(short_description)",
            status="trim(action_cd)",
            effective_date=lenient_date("act_eff_dt"),
            termination_date=lenient_date("term_dt"),
        )
    )


def get_latest_codes(cleaned_df: DataFrame) -> DataFrame:
    """Return the latest version of each code. Terminated codes are kept for historical claims."""
    order_by = [
        "effective_date DESC",
        *(f"{column} NULLS LAST" for column in _TIE_BREAKERS),
    ]
    return first_per_key(cleaned_df, ["hcpcs_code"], order_by)


def with_service_category(df: DataFrame) -> DataFrame:
    """Add the ``service_category`` of each row's code."""
    return df.selectExpr("*", f"{service_category('hcpcs_code')} AS service_category")


def with_code_family(df: DataFrame) -> DataFrame:
    """Add the ``code_family`` of each row's code."""
    return df.selectExpr("*", f"{code_family('hcpcs_code')} AS code_family")


def with_description(per_code_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add the ``description`` to a table that has one row per code."""
    return per_code_df.join(
        codes_df.select("hcpcs_code", "description"), "hcpcs_code", "left"
    )


def get_billed_code_families(claims_df: DataFrame) -> DataFrame:
    """Return each distinct billed code with its family."""
    return with_code_family(claims_df.select("hcpcs_code").distinct())


def count_code_usage(raw_claims_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Count rows per raw code. Case or padding mismatches show up as a null description."""
    counts_df = raw_claims_df.groupBy("hcpcs_code").agg(
        *to_aliased_columns(row_count="count(*)")
    )
    return with_description(counts_df, codes_df).select(
        "hcpcs_code", "description", "row_count"
    )


def code_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the codes ADDED, REMOVED or CHANGED between two dimensions, with old and new values."""
    attributes = [name for name in old_df.columns if name != "hcpcs_code"]
    before_df, after_df = (
        df.selectExpr("hcpcs_code", f"struct({', '.join(attributes)}) AS {version}")
        for version, df in (("old", old_df), ("new", new_df))
    )
    change_type_expr = case_when(
        {"ADDED": "old IS NULL", "REMOVED": "new IS NULL"}, "CHANGED"
    )
    attribute_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for side in ("old", "new")
        for name in attributes
    ]
    diff_df = before_df.join(after_df, "hcpcs_code", "full").filter("NOT (old <=> new)")
    return diff_df.selectExpr(
        "hcpcs_code", f"{change_type_expr} AS change_type", *attribute_exprs
    )
