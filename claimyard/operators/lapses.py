"""Find claims that reference a deactivated NPI or a terminated procedure code."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimyard.functions.dates import lenient_date, month_index
from claimyard.functions.identifiers import padded_id
from claimyard.functions.sql import to_aliased_columns
from claimyard.operators.lookup import Lookup
from claimyard.operators.roles import unpivot_roles
from claimyard.sources.tables import CLAIM_COLUMNS

STATUS_COLUMNS = ("npi", "npi_deactivation_date", "npi_reactivation_date")


def find_deactivated_provider_claims(
    claims: DataFrame, raw_registry: DataFrame
) -> DataFrame:
    """Return one row per claim and role whose NPI was deactivated for the entire claim month.

    Dates come from all raw registry rows for the NPI, because deactivations arrive as rows with no
    provider details, which the provider dimension drops. The inactive period runs from the latest
    deactivation before the claim month to the first reactivation on or after that date.
    """
    npi_col, deactivation_col, reactivation_col = STATUS_COLUMNS
    event_columns = to_aliased_columns(
        npi=padded_id(npi_col),
        off=lenient_date(deactivation_col),
        back=lenient_date(reactivation_col),
    )
    status_history = (
        raw_registry.select(*event_columns)
        .filter("off IS NOT NULL OR back IS NOT NULL")
        .groupBy("npi")
        .agg(
            *to_aliased_columns(
                deactivations="collect_set(off)", reactivations="collect_set(back)"
            )
        )
        .filter("size(deactivations) > 0")
    )
    last_deactivation = "array_max(filter(deactivations, day -> day < claim_month))"
    next_reactivation = (
        "array_min(filter(reactivations, day -> day >= deactivation_date))"
    )
    return (
        Lookup(status_history, "npi")
        .attach(unpivot_roles(claims, *CLAIM_COLUMNS), "npi")
        .filter("deactivations IS NOT NULL")
        .selectExpr("*", f"{last_deactivation} AS deactivation_date")
        .selectExpr("*", f"{next_reactivation} AS reactivation_date")
        .filter("deactivation_date IS NOT NULL")
        .filter(
            "reactivation_date IS NULL OR reactivation_date > last_day(claim_month)"
        )
        .select(
            "provider_role",
            "npi",
            *CLAIM_COLUMNS,
            "deactivation_date",
            "reactivation_date",
        )
    )


def find_terminated_code_claims(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Return claims dated after their code's termination month in the code dimension."""
    code_columns = ("description", "status", "termination_date")
    terminated = codes.filter("termination_date IS NOT NULL").select(
        "hcpcs_code", *code_columns
    )
    months_after = f"{month_index('claim_month')} - {month_index('termination_date')} AS months_after"
    joined = Lookup(terminated, "hcpcs_code").attach(claims, "hcpcs_code")
    return joined.filter("termination_date < claim_month").selectExpr(
        *CLAIM_COLUMNS, *code_columns, months_after
    )
