"""Deduplication of resubmitted claims."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimyard.functions.numbers import AMOUNT_TYPE
from claimyard.functions.sql import to_aliased_columns
from claimyard.operators.lookup import Lookup
from claimyard.operators.ranking import first_per_key
from claimyard.operators.roles import ID_COLUMNS
from claimyard.sources.scratch import checkpoint_as_table

# No delimiter is needed because only the code varies in length. If any component is missing, the
# key is null and never matches.
_CLAIM_KEY = (
    f"concat({', '.join(ID_COLUMNS)}, string(claim_month), nullif(hcpcs_code, ''))"
)
_VERSION_ORDER = (
    "received_at DESC",
    "total_paid DESC",
    "total_claim_lines DESC",
    "total_patients DESC",
    "source_file_name NULLS LAST",
)


def split_versions(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split claims into their latest versions and the superseded rows.

    ``claims`` are typed rows with a source file and arrival time. Rows with the same provider pair,
    code and month are versions of one claim; rows missing any of these are never deduplicated. Each
    latest row has a ``versions`` count and ``superseded_paid``, the sum of the other versions'
    amounts. Duplicates are rare, so only claims with multiple versions are ranked.
    """
    agg_exprs = to_aliased_columns(versions="count(*)", _all_paid="sum(total_paid)")
    duplicate_keys = (
        claims.groupBy(*to_aliased_columns(_claim=_CLAIM_KEY))
        .agg(*agg_exprs)
        .filter("versions > 1")
    )
    flagged = Lookup(duplicate_keys, "_claim").attach(claims, _CLAIM_KEY)
    duplicates = checkpoint_as_table(flagged.filter("versions IS NOT NULL"))
    latest = first_per_key(duplicates, [_CLAIM_KEY], _VERSION_ORDER)
    columns = claims.columns

    superseded_paid = (
        "coalesce(_all_paid, 0) - coalesce(total_paid, 0) AS superseded_paid"
    )
    default_cols = to_aliased_columns(
        versions="1L", superseded_paid=f"CAST(0 AS {AMOUNT_TYPE})"
    )
    unique_claims = flagged.filter("versions IS NULL").select(*columns, *default_cols)
    return (
        unique_claims.unionByName(
            latest.selectExpr(*columns, "versions", superseded_paid)
        ),
        duplicates.select(*columns).exceptAll(latest.select(*columns)),
    )
