"""Data quality checks on row counts, keys and joins. Each returns its results as a DataFrame."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimyard.functions.amounts import is_incident_outlier
from claimyard.functions.codes import normalize_code
from claimyard.functions.dates import is_month, month_start
from claimyard.functions.identifiers import padded_id
from claimyard.functions.measures import percentage
from claimyard.functions.numbers import amount, is_number
from claimyard.functions.sql import literal, matches_regex, to_aliased_columns, is_in
from claimyard.operators.roles import ID_COLUMNS
from claimyard.operators.staging import LENIENT_RULE, STRICT_RULE
from claimyard.schemas import CLAIM_FIELDS
from claimyard.sources.landing import CLAIMS_LAYOUT, HAS_TEXT

# ID and code column names used by the different layers. The primary ID column comes first.
_ID_COLUMN_VARIANTS = (CLAIM_FIELDS[:2], ID_COLUMNS, ("npi",))
_CODE_COLUMN_VARIANTS = (("hcpcs_code",), ("hcpc",))

# Maps each claim foreign key column to the dimension key it references.
_DIMENSION_KEY_BY_COLUMN = {
    **dict.fromkeys(ID_COLUMNS, "npi"),
    "hcpcs_code": "hcpcs_code",
}
_IS_ORPHAN = "key_value IS NOT NULL AND NOT matched"

FACT_GRAIN = (*ID_COLUMNS, "hcpcs_code", "claim_month")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def _build_key_count_exprs(
    df: DataFrame, column_variants: Sequence[Sequence[str]]
) -> tuple[str, str]:
    """Build SQL for the null-key and distinct-key counts; both are null if the column is absent."""
    for columns in column_variants:
        if columns[0] in df.columns:
            has_null_key = " OR ".join(f"{column} IS NULL" for column in columns)
            return f"count_if({has_null_key})", f"count(DISTINCT {columns[0]})"
    return "bigint(NULL)", "bigint(NULL)"


def layer_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's row count and the null and distinct counts of its IDs and codes."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        null_ids, distinct_ids = _build_key_count_exprs(df, _ID_COLUMN_VARIANTS)
        null_codes, distinct_codes = _build_key_count_exprs(df, _CODE_COLUMN_VARIANTS)
        return df.select(
            *to_aliased_columns(
                table_name=literal(name),
                row_count="count(*)",
                null_id_rows=null_ids,
                distinct_ids=distinct_ids,
                null_code_rows=null_codes,
                distinct_codes=distinct_codes,
            )
        )

    return union_all([profile_table(name, df) for name, df in tables.items()])


def _count_by_key(df: DataFrame, *key_columns: str) -> DataFrame:
    return df.groupBy(*key_columns).agg(*to_aliased_columns(uses="count(*)"))


def _sum_uses_where(condition: str = "true") -> str:
    return f"coalesce(sum(uses) FILTER (WHERE {condition}), 0)"


def derive_claim_layer_counts(raw: DataFrame) -> DataFrame:
    """Derive :func:`layer_counts` results for all four claim layers from one raw scan.

    Raw IDs and codes are counted along with flags for the layers that would include their rows.
    """
    is_outlier = is_incident_outlier(
        month_start("claim_from_month"), amount("total_paid")
    )
    layer_filters = {
        "claims_raw": "true",
        "claims_typed": LENIENT_RULE,
        "claims_stage": STRICT_RULE,
        "spending_fact": f"{LENIENT_RULE} AND NOT {is_outlier}",
    }
    billing_column, servicing_column = CLAIM_FIELDS[:2]
    flags = layer_filters | {
        "lacks_id": f"{billing_column} IS NULL OR {servicing_column} IS NULL"
    }
    keys = raw.select(
        *to_aliased_columns(**flags, id=billing_column, code="hcpcs_code")
    )
    keys = _count_by_key(
        keys.unpivot(list(flags), ["id", "code"], "kind", "key"), *flags, "kind", "key"
    )

    normalized_key = f"if(kind = 'id', {padded_id('key')}, {normalize_code('key')})"
    layer_keys = (
        keys.unpivot(
            ["lacks_id", "kind", "key", "uses"],
            list(layer_filters),
            "table_name",
            "reached",
        )
        .filter("reached")
        .withColumn(
            "key", expr(f"if(table_name = 'claims_raw', key, {normalized_key})")
        )
    )
    all_layers = raw.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, layer_filters))})) AS table_name"
    )
    agg_exprs = to_aliased_columns(
        row_count=_sum_uses_where("kind = 'id'"),
        null_id_rows=_sum_uses_where("kind = 'id' AND lacks_id"),
        distinct_ids="count(DISTINCT key) FILTER (WHERE kind = 'id')",
        null_code_rows=_sum_uses_where("kind = 'code' AND key IS NULL"),
        distinct_codes="count(DISTINCT key) FILTER (WHERE kind = 'code')",
    )
    combined = layer_keys.unionByName(all_layers, allowMissingColumns=True)
    return combined.groupBy("table_name").agg(*agg_exprs)


def duplicate_keys(dataset: str, df: DataFrame, key: str) -> DataFrame:
    """Return the keys, including null, that appear in more than one row."""
    duplicates = _count_by_key(df, key).filter("uses > 1")
    return duplicates.select(
        *to_aliased_columns(dataset=literal(dataset), key_value=key, row_count="uses")
    )


def match_foreign_keys(
    df: DataFrame,
    foreign_keys: Mapping[str, tuple[str, DataFrame]],
    exempt: Collection[str] = (),
) -> DataFrame:
    """Return the row count (``uses``) and ``matched`` flag per foreign key and ``key_value``.

    ``foreign_keys`` maps each name to a (column, dimension) pair. All columns are counted in one
    scan, and only distinct keys are joined to avoid skew. For the names in ``exempt``, rows
    flagged ``is_exempt`` are excluded.
    """
    fk_columns = to_aliased_columns(
        **{name: column for name, (column, _) in foreign_keys.items()}
    )
    dimension_keys = [
        dimension.select(
            *to_aliased_columns(
                key_type=literal(name),
                key_value=_DIMENSION_KEY_BY_COLUMN[column],
                matched="true",
            )
        )
        for name, (column, dimension) in foreign_keys.items()
    ]
    join_keys = ["key_type", "key_value"]
    fk_values = df.unpivot(["is_exempt"] if exempt else [], fk_columns, *join_keys)
    if exempt:
        fk_values = fk_values.filter(f"NOT (is_exempt AND {is_in('key_type', exempt)})")
    return (
        _count_by_key(fk_values, *join_keys)
        .join(union_all(dimension_keys), join_keys, "left")
        .fillna(False, "matched")
    )


def orphan_keys(
    claims: DataFrame,
    providers: DataFrame | None = None,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Return the billing NPIs and codes missing from the given dimensions, with row counts."""
    foreign_keys = {
        "billing": ("billing_provider_npi", providers),
        "code": ("hcpcs_code", codes),
    }
    keys_to_check = {
        name: reference
        for name, reference in foreign_keys.items()
        if reference[1] is not None
    }
    orphans = match_foreign_keys(claims, keys_to_check).filter(_IS_ORPHAN)
    return orphans.selectExpr("key_type", "key_value", "uses AS claim_rows")


def _summarize_matches(
    matches: DataFrame, key_types: Collection[str], condition: str
) -> DataFrame:
    """Return ``name``, ``total`` rows and ``hits`` per key type, even when there are no claims."""
    stack_args = ", ".join(
        f"{name}, {_sum_uses_where(f'key_type = {name}')}, {_sum_uses_where(f'key_type = {name} AND {condition}')}"
        for name in map(literal, key_types)
    )
    return matches.selectExpr(
        f"stack({len(key_types)}, {stack_args}) AS (name, total, hits)"
    )


def count_uniqueness_violations(
    constraint_name: str,
    df: DataFrame,
    key_columns: Sequence[str],
    nullable: bool = False,
) -> DataFrame:
    """Return a one-row count of rows with a duplicate key or, unless ``nullable``, a null in it."""
    violation_conditions = [
        "uses > 1",
        *(f"{column} IS NULL" for column in key_columns if not nullable),
    ]
    agg_exprs = to_aliased_columns(
        constraint_name=literal(constraint_name),
        checked_rows=_sum_uses_where(),
        violating_rows=_sum_uses_where(" OR ".join(violation_conditions)),
    )
    return _count_by_key(df, *key_columns).select(*agg_exprs)


def constraint_violations(
    fact: DataFrame, providers: DataFrame, codes: DataFrame
) -> DataFrame:
    """Check the star schema's key and grain constraints, which Parquet cannot enforce."""
    foreign_keys = {
        "fk_billing": ("billing_provider_npi", providers),
        "fk_servicing": ("servicing_provider_npi", providers),
        "fk_hcpcs": ("hcpcs_code", codes),
    }
    uniqueness_checks = [
        count_uniqueness_violations("pk_provider", providers, ["npi"]),
        count_uniqueness_violations("pk_hcpcs", codes, ["hcpcs_code"]),
        count_uniqueness_violations("fact_grain", fact, FACT_GRAIN, nullable=True),
    ]
    return union_all(uniqueness_checks).union(
        _summarize_matches(
            match_foreign_keys(fact, foreign_keys), foreign_keys, _IS_ORPHAN
        )
    )


def compute_key_coverage(
    df: DataFrame,
    foreign_keys: Mapping[str, tuple[str, DataFrame]],
    exempt: Collection[str] = (),
) -> DataFrame:
    """Compute matched and unmatched row counts and percentages for each foreign key."""
    return _summarize_matches(
        match_foreign_keys(df, foreign_keys, exempt), foreign_keys, "matched"
    ).select(
        *to_aliased_columns(
            check_name="name",
            total_rows="total",
            matched_rows="hits",
            unmatched_rows="total - hits",
            matched_pct=percentage("hits", "total"),
            unmatched_pct=percentage("total - hits", "total"),
        )
    )


def compute_join_coverage(
    typed_claims: DataFrame,
    fact: DataFrame | None,
    providers: DataFrame,
    codes: DataFrame,
) -> DataFrame:
    """Compute billing provider coverage of claims, and name and description coverage of fact rows.

    Every provider has a display name, so a fact row has one exactly when its billing NPI matches.
    If ``fact`` is None, its rows are derived from the typed claims in the same scan.
    """
    billing_fk = ("billing_provider_npi", providers)
    description_fk = ("hcpcs_code", codes.filter("description IS NOT NULL"))
    typed_checks = {"billing_match": billing_fk}
    fact_checks = {"billing_name": billing_fk, "hcpcs_description": description_fk}
    if fact is not None:
        return compute_key_coverage(typed_claims, typed_checks).unionByName(
            compute_key_coverage(fact, fact_checks)
        )
    exempt_flag = to_aliased_columns(
        is_exempt=is_incident_outlier("claim_month", "total_paid")
    )
    return compute_key_coverage(
        typed_claims.select("*", *exempt_flag),
        typed_checks | fact_checks,
        exempt=fact_checks,
    )


def count_by_match_status(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return row counts and percentages for billing NPIs MATCHED or UNMATCHED in the registry."""
    return (
        match_foreign_keys(claims, {"billing": ("billing_provider_npi", providers)})
        .groupBy(
            *to_aliased_columns(match_status="if(matched, 'MATCHED', 'UNMATCHED')")
        )
        .agg(*to_aliased_columns(row_count="sum(uses)"))
        .select(
            "*",
            *to_aliased_columns(
                pct_of_total=percentage("row_count", "sum(row_count) OVER ()")
            ),
        )
    )


def check_file_layout(lines: DataFrame) -> DataFrame:
    """Validate the header of each landed claims file and count its invalid lines.

    ``lines`` has ``file_name``, ``line_text`` and ``header_rank``, whose lowest non-null value
    marks the header. All lines are counted in one pass, then the header is subtracted.
    """

    def is_unparseable(*fields: str, validator=is_number) -> str:
        values = [f"fields[{CLAIM_FIELDS.index(field)}]" for field in fields]
        return " OR ".join(
            f"({value} IS NOT NULL AND NOT {validator(value)})" for value in values
        )

    line_checks = {
        "records": "fields IS NOT NULL",
        "malformed_lines": f"fields IS NULL AND {HAS_TEXT}",
        "bad_id_records": is_unparseable(*CLAIM_FIELDS[:2]),
        "bad_month_records": is_unparseable("claim_from_month", validator=is_month),
        "bad_measure_records": is_unparseable(
            "total_patients", "total_claim_lines", "total_paid"
        ),
    }
    matches_header = matches_regex(
        "line_text", "(?i)" + ",".join(f'(?:{f}|"{f}")' for f in CLAIM_FIELDS)
    )
    flagged = lines.selectExpr(
        "*", f"if({CLAIMS_LAYOUT.is_record}, {CLAIMS_LAYOUT.values}, NULL) AS fields"
    ).select(
        "file_name",
        "header_rank",
        *to_aliased_columns(titles=matches_header, **line_checks),
    )

    def header_has_flag(flag: str) -> str:
        return f"(min_by({flag}, header_rank) IS TRUE)"

    count_exprs = {
        name: f"count_if({name}) - int{header_has_flag(name)}" for name in line_checks
    }
    return flagged.groupBy("file_name").agg(
        *to_aliased_columns(header_ok=header_has_flag("titles"), **count_exprs)
    )
