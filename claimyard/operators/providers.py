"""Provider registry cleaning, deduplication and state standardization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from claimyard.functions import places
from claimyard.functions.dates import lenient_date
from claimyard.functions.identifiers import padded_id
from claimyard.functions.names import (
    clean_name,
    full_name,
    is_valid_name,
    sanitized_name,
)
from claimyard.functions.sql import (
    literal,
    to_aliased_columns,
    over,
    map_lookup,
    trimmed_or_null,
)
from claimyard.operators.ranking import first_per_key
from claimyard.schemas import TAXONOMY_SLOTS
from claimyard.sources.tables import PROVIDER_COLUMNS

# Maps registry entity type codes to provider types.
PROVIDER_TYPES = {"1": "Individual", "2": "Organization"}

_NAME_SOURCES = {
    "first_name": "provider_first_name",
    "middle_name": "provider_middle_name",
    "last_name": "provider_last_name_legal_name",
    "org_name": "provider_organization_name_legal_business_name",
}
_MAILING = "provider_business_mailing_address"
_PRACTICE = "provider_business_practice_location_address"
# Maps each remaining attribute to its cleaning function and source registry column.
_ATTRIBUTE_SOURCES = {
    "entity_type_code": (trimmed_or_null, "entity_type_code"),
    "replacement_npi": (trimmed_or_null, "replacement_npi"),
    "credentials": (trimmed_or_null, "provider_credential_text"),
    "mailing_city": (trimmed_or_null, f"{_MAILING}_city_name"),
    "mailing_state": (trimmed_or_null, f"{_MAILING}_state_name"),
    "mailing_zip": (places.zip5, f"{_MAILING}_postal_code"),
    "practice_city": (trimmed_or_null, f"{_PRACTICE}_city_name"),
    "practice_state": (trimmed_or_null, f"{_PRACTICE}_state_name"),
    "practice_zip": (places.zip5, f"{_PRACTICE}_postal_code"),
    "enumeration_date": (lenient_date, "provider_enumeration_date"),
    "last_update_date": (lenient_date, "last_update_date"),
    "gender": (trimmed_or_null, "provider_sex_code"),
    "primary_taxonomy_code": (trimmed_or_null, "healthcare_provider_taxonomy_code_1"),
}
SOURCE_COLUMNS = (
    "npi",
    *_NAME_SOURCES.values(),
    *(source for _, source in _ATTRIBUTE_SOURCES.values()),
)

_NAMES = {
    name: clean_name(source, organization=name == "org_name")
    for name, source in _NAME_SOURCES.items()
}
_ATTRIBUTES = {
    **{
        name: clean_fn(source)
        for name, (clean_fn, source) in _ATTRIBUTE_SOURCES.items()
    },
    "provider_type": map_lookup("trim(entity_type_code)", PROVIDER_TYPES),
}
_HAS_IDENTITY = " OR ".join(
    [
        "trim(entity_type_code) <> ''",
        *(
            is_valid_name(_NAME_SOURCES[name])
            for name in ("org_name", "last_name", "first_name")
        ),
    ]
)

# Sort the latest version first. The other columns break ties, so deduplication is deterministic.
_DATES = ("last_update_date", "enumeration_date")
VERSION_ORDER = (
    *(f"{name} DESC" for name in _DATES),
    *(
        f"{name} NULLS LAST"
        for name in sorted(set(PROVIDER_COLUMNS) - {"npi", *_DATES})
    ),
)


def _with_display_name(df: DataFrame) -> DataFrame:
    full_name_expr = full_name("first_name", "middle_name", "last_name")
    return df.selectExpr("*", f"{full_name_expr} AS full_name").selectExpr(
        "*",
        "coalesce(full_name, org_name, 'Unknown Organization') AS provider_display_name",
        "nvl2(coalesce(full_name, org_name), 'VALID', 'NAME_MISSING_ORG') AS data_quality_flag",
    )


def clean_names(raw: DataFrame) -> DataFrame:
    """Return each registry row's cleaned names, full name, display name and missing-name flag."""
    return _with_display_name(
        raw.select(*to_aliased_columns(npi=padded_id("npi"), **_NAMES))
    )


def sanitize_names(raw: DataFrame) -> DataFrame:
    """Return each registry row's four name columns with the stricter sanitization applied."""
    name_exprs = {
        name: sanitized_name(source, organization=name == "org_name")
        for name, source in _NAME_SOURCES.items()
    }
    return raw.select(*to_aliased_columns(npi=padded_id("npi"), **name_exprs))


def clean_providers(raw: DataFrame) -> DataFrame:
    """Return the 22 cleaned provider columns for registry rows with a name or an entity type."""
    cleaned = raw.filter(_HAS_IDENTITY).select(
        *to_aliased_columns(npi=padded_id("npi"), **_NAMES, **_ATTRIBUTES)
    )
    return _with_display_name(cleaned).selectExpr(*PROVIDER_COLUMNS)


def get_registered_npis(raw: DataFrame) -> DataFrame:
    """Return the provider dimension's ``npi`` values without the cost of ranking versions."""
    return (
        raw.filter(_HAS_IDENTITY)
        .select(*to_aliased_columns(npi=padded_id("npi")))
        .distinct()
    )


def get_latest_providers(cleaned: DataFrame) -> DataFrame:
    """Return the latest record for each ``npi``, treating null as a key."""
    return first_per_key(cleaned, ["npi"], VERSION_ORDER)


def with_states(providers: DataFrame, extract: bool = False) -> DataFrame:
    """Add state codes for both addresses and a provider state that prefers the practice address.

    With ``extract``, also match state aliases and states within comma-separated text.
    """
    parse_state = places.extracted_state_code if extract else places.state_code
    state_columns = to_aliased_columns(
        practice_state_us=parse_state("practice_state"),
        mailing_state_us=parse_state("mailing_state"),
    )
    provider_state_expr = (
        "coalesce(practice_state_us, mailing_state_us) AS provider_state_us"
    )
    return providers.select("*", *state_columns).selectExpr("*", provider_state_expr)


def build_dimension(cleaned: DataFrame) -> DataFrame:
    """Build the provider dimension: the latest record per NPI, with standardized states."""
    return with_states(get_latest_providers(cleaned))


def with_contiguous_flag(providers: DataFrame) -> DataFrame:
    """Add ``is_continental_us``: 1 in the 48 contiguous states, else 0."""
    flag = (
        f"int({places.is_contiguous_state('provider_state_us')}) AS is_continental_us"
    )
    return providers.selectExpr("*", flag)


def state_reference(spark: SparkSession) -> DataFrame:
    """Build the reference table of state abbreviations and names used for matching."""
    values_sql = ", ".join(
        f"({literal(k)}, {literal(v)})" for k, v in places.JURISDICTIONS.items()
    )
    return spark.sql(f"VALUES {values_sql} AS states(state_abbr, state_name)").coalesce(
        1
    )


def state_distribution(providers: DataFrame) -> DataFrame:
    """Count providers by standardized state, including null."""
    return providers.groupBy("provider_state_us").agg(
        *to_aliased_columns(providers="count(*)")
    )


def find_unmapped_states(providers: DataFrame) -> DataFrame:
    """Return the state values that did not map to a state code, with affected provider counts."""
    address_kinds = ("practice", "mailing")
    stack_args = ", ".join(
        f"'{kind}', {kind}_state, {kind}_state_us" for kind in address_kinds
    )
    count_exprs = to_aliased_columns(
        providers="count(*)",
        providers_without_state="count_if(provider_state_us IS NULL)",
    )
    return (
        providers.selectExpr(
            f"stack(2, {stack_args}) AS (address_kind, state_text, code)",
            "provider_state_us",
        )
        .filter("code IS NULL")
        .groupBy("address_kind", "state_text")
        .agg(*count_exprs)
    )


def get_primary_taxonomy(raw: DataFrame) -> DataFrame:
    """Return each row's first populated taxonomy slot marked primary, falling back to slot 1."""
    slots = range(1, TAXONOMY_SLOTS + 1)
    codes = [
        trimmed_or_null(f"healthcare_provider_taxonomy_code_{slot}") for slot in slots
    ]
    when_clauses = " ".join(
        f"WHEN healthcare_provider_primary_taxonomy_switch_{slot} = 'Y' AND {code} IS NOT NULL"
        f" THEN {slot}"
        for slot, code in zip(slots, codes)
    )
    slot_expr = f"CASE {when_clauses} WHEN {codes[0]} IS NOT NULL THEN 1 END"
    return raw.selectExpr("*", f"{slot_expr} AS taxonomy_slot").selectExpr(
        f"{padded_id('npi')} AS npi",
        "taxonomy_slot",
        f"elt(taxonomy_slot, {', '.join(codes)}) AS primary_taxonomy_code",
    )


def null_safe_join_on_npi(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two DataFrames that have one row per ``npi``, using null-safe equality."""
    renamed_right = right.withColumnRenamed("npi", "_npi")
    return left.join(renamed_right, expr("npi <=> _npi"), how).drop("_npi")


def filter_newer_updates(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the cleaned ``updates`` that are new or supersede a record, with ``change_type``.

    Ties keep the existing record, so replayed and stale updates are no-ops.
    """
    incoming = build_dimension(updates).selectExpr("*", "true AS _offered")
    existing = null_safe_join_on_npi(
        dimension, updates.select("npi").distinct(), "left_semi"
    )
    candidates = existing.selectExpr("*", "false AS _offered").unionByName(incoming)
    change_type_expr = (
        f"if(count(*) {over(['npi'])} = 1, 'INSERTED', 'UPDATED') AS change_type"
    )
    latest = first_per_key(
        candidates.selectExpr("*", change_type_expr),
        ["npi"],
        [*VERSION_ORDER, "_offered"],
    )
    return latest.filter("_offered").drop("_offered")


def apply_updates(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the dimension with ``updates`` upserted by ``npi``."""
    unchanged = null_safe_join_on_npi(dimension, updates.select("npi"), "left_anti")
    return unchanged.unionByName(updates.selectExpr(*dimension.columns))
