"""Schemas and storage layouts of all warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from claimyard.functions.numbers import AMOUNT_TYPE
from claimyard.schemas import CLAIM_FIELDS, CODE_LIST_FIELDS, REGISTRY_FIELDS


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table, stored in a data folder as ``<name>.parquet``.

    ``partition`` is the partition column and ``order`` is the sort key, which let readers skip
    files and pages. A partition column that is not in ``columns`` is only used for appends.
    ``built_from`` lists the upstream tables; a change to any of them makes this table stale.
    """

    name: str
    columns: dict[str, str]
    partition: str | None = None
    order: str | None = None
    built_from: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def file_name(self) -> str:
        """The name of the table's file or folder."""
        return f"{self.name}.parquet"

    @property
    def is_appended_to(self) -> bool:
        """Whether the partition column only identifies appended runs and is not in the schema."""
        return self.partition is not None and self.partition not in self.columns

    def path(self, folder: str) -> str:
        """Return the table's path under ``folder``."""
        return f"{folder}/{self.file_name}"

    def only(self, *names: str) -> Table:
        """Return a copy of the table definition with only the given columns.

        Spark estimates a projection's size from the fraction of columns selected. Selecting the
        few populated columns of a sparse table would wrongly look small enough to broadcast.
        """
        return replace(self, columns={name: self.columns[name] for name in names})

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table using its declared schema."""
        df = spark.read.schema(self.schema).parquet(self.path(folder))
        return df.selectExpr(*self.columns) if self.partition else df


def _typed_columns(kind: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, kind)


def _text(*names: str) -> dict[str, str]:
    return _typed_columns("string", *names)


_SOURCE_FILE_COLUMN = _text("source_file_name")
_INGESTION_COLUMNS = _SOURCE_FILE_COLUMN | _typed_columns("timestamp", "received_at")
_LOAD_ID_COLUMN = _text("load_id")
_LINE_COLUMNS = (
    _text("file_name") | _typed_columns("bigint", "line_no") | _text("line_text")
)
_MONTH_COLUMN = _typed_columns("date", "claim_month")
_PAID_COLUMN = _typed_columns(AMOUNT_TYPE, "total_paid")
_MONTHLY_LAYOUT = {"partition": "claim_month", "order": "billing_provider_npi"}
_RAW_LINEAGE = ("claims_raw",)
_TYPED_LINEAGE = (*_RAW_LINEAGE, "claims_typed", "provider_dimension")
_FACT_LINEAGE = (*_TYPED_LINEAGE, "spending_fact")

# Raw source data.

CLAIMS_RAW = Table(
    "claims_raw", _text(*CLAIM_FIELDS) | _INGESTION_COLUMNS, partition="load_id"
)
CLAIMS_RESTATED = Table("claims_restated", CLAIMS_RAW.columns)
NPI_RAW = Table("npi_raw", _text(*REGISTRY_FIELDS))
NPI_UPDATES = Table("npi_updates", NPI_RAW.columns | _INGESTION_COLUMNS)
HCPCS_RAW = Table("hcpcs_raw", _text(*CODE_LIST_FIELDS))
CLAIMS_CSV = Table("claims_csv", _LINE_COLUMNS)
NPI_CSV = Table("npi_csv", _LINE_COLUMNS)
HCPCS_CSV = Table("hcpcs_csv", _LINE_COLUMNS)
QUARANTINE_REVIEWS = Table(
    "quarantine_reviews",
    _typed_columns("bigint", "review_id")
    | _text("column_name", "bad_value", "decision", "corrected_value")
    | _typed_columns("timestamp", "reviewed_at")
    | _text("note"),
)

# Staged claims and rejected rows.

CLAIM_COLUMNS = (
    _text("billing_provider_npi", "servicing_provider_npi", "hcpcs_code")
    | _MONTH_COLUMN
    | _typed_columns("bigint", "total_patients", "total_claim_lines")
    | _PAID_COLUMN
)
CLAIMS_TYPED = Table(
    "claims_typed", CLAIM_COLUMNS, **_MONTHLY_LAYOUT, built_from=_RAW_LINEAGE
)
CLAIMS_STAGE = Table(
    "claims_stage",
    CLAIM_COLUMNS | _SOURCE_FILE_COLUMN | _LOAD_ID_COLUMN,
    partition="load_id",
    built_from=_RAW_LINEAGE,
)
CLAIMS_LATEST = Table(
    "claims_latest",
    CLAIM_COLUMNS
    | _INGESTION_COLUMNS
    | _typed_columns("bigint", "versions")
    | _typed_columns(AMOUNT_TYPE, "superseded_paid"),
    **_MONTHLY_LAYOUT,
)
CLAIMS_SUPERSEDED = Table("claims_superseded", CLAIM_COLUMNS | _INGESTION_COLUMNS)
CLAIM_ALERTS = Table(
    "claim_alerts",
    CLAIM_COLUMNS | _SOURCE_FILE_COLUMN | _text("alert") | _LOAD_ID_COLUMN,
    partition="load_id",
)
QUARANTINE = Table(
    "quarantine",
    _typed_columns("timestamp", "load_timestamp")
    | _SOURCE_FILE_COLUMN
    | _text("error_category", "raw_row_content")
    | _LOAD_ID_COLUMN,
    partition="load_id",
)
REVIEW_OUTCOMES = Table(
    "review_outcomes",
    _text(*CLAIM_FIELDS, "outcome") | QUARANTINE.columns | _text("reload_id"),
    partition="reload_id",
)
GATE_PASSED = Table("gate_passed", CLAIMS_RAW.columns)
GATE_QUARANTINE = Table(
    "gate_quarantine",
    _text(*CLAIM_FIELDS)
    | _SOURCE_FILE_COLUMN
    | _text("failed_rules")
    | _LOAD_ID_COLUMN,
    partition="load_id",
)

# Load tracking: ingested files, and the staged load months included in each table build.

LOADED_FILES = Table(
    "loaded_files",
    _text("file_name", "fingerprint") | _LOAD_ID_COLUMN,
    partition="load_id",
)
CARRIED_LOADS = Table(
    "carried_loads", _text("build", "load_id") | _MONTH_COLUMN, partition="run_id"
)

# Dimensions.

HCPCS_CLEAN = Table(
    "hcpcs_clean",
    _text("hcpcs_code", "description", "short_description", "status")
    | _typed_columns("date", "effective_date", "termination_date"),
)
HCPCS_DIMENSION = Table("hcpcs_dimension", HCPCS_CLEAN.columns, order="hcpcs_code")
CODE_CHANGES = Table(
    "code_changes",
    _text("hcpcs_code", "change_type")
    | {
        f"{version}_{name}": data_type
        for version in ("old", "new")
        for name, data_type in HCPCS_DIMENSION.columns.items()
        if name != "hcpcs_code"
    }
    | _typed_columns("bigint", "fact_rows")
    | _PAID_COLUMN
    | _text("update_id"),
    partition="update_id",
)

PROVIDER_COLUMNS = (
    _text("npi", "entity_type_code", "replacement_npi")
    | _text(
        "org_name", "last_name", "first_name", "middle_name", "credentials", "full_name"
    )
    | _text("provider_type", "provider_display_name", "data_quality_flag")
    | _text("mailing_city", "mailing_state", "mailing_zip")
    | _text("practice_city", "practice_state", "practice_zip")
    | _typed_columns("date", "enumeration_date", "last_update_date")
    | _text("gender", "primary_taxonomy_code")
)
STATE_COLUMNS = _text("practice_state_us", "mailing_state_us", "provider_state_us")
PROVIDER_CLEAN = Table("provider_clean", PROVIDER_COLUMNS)
PROVIDER_DIMENSION = Table(
    "provider_dimension", PROVIDER_COLUMNS | STATE_COLUMNS, order="npi"
)
UNKNOWN_PROVIDERS = Table(
    "unknown_providers", _text("npi", "data_quality_flag"), built_from=_TYPED_LINEAGE
)
PROVIDER_MASTER = Table(
    "provider_master",
    _text("npi", "entity_type_code", "provider_type", "provider_display_name")
    | _text("primary_taxonomy_code", "provider_state_us", "data_quality_flag"),
    built_from=_TYPED_LINEAGE,
)
LEGACY_SERVICING_DIMENSION = Table(
    "legacy_servicing_dimension",
    _text("legacy_id", "provider_category")
    | _typed_columns("bigint", "claim_volume")
    | _text("sample_service_category"),
    built_from=_FACT_LINEAGE,
)
STATE_REFERENCE = Table("state_reference", _text("state_abbr", "state_name"))
DATE_DIMENSION = Table(
    "date_dimension",
    _typed_columns("date", "date_key")
    | _typed_columns(
        "int", "year", "quarter", "month", "day", "day_of_week", "week_of_year"
    )
    | _text("year_month", "year_month_text", "date_text", "month_name_year")
    | _text("month_name", "day_name", "year_quarter"),
)
SERVICE_CATEGORY_DIMENSION = Table(
    "service_category_dimension",
    _typed_columns("int", "category_key")
    | _text("service_category", "category_description"),
)

# Facts and summaries.

_CODE_ATTRIBUTES = _text("hcpcs_description", "hcpcs_short_description", "hcpcs_status")
_PROVIDER_PAIR_COLUMNS = _text(
    "billing_provider_npi", "billing_provider_state"
) | _text("servicing_provider_npi", "servicing_provider_state")
_MEASURE_COLUMNS = (
    _typed_columns("bigint", "total_claim_lines")
    | _PAID_COLUMN
    | _typed_columns("bigint", "total_patients")
)

SPENDING_FACT = Table(
    "spending_fact",
    CLAIM_COLUMNS
    | _text("service_category")
    | _text("billing_provider_state", "billing_provider_type", "billing_provider_name")
    | _text(
        "servicing_provider_state", "servicing_provider_type", "servicing_provider_name"
    )
    | _CODE_ATTRIBUTES,
    **_MONTHLY_LAYOUT,
    built_from=(*_RAW_LINEAGE, "provider_dimension", "hcpcs_dimension"),
)
PROVIDER_MONTHLY = Table(
    "provider_monthly",
    _MONTH_COLUMN
    | _PROVIDER_PAIR_COLUMNS
    | _text("service_category")
    | _MEASURE_COLUMNS,
    **_MONTHLY_LAYOUT,
)
HCPCS_MONTHLY = Table(
    "hcpcs_monthly",
    _MONTH_COLUMN
    | _PROVIDER_PAIR_COLUMNS
    | _text("hcpcs_code")
    | _CODE_ATTRIBUTES
    | _text("service_category")
    | _MEASURE_COLUMNS,
    **_MONTHLY_LAYOUT,
)
PROVIDER_ROLE_SUMMARY = Table(
    "provider_role_summary",
    _text("provider_role", "npi", "entity_type_code")
    | _typed_columns(AMOUNT_TYPE, "total_paid_amount"),
    built_from=_FACT_LINEAGE,
)
PROVIDER_ROLE_PERCENTILES = Table(
    "provider_role_percentiles",
    PROVIDER_ROLE_SUMMARY.columns
    | _typed_columns("double", "paid_amount_percentile", "paid_percentile_ascending"),
    built_from=_FACT_LINEAGE,
)

# Data integrity tables, and the results of each job's latest quality checks.

INVALID_NPI_TREND = Table(
    "invalid_npi_trend",
    _MONTH_COLUMN
    | _typed_columns(
        "bigint",
        "invalid_billing_count",
        "invalid_servicing_count",
        "total_invalid_npi",
    ),
    built_from=_FACT_LINEAGE,
)
INVALID_NPI_ANOMALIES = Table(
    "invalid_npi_anomalies",
    _MONTH_COLUMN
    | _typed_columns("bigint", "invalid_claims")
    | _text("anomaly_status"),
    built_from=_FACT_LINEAGE,
)
LAYER_COUNTS = Table(
    "layer_counts",
    _text("table_name")
    | _typed_columns(
        "bigint",
        "row_count",
        "null_id_rows",
        "distinct_ids",
        "null_code_rows",
        "distinct_codes",
    )
    | _text("job"),
    partition="job",
)
DUPLICATE_KEYS = Table(
    "duplicate_keys",
    _text("dataset", "key_value")
    | _typed_columns("bigint", "row_count")
    | _text("job"),
    partition="job",
)
ORPHAN_KEYS = Table(
    "orphan_keys",
    _text("key_type", "key_value")
    | _typed_columns("bigint", "claim_rows")
    | _text("job"),
    partition="job",
)
REFRESH_SUMMARY = Table(
    "refresh_summary",
    _text("table_name") | _typed_columns("bigint", "row_count") | _PAID_COLUMN,
)

# Streaming sink tables; batch_id is the last micro-batch applied.

_BATCH_ID_COLUMN = _typed_columns("bigint", "batch_id")

LIVE_MONTHLY_SPEND = Table(
    "live_monthly_spend",
    _MONTH_COLUMN
    | _text("service_category")
    | _typed_columns("bigint", "fact_rows", "late_rows")
    | _PAID_COLUMN
    | _typed_columns("bigint", "total_claims", "total_patients")
    | _BATCH_ID_COLUMN,
)
LIVE_INVALID_RATES = Table(
    "live_invalid_rates",
    _typed_columns("date", "received_date")
    | _typed_columns(
        "bigint",
        "total_rows",
        "billing_invalid_rows",
        "servicing_invalid_rows",
        "invalid_rows",
    )
    | _typed_columns("double", "invalid_rate")
    | _BATCH_ID_COLUMN,
)
LIVE_PROVIDERS = Table(
    "live_providers",
    PROVIDER_COLUMNS
    | _typed_columns("bigint", "versions_seen")
    | _BATCH_ID_COLUMN
    | _typed_columns("int", "npi_bucket"),
    partition="npi_bucket",
    order="npi",
)

ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, Table)
)
