"""Staging queries that parse raw text into typed claims and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.functions.sql import literal
from claimyard.operators import quality, quarantine
from claimyard.plans import steps
from claimyard.plans.layers import Layers
from claimyard.plans.lineage import Load
from claimyard.queries.workspace import new_warehouse, session_warehouse
from claimyard.sources import landing, tables


def claims_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed claims with a valid month, including those with missing or legacy identifiers.

    Reports are built on these rows because the integrity checks need the identifiers that strict
    staging rejects.
    """
    return Layers(spark, data_dir).typed


def claims_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write typed claims that pass strict validation to the staging table.

    A claim is valid if both identifiers are numeric, its month is valid and it has a code. All
    other claims are handled by :func:`claims_quarantine`.
    """
    raw_claims = Layers(spark, data_dir).raw_claims
    staged_claims = steps.store_stage(
        new_warehouse(spark, data_dir, output_dir), raw_claims, Load()
    )
    steps.report_row_count(tables.CLAIMS_STAGE.name, staged_claims)
    return staged_claims


def claims_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append structurally invalid claims to the quarantine table and return the new entries.

    Each entry holds the file name and the raw fields as JSON, so the row can be audited and
    corrected later. Entries from earlier runs are preserved.
    """
    raw_claims = Layers(spark, data_dir).raw_claims
    return steps.append_rejected(
        session_warehouse(spark, data_dir, output_dir), raw_claims, Load()
    )


def quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count structurally invalid claims per source file.

    Files with no rejected rows are omitted. A high rejection rate suggests an upstream problem.
    """
    return quarantine.count_rejections(Layers(spark, data_dir).raw_claims)


def quarantine_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected rows from four loads and count the entries by load, file and category.

    The loads are the raw claims, restated claims, landed files, and restated claims again.
    The quarantine table is an audit trail, so a repeated load appends new entries.
    """
    layers = Layers(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir, output_dir)
    restated_claims = layers.source(tables.CLAIMS_RESTATED)
    layout = landing.CLAIMS_LAYOUT
    lines = landing.filter_data_lines(layers.source(tables.CLAIMS_CSV))
    landed_claims = landing.parse_records(lines, layout)
    for claims in (layers.raw_claims, restated_claims, landed_claims, restated_claims):
        load = Load()
        steps.append_rejected(warehouse, claims, load)
        if claims is landed_claims:
            steps.append_malformed(
                warehouse, landing.get_malformed_lines(lines, layout), load
            )
    return steps.quarantine_history(warehouse)


def ingestion_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ingestion quality checks and return the quarantined rows with their failed rules.

    The checks detect missing or malformed identifiers, missing or unlisted codes, and amounts
    that are too large or contain a corrupt digit sequence. Passing rows are written unchanged.
    """
    layers = Layers(spark, data_dir)
    warehouse = session_warehouse(spark, data_dir, output_dir)
    _, rejected_claims = steps.run_quality_gate(
        warehouse, layers.raw_claims, layers.codes
    )
    return rejected_claims


def file_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landed claims files for bad headers, malformed lines and parse errors before loading.

    Columns are loaded by position, so swapped or added columns would otherwise go undetected.
    They show up here as a header mismatch and unparseable values throughout the file.
    """
    lines = Layers(spark, data_dir).source(tables.CLAIMS_CSV)
    return quality.check_file_layout(
        lines.selectExpr("*", "if(line_no = 1, 1, NULL) AS header_rank")
    )


def registry_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line of the landed registry files into its 330 fields."""
    lines = landing.filter_data_lines(Layers(spark, data_dir).source(tables.NPI_CSV))
    return landing.parse_records(lines, landing.REGISTRY_LAYOUT)


def code_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line of the landed code list files into its 48 fields."""
    lines = landing.filter_data_lines(Layers(spark, data_dir).source(tables.HCPCS_CSV))
    return landing.parse_records(lines, landing.CODE_LIST_LAYOUT)


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines that a load would skip, across all landed datasets."""
    layers = Layers(spark, data_dir)
    csv_sources = {
        "claims": (tables.CLAIMS_CSV, landing.CLAIMS_LAYOUT),
        "provider": (tables.NPI_CSV, landing.REGISTRY_LAYOUT),
        "hcpcs": (tables.HCPCS_CSV, landing.CODE_LIST_LAYOUT),
    }
    malformed_dfs = []
    for dataset, (table, layout) in csv_sources.items():
        lines = landing.get_malformed_lines(
            landing.filter_data_lines(layers.source(table)), layout
        )
        malformed_dfs.append(lines.selectExpr(f"{literal(dataset)} AS dataset", "*"))
    return quality.union_all(malformed_dfs)
