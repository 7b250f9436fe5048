"""Streaming jobs that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.functions.sql import to_aliased_columns
from claimyard.operators import quality
from claimyard.plans.layers import Layers
from claimyard.queries.workspace import new_warehouse
from claimyard.sources import tables
from claimyard.streaming import claims, registry
from claimyard.streaming.arrivals import StreamSource


def stream_claims_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest claims as a stream and count staged, quarantined and alert rows per source file.

    A staged row raises an alert if its amount is implausible or contains a corrupt digit sequence.
    Counts are read back from the three output tables.
    """
    warehouse = new_warehouse(spark, data_dir, output_dir)
    source = StreamSource(tables.CLAIMS_RAW.path(data_dir))
    claims.ingest_claims(spark, source, warehouse.root).awaitTermination()
    outputs = {
        "staged_rows": (tables.CLAIMS_STAGE, "total_paid"),
        "quarantined_rows": (tables.QUARANTINE, "NULL"),
        "alert_rows": (tables.CLAIM_ALERTS, "NULL"),
    }
    output_dfs = [
        warehouse.read(table).select(
            "source_file_name", *to_aliased_columns(output=f"'{name}'", paid=paid_expr)
        )
        for name, (table, paid_expr) in outputs.items()
    ]
    count_exprs = {name: f"count_if(output = '{name}')" for name in outputs}
    agg_cols = to_aliased_columns(**count_exprs, staged_paid="sum(paid)")
    return quality.union_all(output_dfs).groupBy("source_file_name").agg(*agg_cols)


def stream_monthly_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the claims stream into monthly totals per service category, tracking late rows.

    A row is late if it arrives after the month following its claim month. Totals include late rows.
    """
    warehouse = new_warehouse(spark, data_dir, output_dir)
    source = StreamSource(tables.CLAIMS_RAW.path(data_dir))
    claims.track_monthly_spend(spark, source, warehouse.root).awaitTermination()
    return warehouse.read(tables.LIVE_MONTHLY_SPEND).drop("batch_id")


def stream_invalid_npi_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the invalid NPI rate per delivery date from the claims stream.

    This exposes a faulty feed on the day it arrives, long before its claim months are complete.
    """
    warehouse = new_warehouse(spark, data_dir, output_dir)
    source = StreamSource(tables.CLAIMS_RAW.path(data_dir))
    providers = Layers(spark, data_dir).registered
    claims.monitor_invalid_npis(
        spark, source, warehouse.root, providers
    ).awaitTermination()
    return warehouse.read(tables.LIVE_INVALID_RATES).drop("batch_id")


def stream_provider_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the weekly update files and return the latest version of each provider."""
    warehouse = new_warehouse(spark, data_dir, output_dir)
    source = StreamSource(tables.NPI_UPDATES.path(data_dir))
    registry.track_providers(spark, source, warehouse.root).awaitTermination()
    return warehouse.read(tables.LIVE_PROVIDERS).drop("batch_id", "npi_bucket")
