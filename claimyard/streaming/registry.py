"""Structured Streaming job over incoming provider registry updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from claimyard.functions.sql import to_aliased_columns
from claimyard.operators import providers
from claimyard.sources import tables
from claimyard.sources.scratch import checkpoint_as_table
from claimyard.sources.warehouse import Warehouse, repartition_for_write
from claimyard.streaming.arrivals import StreamSource, with_batch_id

# Part of the storage layout: changing it requires a new table.
NUM_BUCKETS = 64


def _get_latest_with_counts(versions: DataFrame) -> DataFrame:
    counts_df = versions.groupBy("npi").agg(
        *to_aliased_columns(versions_seen="sum(versions_seen)")
    )
    latest_df = providers.get_latest_providers(versions.drop("versions_seen"))
    return providers.null_safe_join_on_npi(latest_df, counts_df, "inner")


def _upsert(warehouse: Warehouse, versions: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch exactly once, recording its batch ID in the same write as its data."""
    table = tables.LIVE_PROVIDERS
    bucket_expr = f"pmod(hash(npi), {NUM_BUCKETS}) AS npi_bucket"
    updates_df = checkpoint_as_table(
        versions.selectExpr("*", "1L AS versions_seen", bucket_expr)
    )
    if not warehouse.has(table):
        output_df = with_batch_id(_get_latest_with_counts(updates_df), batch_id)
        warehouse.replace(
            table,
            repartition_for_write(table, output_df, updates_df.count()),
            clustered=True,
        )
        return
    buckets = [
        bucket for (bucket,) in updates_df.select("npi_bucket").distinct().collect()
    ]
    existing_df = warehouse.read(table).filter(col("npi_bucket").isin(buckets))
    if existing_df.filter(f"batch_id >= {batch_id}").isEmpty():
        batch_npis_df = updates_df.select("npi").distinct()
        matched_df = providers.null_safe_join_on_npi(
            existing_df, batch_npis_df, "left_semi"
        ).select(*updates_df.columns)
        merged_df = with_batch_id(
            _get_latest_with_counts(matched_df.unionByName(updates_df)), batch_id
        )
        unchanged_df = providers.null_safe_join_on_npi(
            existing_df, batch_npis_df, "left_anti"
        )
        output_df = repartition_for_write(
            table,
            unchanged_df.unionByName(merged_df),
            existing_df.count() + updates_df.count(),
        )
        with warehouse.revision() as revision:
            revision.write(table, output_df, map(str, buckets), clustered=True)


def track_providers(
    spark: SparkSession, arrivals: StreamSource, warehouse_dir: str
) -> StreamingQuery:
    """Maintain a table with each provider's latest version and the number of versions seen.

    Versions are ranked by their own dates, so files may arrive out of order. The table serves as
    the streaming state. Each batch ranks only the providers it contains and rewrites only their buckets.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    stream = providers.clean_providers(arrivals.read(spark, tables.NPI_UPDATES))
    write_batch = partial(_upsert, warehouse)
    return arrivals.start(stream, warehouse, tables.LIVE_PROVIDERS.name, write_batch)
