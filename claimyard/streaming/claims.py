"""Structured Streaming jobs over incoming raw claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimyard.concurrency import run_concurrently
from claimyard.functions.dates import to_utc_date
from claimyard.operators import integrity, quarantine, spending, staging
from claimyard.operators.roles import ID_COLUMNS
from claimyard.plans import steps
from claimyard.plans.layers import fact_rows
from claimyard.plans.lineage import Load
from claimyard.sources import tables
from claimyard.sources.warehouse import Warehouse
from claimyard.streaming.arrivals import StreamSource, merge_batch, with_batch_id

# A row is late if it is received at least this many calendar months after its claim month.
_LATE_AFTER_MONTHS = 2
_STATE_PARTITIONS = 4


def ingest_claims(
    spark: SparkSession, arrivals: StreamSource, warehouse_dir: str
) -> StreamingQuery:
    """Stage valid claims, quarantine invalid ones, and raise alerts on suspicious staged amounts.

    Each micro-batch overwrites its own partition of the three tables, so replays are idempotent.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    alert_expr = quarantine.failed_rules(quarantine.build_amount_rules("total_paid"))

    def stage_and_alert(raw_df: DataFrame, load: Load) -> None:
        staged_df = warehouse.put_partition(
            tables.CLAIMS_STAGE, load.id, staging.stage_claims(raw_df)
        )
        alerts_df = staged_df.selectExpr("*", f"{alert_expr} AS alert").filter(
            "alert <> ''"
        )
        warehouse.put_partition(tables.CLAIM_ALERTS, load.id, alerts_df)

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        load = Load.streamed(batch_id)
        run_concurrently(
            spark,
            lambda: stage_and_alert(raw_df, load),
            lambda: steps.append_rejected(warehouse, raw_df, load),
        )

    stream = arrivals.read(spark, tables.CLAIMS_RAW)
    return arrivals.start(stream, warehouse, "ingest_claims", write_batch)


def _read_typed_stream(spark: SparkSession, arrivals: StreamSource) -> DataFrame:
    typed_df = staging.cast_claims(
        arrivals.read(spark, tables.CLAIMS_RAW), keep=["received_at"]
    )
    return typed_df.selectExpr("*", f"{to_utc_date('received_at')} AS received_date")


def track_monthly_spend(
    spark: SparkSession, arrivals: StreamSource, warehouse_dir: str
) -> StreamingQuery:
    """Maintain totals per month and service category; late rows count toward their claim month.

    The aggregation state has one row per month and category, so it never needs to expire. Spark
    opens a state store per shuffle partition, so the stream uses its own session with few partitions.
    """
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)
    warehouse = Warehouse.open(spark, warehouse_dir)
    table = tables.LIVE_MONTHLY_SPEND
    totals_df = spending.compute_totals(
        fact_rows(_read_typed_stream(stream_session, arrivals)),
        "claim_month",
        "service_category",
        fact_rows="count(*)",
        late_rows=f"count_if(received_date >= add_months(claim_month, {_LATE_AFTER_MONTHS}))",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace(table, with_batch_id(batch_df, batch_id))

    return arrivals.start(
        totals_df, warehouse, table.name, write_batch, mode="complete"
    )


def monitor_invalid_npis(
    spark: SparkSession,
    arrivals: StreamSource,
    warehouse_dir: str,
    providers: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain the invalid NPI rate for each UTC received date.

    Claims are validated against a snapshot of ``providers`` taken when the stream starts.
    ``providers`` defaults to the warehouse's provider dimension.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    table = tables.LIVE_INVALID_RATES
    providers = (
        warehouse.read(tables.PROVIDER_DIMENSION) if providers is None else providers
    )
    validator = integrity.RegistryValidator(providers)

    def sum_daily_counts(counts_df: DataFrame) -> DataFrame:
        return integrity.sum_invalid_counts(counts_df, "received_date")

    def write_batch(claims_df: DataFrame, batch_id: int) -> None:
        counts_df = integrity.count_invalid_rows(validator(claims_df), "received_date")
        merge_batch(warehouse, table, counts_df, batch_id, sum_daily_counts)

    stream = _read_typed_stream(spark, arrivals).select(*ID_COLUMNS, "received_date")
    return arrivals.start(stream, warehouse, table.name, write_batch)
