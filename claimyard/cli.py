"""Command-line interface. See ``python -m claimyard --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimyard.functions.amounts import INCIDENT_YEAR
from claimyard.operators import quality
from claimyard.plans import loads, refresh, registry, repair, steps
from claimyard.queries.catalog import QUERIES
from claimyard.session import build_session
from claimyard.sources import landing, tables
from claimyard.sources.tables import Table
from claimyard.sources.warehouse import Warehouse
from claimyard.streaming.arrivals import StreamSource
from claimyard.streaming.claims import (
    ingest_claims,
    monitor_invalid_npis,
    track_monthly_spend,
)
from claimyard.streaming.registry import track_providers

_STREAMING_JOBS = {
    "ingest": ingest_claims,
    "monthly-spend": track_monthly_spend,
    "invalid-npis": monitor_invalid_npis,
    "providers": track_providers,
}
_MAX_DISPLAY_ROWS = 50


def _read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(path)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output, mode="errorifexists")
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None,
    store_in: str | None,
) -> None:
    """Run a built-in query against a directory of raw tables or a warehouse."""
    options = {"output_dir": store_in} if store_in else {}
    if not options.keys() <= inspect.signature(QUERIES[name]).parameters.keys():
        raise SystemExit(f"claimyard: {name} stores no tables")
    _write_or_show(QUERIES[name](spark, data_dir, **options), output)


def _run_sql(
    spark: SparkSession, warehouse_dir: str, statement: str, output: str | None
) -> None:
    """Run a Spark SQL statement with each warehouse table registered as a view of the same name."""
    Warehouse(spark, warehouse_dir).register_views()
    _write_or_show(spark.sql(statement), output)


def _check_files(spark: SparkSession, landing_dir: str, output: str | None) -> None:
    """Validate the headers and values of claim files in the landing directory before loading."""
    _write_or_show(
        quality.check_file_layout(
            landing.read_landing_with_headers(spark, landing_dir)
        ),
        output,
    )


def _show_quarantine(
    spark: SparkSession, warehouse_dir: str, output: str | None
) -> None:
    """Show quarantined row counts by load and file."""
    _write_or_show(steps.quarantine_history(Warehouse(spark, warehouse_dir)), output)


def _reload_months(spark: SparkSession, restated: str, warehouse_dir: str) -> None:
    """Overwrite entire months of the fact table from a Parquet table of restated raw claims."""
    repair.reload_months(
        spark, warehouse_dir, _read_parquet(spark, restated, tables.CLAIMS_RESTATED)
    )


def _rebuild_fact(
    spark: SparkSession, warehouse_dir: str, first_month: str, last_month: str
) -> None:
    """Add streamed and reprocessed rows to the fact table, for all months or a YYYY-MM range."""
    start, end = (
        date.fromisoformat(f"{month}-01") for month in (first_month, last_month)
    )
    repair.rebuild_months(spark, warehouse_dir, start, end)


def _validate_claims(
    spark: SparkSession, warehouse_dir: str, waive: Sequence[str]
) -> None:
    """Run the data quality gate on raw claims and write the valid and rejected rows."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    raw_df = warehouse.read(tables.CLAIMS_RAW)
    codes_df = warehouse.read(tables.HCPCS_DIMENSION)
    _, rejected = steps.run_quality_gate(warehouse, raw_df, codes_df, waive)
    steps.report_row_count(tables.GATE_QUARANTINE.name, rejected)


def _reprocess_quarantine(
    spark: SparkSession, reviews: str, warehouse_dir: str
) -> None:
    """Apply a Parquet table of reviews to quarantined rows and stage those that now pass."""
    reviews_df = _read_parquet(spark, reviews, tables.QUARANTINE_REVIEWS)
    outcomes_df = repair.reprocess_quarantine(spark, warehouse_dir, reviews_df)
    steps.report_metrics("reprocess", outcomes_df.groupBy("outcome").count())


def _update_providers(spark: SparkSession, updates: str, warehouse_dir: str) -> None:
    """Upsert a Parquet table of raw registry rows into the provider dimension."""
    registry.upsert_providers(
        spark, warehouse_dir, _read_parquet(spark, updates, tables.NPI_RAW)
    )


def _run_stream(
    spark: SparkSession,
    kind: str,
    arrivals: str,
    warehouse_dir: str,
    interval: str | None,
) -> None:
    """Stream incoming Parquet files, either once for available files or on a trigger interval."""
    _STREAMING_JOBS[kind](
        spark, StreamSource(arrivals, interval), warehouse_dir
    ).awaitTermination()


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimyard")
    parser.add_argument(
        "--cores", type=int, help="run on this machine, on so many threads"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            choices = {"name": QUERIES, "kind": _STREAMING_JOBS}.get(arg_name)
            subparser.add_argument(
                arg_name,
                choices=choices,
                metavar=None if arg_name == "kind" else arg_name,
            )
        return subparser

    add_command("load-codes", loads.load_codes, "landing_dir", "warehouse_dir")
    add_command("load-providers", loads.load_providers, "landing_dir", "warehouse_dir")
    add_command("load-claims", loads.load_claims, "landing_dir", "warehouse_dir")
    add_command(
        "load-raw-claims", loads.load_raw_claims, "landing_dir", "warehouse_dir"
    )
    add_command("add-claims", loads.add_claim_files, "landing_dir", "warehouse_dir")
    add_command("update-codes", loads.update_codes, "landing_dir", "warehouse_dir")
    add_command("refresh", refresh.refresh_warehouse, "source_dir", "warehouse_dir")
    add_command("refresh-analytics", refresh.refresh_analytics, "warehouse_dir")
    add_command("refresh-monthly", refresh.refresh_monthly_tables, "warehouse_dir")
    add_command("update-providers", _update_providers, "updates", "warehouse_dir")
    add_command("refresh-fact", registry.refresh_fact_providers, "warehouse_dir")
    add_command("reload", _reload_months, "restated", "warehouse_dir")
    rebuild_parser = add_command("rebuild", _rebuild_fact, "warehouse_dir")
    rebuild_parser.add_argument("first_month", nargs="?", default="0001-01")
    rebuild_parser.add_argument("last_month", nargs="?", default="9999-12")
    add_command("gate", _validate_claims, "warehouse_dir").add_argument(
        "--waive",
        nargs="*",
        default=(),
        metavar="RULE",
        help="rules to skip, such as NULL_ID",
    )
    add_command("repair", repair.repair_incident, "warehouse_dir").add_argument(
        "--year", type=int, default=INCIDENT_YEAR
    )
    add_command("reprocess", _reprocess_quarantine, "reviews", "warehouse_dir")
    add_command(
        "stream", _run_stream, "kind", "arrivals", "warehouse_dir"
    ).add_argument(
        "--interval",
        help='keep running, and look for new files this often, as in "10 minutes"',
    )
    query_parser = add_command("query", _run_query, "name", "data_dir")
    query_parser.add_argument(
        "--store-in", help="the warehouse folder for tables that the query stores"
    )
    for report_parser in (
        query_parser,
        add_command("sql", _run_sql, "warehouse_dir", "statement"),
        add_command("check-files", _check_files, "landing_dir"),
        add_command("show-quarantine", _show_quarantine, "warehouse_dir"),
    ):
        report_parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    handler = args.pop("run")
    cores = args.pop("cores")
    if handler is None:
        for name, query in sorted(QUERIES.items()):
            print(f"{name:36}{_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("claimyard").setLevel(logging.INFO)
    try:
        handler(build_session(cores), **args)
    except (FileNotFoundError, steps.CheckFailed) as exc:
        raise SystemExit(f"claimyard: {exc}") from exc
