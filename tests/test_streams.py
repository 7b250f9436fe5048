"""Test that streams match batch results regardless of batching, arrival order and restarts."""

from __future__ import annotations

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimyard.plans.layers import Layers
from claimyard.queries.definitions import render_definition
from claimyard.sources import tables
from claimyard.streaming import claims, registry
from claimyard.streaming.arrivals import StreamSource
from tests.builders import make_arrow_table, claim, provider
from tests.compare import assert_matches_sql
from tests.stops import failing_writes

_SECONDS_PER_YEAR = 365 * 24 * 3600


@pytest.fixture
def run_roughly(spark, data_dir, warehouse, tmp_path):
    """Stream a table as three shuffled files, with one failed and one replayed micro-batch."""
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()

    def run(start_stream, source: tables.Table, output: tables.Table) -> None:
        rows = pq.read_table(source.path(data_dir))
        shuffled_indices = random.Random(23).sample(range(len(rows)), len(rows))

        def write_input_file(file_index: int) -> None:
            file = landing_dir / f"delivery-{file_index}.parquet"
            pq.write_table(rows.take(shuffled_indices[file_index::3]), file)
            # Give each file an older modification time than the previous one.
            os.utime(file, (0, (50 - file_index) * _SECONDS_PER_YEAR))

        def process_available_files() -> None:
            stream_source = StreamSource(str(landing_dir), files_per_batch=1)
            start_stream(spark, stream_source, warehouse.root).awaitTermination()

        write_input_file(0)
        process_available_files()
        write_input_file(1)
        with failing_writes(warehouse, output), pytest.raises(StreamingQueryException):
            process_available_files()

        # Restoring the checkpoint from before a micro-batch makes Spark replay that batch.
        checkpoint_dir = Path(warehouse.root, "_streams")
        checkpoint_backup = shutil.copytree(
            checkpoint_dir, tmp_path / "progress-before"
        )
        process_available_files()
        checkpoint_dir.rename(tmp_path / "progress-after")
        shutil.copytree(checkpoint_backup, checkpoint_dir)
        write_input_file(2)
        process_available_files()

    return run


def test_ingest_stores_every_row_exactly_once(run_roughly, warehouse, data_dir):
    run_roughly(claims.ingest_claims, tables.CLAIMS_RAW, tables.QUARANTINE)
    stage_df = warehouse.read(tables.CLAIMS_STAGE).select(*tables.CLAIM_COLUMNS)
    assert_matches_sql(stage_df, render_definition("claims_stage"), data_dir)
    quarantine_df = warehouse.read(tables.QUARANTINE).drop("load_timestamp", "load_id")
    assert_matches_sql(quarantine_df, render_definition("quarantine_entries"), data_dir)
    alert_count_sql = f"SELECT sum(alert_rows)::BIGINT AS n FROM ({render_definition('stream_claims_ingest')})"
    alert_count_df = warehouse.read(tables.CLAIM_ALERTS).selectExpr("count(*) AS n")
    assert_matches_sql(alert_count_df, alert_count_sql, data_dir)


@pytest.mark.parametrize(
    ("start", "source", "output", "name"),
    [
        (
            claims.track_monthly_spend,
            tables.CLAIMS_RAW,
            tables.LIVE_MONTHLY_SPEND,
            "stream_monthly_spend",
        ),
        (
            claims.monitor_invalid_npis,
            tables.CLAIMS_RAW,
            tables.LIVE_INVALID_RATES,
            "stream_invalid_npi_monitor",
        ),
        (
            registry.track_providers,
            tables.NPI_UPDATES,
            tables.LIVE_PROVIDERS,
            "stream_provider_updates",
        ),
    ],
    ids=["monthly spend", "invalid rates", "providers"],
)
def test_streaming_output_matches_batch_result(
    spark, run_roughly, warehouse, data_dir, start, source, output, name
):
    warehouse.replace(tables.PROVIDER_DIMENSION, Layers(spark, data_dir).providers)
    run_roughly(start, source, output)
    output_df = warehouse.read(output).drop("batch_id", "npi_bucket")
    assert_matches_sql(output_df, render_definition(name), data_dir)


def test_single_provider_upsert_rewrites_one_bucket(spark, warehouse, tmp_path):
    def ingest_updates(filename: str, rows: list[dict]) -> set[Path]:
        (tmp_path / "weeks").mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(tables.NPI_UPDATES, rows), tmp_path / "weeks" / filename
        )
        stream_source = StreamSource(str(tmp_path / "weeks"))
        registry.track_providers(
            spark, stream_source, warehouse.root
        ).awaitTermination()
        return set(Path(tables.LIVE_PROVIDERS.path(warehouse.root)).glob("*/*.parquet"))

    files_before = ingest_updates(
        "first.parquet", [provider(str(npi)) for npi in range(200)]
    )
    files_after = ingest_updates(
        "second.parquet", [provider("7", "NEW", updated="2025-01-01")]
    )
    assert (
        len({file.parent for file in files_before ^ files_after})
        == 1
        < len(files_before)
    )
    counts_df = (
        warehouse.read(tables.LIVE_PROVIDERS)
        .groupBy("first_name", "versions_seen")
        .count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [("ANN", 1, 199), ("NEW", 2, 1)]


def test_running_stream_processes_new_files(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    query = claims.track_monthly_spend(
        spark, StreamSource(str(landing_dir), "1 second"), warehouse.root
    )
    try:
        for file_count in (1, 2):
            staged_file = tmp_path / f"delivery-{file_count}.parquet"
            pq.write_table(
                make_arrow_table(tables.CLAIMS_RAW, [claim(paid=100)]), staged_file
            )
            staged_file.rename(landing_dir / staged_file.name)
            # The first call may return after a directory listing begun before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                warehouse.read(tables.LIVE_MONTHLY_SPEND).first().total_paid
                == 100 * file_count
            )
    finally:
        query.stop()
