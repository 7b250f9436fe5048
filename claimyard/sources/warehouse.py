"""A folder of Parquet tables with idempotent write operations.

A table derived from other tables is simply overwritten: after a failure, rerunning the job
rebuilds it. A table derived from *itself* would lose rows if the overwrite were interrupted, so
such changes go through :meth:`Warehouse.revision`. Only one job should write to a warehouse at
a time.

Before a table changes, its existing downstream tables are marked stale. The marker is cleared
when they are replaced, so a failure never leaves a stale table looking up to date.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import asdict
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from claimyard.concurrency import run_concurrently
from claimyard.session import parquet_codec, setting
from claimyard.sources.files import Folder, OwnedFolder
from claimyard.sources.tables import ALL_TABLES, Table

ROWS_PER_TASK_SETTING = "spark.claimyard.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_500_000

_OVERWRITE_MODE_OPTION = "partitionOverwriteMode"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SUCCESS_MARKER = "_SUCCESS"
_NOTES = "_notes.json"
_OUTDATED_BY = "_outdated_by_"
_DRAFTS, _OWN_TABLES = "_drafts", "_tables"
_CHANGES = "_changes.json"
_APPROVED = "_APPROVED"
_PUBLISHED = "_PUBLISHED"

# Sorting needs many times the on-disk size in memory. Tables up to this size still fit one task.
_SMALL_TABLE_BYTES = 16 * 1024 * 1024
# Limit the file size, since a task that rewrites a file of a sorted table sorts all of its rows.
_ROWS_PER_FILE = 500_000
# Below this row count, a separate task and its output files are not worth the overhead.
_MIN_ROWS_PER_TASK = 25_000


def new_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Reads and writes the tables under one root folder."""

    def __init__(
        self, spark: SparkSession, root: str, synced_tables: Collection[str] = ()
    ) -> None:
        """Tables in ``synced_tables`` are updated together, so do not mark each other stale."""
        self.spark = spark
        self.root = str(root)
        self._in_step = synced_tables
        self._folder = Folder(spark, self.root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the warehouse, first completing any revision whose publish was interrupted."""
        warehouse = cls(spark, root)
        for revision_id in warehouse.unfinished_revisions():
            staging = cls(spark, f"{warehouse.root}/{_DRAFTS}/{revision_id}")
            warehouse._publish(staging)
            staging._folder.write(_PUBLISHED)
        return warehouse

    def lies_at(self, path: str) -> bool:
        """Return whether ``path`` resolves to this warehouse's root."""
        return Folder(self.spark, str(path)).uri == self._folder.uri

    def keeps(self, table: Table) -> bool:
        """Return whether an optional table exists, even if its last write was interrupted."""
        return self._folder.has(table.file_name)

    def has(self, table: Table) -> bool:
        """Return whether the table was fully written, based on its success marker."""
        return self._folder.has(f"{table.file_name}/{_SUCCESS_MARKER}")

    def wrote(self, table: Table) -> bool:
        """Return whether a job, rather than an external source, started writing the table here."""
        return self._folder.has(f"{_OWN_TABLES}/{table.name}")

    def outdated_by(self, table: Table) -> set[str]:
        """Return the names of the upstream tables that have changed since ``table`` was built."""
        markers = {
            name: f"{table.file_name}/{_OUTDATED_BY}{name}" for name in table.built_from
        }
        existing = {
            name: marker for name, marker in markers.items() if self._folder.has(marker)
        }
        return {name for name, marker in existing.items() if self._folder.read(marker)}

    def is_current(self, table: Table) -> bool:
        """Return whether the table is complete and up to date with its upstream tables."""
        return self.has(table) and not self.outdated_by(table)

    def mark_current(self, table: Table, source: Table) -> None:
        """Clear the stale marker for ``source`` after ``table`` has been updated to match it."""
        self._folder.write(f"{table.file_name}/{_OUTDATED_BY}{source.name}")

    def notes(self, table: Table) -> dict:
        """Return the metadata saved when the table was last replaced, with its ``build`` ID."""
        metadata_path = f"{table.file_name}/{_NOTES}"
        return (
            json.loads(self._folder.read(metadata_path))
            if self._folder.has(metadata_path)
            else {}
        )

    def require(self, table: Table) -> None:
        """Raise ``FileNotFoundError`` if the table is missing or incomplete."""
        if not self.has(table):
            raise FileNotFoundError(f"{table.path(self.root)} is missing or incomplete")

    def read(self, table: Table) -> DataFrame:
        """Read a table. A partially written table raises instead of returning an empty result."""
        self.require(table)
        return table.read(self.spark, self.root)

    def read_if_kept(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame with its schema if it does not exist."""
        if self.keeps(table):
            return self.read(table)
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs)

    def read_partition(self, table: Table, value: str) -> DataFrame:
        """Read one partition, without the partition column."""
        df = self.spark.read.schema(table.schema).parquet(
            self._partition_path(table, value)
        )
        return df.drop(table.partition)

    def register_views(self) -> None:
        """Register each complete table as a temporary view of the same name, for ``spark.sql``."""
        for table in filter(self.has, ALL_TABLES):
            self.read(table).createOrReplaceTempView(table.name)

    def partitions(self, table: Table) -> list[str]:
        """List the table's partition values, parsed from its folder names."""
        names = self._folder.names(f"{table.file_name}/{table.partition}=*")
        return [name.partition("=")[2] for name in names]

    def file_by_file(self, table: Table) -> AbstractContextManager:
        """Return a context in which shuffle-free copies of ``table`` preserve its file layout.

        Spark packs small files into tasks regardless of key order, mixing distant key ranges. It
        also packs by compressed size, so a task could get more than it can sort in memory.
        """
        if not table.order:
            return nullcontext()
        is_small = self._folder.size(table.file_name) <= _SMALL_TABLE_BYTES
        if (
            is_small
            and self._folder.fullest(f"{table.file_name}/*=*", "*.parquet") <= 2
        ):
            return nullcontext()
        max_partition_bytes = self.spark.conf.get("spark.sql.files.maxPartitionBytes")
        return setting(
            self.spark, "spark.sql.files.openCostInBytes", max_partition_bytes
        )

    def replace(
        self, table: Table, rows: DataFrame, clustered: bool = False, **metadata
    ) -> DataFrame:
        """Overwrite the whole table and read it back.

        Set ``clustered`` to skip the shuffle when the rows are already partitioned to match the
        table's layout, for example because they were read from a table with the same layout.
        """
        if table.is_appended_to:
            return self.replace_with_partition(table, new_run_id(), rows)
        self._folder.write(f"{_OWN_TABLES}/{table.name}")
        self._overwrite(table, rows, clustered, "static")
        metadata["build"] = new_run_id()
        self._folder.write(f"{table.file_name}/{_NOTES}", json.dumps(metadata))
        self._mark_complete(table)
        return table.read(self.spark, self.root)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        emptied: Iterable[str] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions in ``rows``, truncate those in ``emptied``, and keep the rest."""
        self._overwrite(table, rows, clustered, "dynamic")
        for value in emptied:
            self.put_partition(table, value, rows.limit(0))

    def put_partition(self, table: Table, value: str, rows: DataFrame) -> DataFrame:
        """Add or overwrite one partition and read it back, creating the table if needed.

        With a new run ID as the partition value, this is an idempotent append.
        """
        self._outdate_dependants(table)
        columns = [name for name in table.columns if name != table.partition]
        _create_writer(rows.selectExpr(*columns)).parquet(
            self._partition_path(table, value), "overwrite"
        )
        self._mark_complete(table)
        return self.read_partition(table, value)

    def replace_with_partition(
        self, table: Table, value: str, rows: DataFrame
    ) -> DataFrame:
        """Overwrite the table with a single partition, avoiding the sort of a partitioned write."""
        self._folder.write(f"{_OWN_TABLES}/{table.name}")
        self._outdate_dependants(table)
        empty_df = self.spark.range(0).selectExpr("id", f"id AS {table.partition}")
        writer = empty_df.write.options(
            **{_OVERWRITE_MODE_OPTION: "static", _SUCCESS_MARKER_OPTION: False}
        )
        writer.parquet(table.path(self.root), "overwrite", partitionBy=table.partition)
        return self.put_partition(table, value, rows)

    @contextmanager
    def revision(self) -> Iterator[StagedWrite]:
        """Update tables using the write-audit-publish pattern.

        The block writes to a staging area and may validate the rows there; if it raises, no table
        is modified. On exit, the staged changes are approved and copied to the target tables. If
        the copy is interrupted, the next :meth:`open` retries it, so all changes apply together.
        """
        path = f"{self.root}/{_DRAFTS}/{new_run_id()}"
        folder = OwnedFolder(self.spark, path)
        staged_write = StagedWrite(Warehouse(self.spark, path))
        try:
            yield staged_write
        except Exception:
            folder.remove()
            raise
        folder.write(_CHANGES, json.dumps(staged_write.changes))
        folder.write(_APPROVED)
        self._publish(staged_write.tables)
        folder.remove(_APPROVED)
        folder.remove()

    def unfinished_revisions(self) -> list[str]:
        """List the IDs of revisions that were approved but not fully published."""
        return [
            revision_id
            for revision_id in self._folder.names(f"{_DRAFTS}/*")
            if self._folder.has(f"{_DRAFTS}/{revision_id}/{_APPROVED}")
            and not self._folder.has(f"{_DRAFTS}/{revision_id}/{_PUBLISHED}")
        ]

    def _publish(self, staging: Warehouse) -> None:
        changes = json.loads(staging._folder.read(_CHANGES))
        target = Warehouse(
            self.spark, self.root, [table["name"] for table, _ in changes]
        )
        copy_tasks = [
            partial(target._copy, staging, Table(**table), scope)
            for table, scope in changes
        ]
        run_concurrently(self.spark, *copy_tasks)

    def _copy(
        self, staging: Warehouse, table: Table, scope: list[str] | str | None
    ) -> None:
        """Publish a whole table, one appended partition, or a list of overwritten partitions."""
        staged_df = staging.read(table)
        with staging.file_by_file(table):
            if scope is None:
                self.replace(table, staged_df, clustered=True)
            elif isinstance(scope, str):
                self.put_partition(table, scope, staged_df)
            else:
                emptied = sorted(set(scope) - set(staging.partitions(table)))
                self.replace_partitions(table, staged_df, emptied, clustered=True)
                self._mark_complete(table)

    def _outdate_dependants(self, table: Table) -> None:
        for other in ALL_TABLES:
            should_invalidate = (
                table.name in other.built_from and other.name not in self._in_step
            )
            if should_invalidate and self.keeps(other):
                self._folder.write(
                    f"{other.file_name}/{_OUTDATED_BY}{table.name}", new_run_id()
                )

    def _overwrite(
        self, table: Table, rows: DataFrame, clustered: bool, mode: str
    ) -> None:
        rows = rows.selectExpr(*table.columns)
        if table.order:
            rows = _sort_for_write(
                table, rows if clustered else repartition_for_write(table, rows)
            )
        self._outdate_dependants(table)
        writer = (
            _create_writer(rows)
            .option(_OVERWRITE_MODE_OPTION, mode)
            .option(_SUCCESS_MARKER_OPTION, False)
        )
        if table.order:
            max_records = self.spark.conf.get(
                "spark.sql.files.maxRecordsPerFile", str(_ROWS_PER_FILE)
            )
            writer = writer.option("maxRecordsPerFile", max_records)
        writer.parquet(table.path(self.root), "overwrite", partitionBy=table.partition)

    def _mark_complete(self, table: Table) -> None:
        if not self.has(table):
            self._folder.write(f"{table.file_name}/{_SUCCESS_MARKER}")

    def _partition_path(self, table: Table, value: str) -> str:
        return f"{table.path(self.root)}/{table.partition}={value}"


class StagedWrite:
    """The staged changes of a revision, before they are published."""

    def __init__(self, staging: Warehouse) -> None:
        self.tables = staging
        self.changes: list[tuple[dict, list[str] | str | None]] = []

    def write(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Iterable[str] | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Stage ``rows`` to overwrite the given partitions, or the whole table by default."""
        self.changes.append(
            (asdict(table), None if partitions is None else list(partitions))
        )
        return self.tables.replace(table, rows, clustered)

    def append(self, table: Table, value: str, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` to be appended to the table as a new partition."""
        self.changes.append((asdict(table), value))
        return self.tables.put_partition(table, value, rows)


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option("compression", parquet_codec(rows.sparkSession))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_sort_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that lets each task sort in memory and avoids idle cores."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(row_count / _get_rows_per_task(spark)), parallelism, 1)


def repartition_for_write(
    table: Table, rows: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Range-partition ``rows`` to match the file layout of ``table``.

    The files of a partition then cover consecutive sort key ranges, so a key lookup skips nearly
    all of them. Keys are salted with a hash that is stable across task retries, so a skewed month
    or provider causes neither a straggler task nor an oversized file.

    For a partitioned table, the task count scales with the data regardless of the session's shuffle
    partitions. If counting the rows is expensive, pass the count or a bound as ``row_count``.
    """
    if not table.partition:
        return rows.repartitionByRange(table.order)
    salt = expr(f"hash({', '.join(rows.columns)}, spark_partition_id())")
    keys = (table.partition, table.order, salt)
    spark = rows.sparkSession
    row_count = rows.count() if row_count is None else row_count
    if row_count <= _get_rows_per_task(spark):
        return rows.repartitionByRange(*keys)
    return rows.repartitionByRange(get_sort_partition_count(spark, row_count), *keys)


def presort(table: Table, rows: DataFrame) -> DataFrame:
    """Sort clustered rows for ``table`` before hash joins add more columns.

    Hash joins preserve ordering, so the write does not need to sort again. The ``observe`` call
    stops the optimizer from eliminating the sort, as it would for one directly below a join.
    """
    return _sort_for_write(table, rows).observe(
        f"sorted_{uuid.uuid4().hex}", expr("count(*)")
    )


def _sort_for_write(table: Table, rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions(
        *(key for key in (table.partition, table.order) if key)
    )
