"""Read WARC records from ZIP packages by byte range, without extracting the packages."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimyard.llm.support.skew import salted_join
from claimyard.llm.support.storage import materialise
from claimyard.llm.warc.records import parse_record
from claimyard.llm.warc.zip_ranges import (
    GZIP_WINDOW,
    STORED,
    CorruptArchiveError,
    iter_member_blocks,
    read_data_offset,
    decompress_blocks,
    iter_members,
    open_file,
)
from claimyard.sources.files import Folder

MANIFEST = "manifest"

_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
_INDEX_SCHEMA = "package string, offset bigint, length bigint, url string, timestamp string, mime string"
_RECORDS_SCHEMA = (
    "package string, offset bigint, warc_headers map<string, string>, http_status int,"
    " http_headers map<string, string>, payload binary, error string"
)
_ENTRIES_PER_BATCH = 10_000
# Records that start in the same fixed-size byte range of a package are fetched in a single read.
_READ_RANGE_BYTES = 4 << 20


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``package`` paths in the folder's manifest, or all ZIP packages if it has none."""
    root = Folder(spark, folder)
    if not root.has(MANIFEST):
        reader = spark.read.options(
            pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
        )
        return reader.load(folder, "binaryFile").select(col("path").alias("package"))
    if not root.has(f"{MANIFEST}/_SUCCESS"):
        raise CorruptArchiveError(f"the job that wrote {folder} did not finish")
    manifest_df = spark.read.schema("name string").parquet(f"{root.uri}/{MANIFEST}")
    return manifest_df.select(concat(lit(f"{root.uri}/"), "name").alias("package"))


def _lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        *complete_lines, partial_line = (partial_line + block).split(b"\n")
        yield from complete_lines
    yield partial_line


def _read_index_entries(file: pa.NativeFile) -> Iterator[dict[str, object]]:
    """Yield the entries of every index in a package, with offsets relative to the package start."""
    warc_extents, indexes = {}, []
    for member in iter_members(file):
        if member.name.endswith(_INDEX_SUFFIXES):
            indexes.append(member)
        elif member.name.endswith((".warc", ".warc.gz")):
            if member.method != STORED:
                raise CorruptArchiveError(
                    f"{member.name} is compressed by ZIP and has no byte ranges"
                )
            warc_extents[member.name.removeprefix("archive/")] = (
                read_data_offset(file, member),
                member.size,
            )
    if warc_extents and not indexes:
        raise CorruptArchiveError("there is no index")
    for index in indexes:
        blocks = iter_member_blocks(file, index)
        for line in _lines(
            decompress_blocks(blocks, GZIP_WINDOW)
            if index.name.endswith(".gz")
            else blocks
        ):
            if not line.strip() or line.startswith(b"!meta 0 "):
                continue
            _, timestamp, fields = line.decode().split(" ", 2)
            entry = json.loads(fields)
            offset = int(entry["offset"])
            length = int(entry["length"])
            start, size = warc_extents[entry["filename"].removeprefix("archive/")]
            if not 0 <= offset <= offset + length <= size:
                raise CorruptArchiveError(
                    f"an index entry points outside {entry['filename']}"
                )
            yield entry | {
                "offset": start + offset,
                "length": length,
                "timestamp": timestamp,
            }


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so Spark does not coalesce small but expensive partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return each indexed record's ``package``, byte range, ``url``, ``timestamp`` and ``mime``.

    Only ZIP directories and CDXJ indexes (plain, deflated or gzipped) are read. Filter the result
    to fetch a subset of records. If a package's index cannot be read, the job fails with its path.
    """
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def read_partition(batches):
        for path in (
            path for batch in batches for path in batch["package"].to_pylist()
        ):
            try:
                with open_file(path) as file:
                    entries = (
                        entry | {"package": path} for entry in _read_index_entries(file)
                    )
                    while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
                        yield pa.RecordBatch.from_pylist(entry_batch, schema)
            except (ValueError, KeyError, zlib.error) as error:
                raise CorruptArchiveError(f"{path}: {error!r}") from error

    paths_df = packages_df.select("package").dropna()
    return (
        _repartition_by_keys(paths_df, "package")
        .distinct()
        .mapInArrow(read_partition, _INDEX_SCHEMA)
    )


def _read_records_in_range(
    file: pa.NativeFile, entries: list[dict]
) -> Iterator[dict[str, object]]:
    """Fetch the records for offset-sorted ``entries`` in a single range read and parse them."""
    start = entries[0]["offset"]
    data = file.read_at(max(e["offset"] + e["length"] for e in entries) - start, start)
    for entry in entries:
        relative_offset = entry["offset"] - start
        try:
            yield entry | parse_record(
                data[relative_offset : relative_offset + entry["length"]]
            )._asdict()
        except (CorruptArchiveError, zlib.error) as error:
            yield entry | {"error": str(error)}


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch and parse the record for each row returned by :func:`read_index`.

    The result has ``record_type``, ``record_id``, ``url``, ``refers_to``, the ``payload`` bytes and
    all headers. Unparseable records are kept, with the reason in ``error``. Work is partitioned by
    byte ranges of a few megabytes, so even a single large package is read in parallel by all tasks.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches):
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for path, package_entries in groupby(entries, itemgetter("package")):
            with open_file(path) as file:
                for _, range_entries in groupby(package_entries, itemgetter("stretch")):
                    records = list(_read_records_in_range(file, list(range_entries)))
                    yield pa.RecordBatch.from_pylist(records, schema)

    range_id_expr = f"offset DIV {_READ_RANGE_BYTES} AS stretch"
    ranges_df = index_df.selectExpr("package", range_id_expr, "offset", "length")
    sorted_df = _repartition_by_keys(
        ranges_df, "package", "stretch"
    ).sortWithinPartitions("package", "offset")
    return sorted_df.mapInArrow(read_partition, _RECORDS_SCHEMA).selectExpr(
        "warc_headers['warc-type'] AS record_type",
        "warc_headers['warc-record-id'] AS record_id",
        "warc_headers['warc-target-uri'] AS url",
        "warc_headers['warc-refers-to'] AS refers_to",
        "*",
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the response it references, or with null if that is missing."""
    responses_df = records_df.where("record_type = 'response'").dropDuplicates(
        ["record_id"]
    )
    originals_df = materialise(
        responses_df.select("record_id", "payload").toDF("refers_to", "payload")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = materialise(records_df.where(is_revisit).drop("payload"))
    resolved_df = salted_join(
        revisits_df,
        originals_df,
        ["refers_to"],
        spread_by=["record_id"],
        keep_unmatched=True,
    )
    return records_df.where(~is_revisit).unionByName(resolved_df)
