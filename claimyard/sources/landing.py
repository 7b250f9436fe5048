"""Read landing CSV files: one record per line, with positional fields parsed as strings.

Spark's CSV parser silently repairs stray and unclosed quotes, which can load shifted columns
into the warehouse. Files are therefore read as plain text. Each line after the header is
validated against a strict grammar, and is either split into fields or rejected as malformed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from claimyard.functions.sql import (
    literal,
    matches_regex,
    to_aliased_columns,
    is_in,
    apply_replacements,
)
from claimyard.schemas import CLAIM_FIELDS, CODE_LIST_FIELDS, REGISTRY_FIELDS
from claimyard.sources.files import Folder
from claimyard.sources.scratch import checkpoint_as_table, new_scratch_path

# Field values parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NULL", "null")

# Spark URL-encodes file names and keeps the carriage return of CRLF line endings.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
_LINE_TEXT_EXPR = (
    r"if(endswith(value, '\r'), substring(value, 1, length(value) - 1), value)"
)
HAS_TEXT = "trim(line_text) <> ''"
_MALFORMED_COLUMNS = ("file_name AS source_file_name", "line_text")

# Paths that Spark's file listing skips, and the metadata files and in-progress uploads among them.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(^|/)(\.|_[^/=]*$|_(?!metadata|common_metadata)[^/=]*/)"
)
_METADATA_FILE_PATTERN = re.compile(r"(^|/)(_SUCCESS|\.[^/]*\.crc)$")
_IN_PROGRESS_PATTERN = re.compile(r"(^|/)_temporary/|\._COPYING_$")
_COPY_PREFIX = "copy-"


@dataclass(frozen=True)
class CsvDialect:
    """A CSV dialect: a regex for one valid field, and SQL that splits a valid ``line_text``."""

    field: str
    split: str


def _extract_fields_sql(pattern: str) -> str:
    """Build SQL that extracts each field. A lookbehind in ``pattern`` detects quoted fields."""
    return (
        f"regexp_extract_all(concat(line_text, ','), {literal(f'(?s){pattern},')}, 1)"
    )


def _doubled_quote_dialect() -> CsvDialect:
    quoted = r'(?:[^"]++|"")*+'
    fields_sql = _extract_fields_sql(rf'"?+((?<="){quoted}|[^,]*+)"?+')
    unescape_sql = f"""transform({fields_sql}, field -> replace(field, '""', '"'))"""
    return CsvDialect(
        field=rf'"{quoted}"|[^",]*+',
        split=f"""if(contains(line_text, '"'), {unescape_sql}, split(line_text, ','))""",
    )


def _backslash_escape_dialect() -> CsvDialect:
    quoted = r'(?:[^"\\]++|\\.)*+'
    unquoted = r'(?: *+(?:[^",\\ ]++|\\.))*+'
    fields_sql = _extract_fields_sql(rf' *+"?+((?<="){quoted}|{unquoted})"?+ *+')
    unescape_sql = apply_replacements("field", (r"(?s)\\(.)", "$1"))
    return CsvDialect(
        field=rf' *+(?:"{quoted}"|{unquoted}) *+',
        split=rf"if(contains(line_text, '\\'), transform({fields_sql}, field -> {unescape_sql}),"
        f" {fields_sql})",
    )


@dataclass(frozen=True)
class CsvLayout:
    """The field names and quoting dialect of a CSV file."""

    fields: tuple[str, ...]
    quoting: CsvDialect

    @property
    def is_record(self) -> str:
        """SQL predicate checking that ``line_text`` has the expected field count, all valid."""
        field_pattern = f"(?:{self.quoting.field})"
        return matches_regex(
            "line_text",
            f"(?:{field_pattern},){{{len(self.fields) - 1}}}+{field_pattern}",
        )

    @property
    def values(self) -> str:
        """SQL expression that parses a well-formed ``line_text`` into an array of values."""
        is_null = is_in("field", NULL_TOKENS)
        return f"transform({self.quoting.split}, field -> if({is_null}, NULL, field))"


# Quotes inside a quoted field are doubled; spaces and backslashes are preserved.
CLAIMS_LAYOUT = CsvLayout(CLAIM_FIELDS, _doubled_quote_dialect())
CODE_LIST_LAYOUT = CsvLayout(CODE_LIST_FIELDS, _doubled_quote_dialect())
# A backslash escapes the next character, and spaces around a field are trimmed.
REGISTRY_LAYOUT = CsvLayout(REGISTRY_FIELDS, _backslash_escape_dialect())


def _copy_hidden_files(spark: SparkSession, folder: str) -> str | None:
    """Copy data files that Spark treats as hidden to a scratch folder, prefixing their names."""
    landing_dir = Folder(spark, folder)
    paths = landing_dir.files_within("{_*,.*,*._COPYING_}")
    if in_progress := list(filter(_IN_PROGRESS_PATTERN.search, paths)):
        raise FileNotFoundError(
            f"files in {folder} are still arriving: {', '.join(in_progress)}"
        )
    hidden_paths = [
        path
        for path in paths
        if _HIDDEN_PATH_PATTERN.search(path) and not _METADATA_FILE_PATTERN.search(path)
    ]
    if not hidden_paths:
        return None
    scratch_dir = Folder(spark, new_scratch_path(spark, "landing"))
    for index, path in enumerate(hidden_paths):
        landing_dir.copy(
            path, scratch_dir, f"{index}/{_COPY_PREFIX}{path.rpartition('/')[2]}"
        )
    return scratch_dir.uri


def read_landing_with_headers(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Recursively read all lines, including from files whose names start with ``_`` or ``.``.

    The header is the line with the lowest ``header_rank`` for each ``path``. Gzip files are not
    splittable, so their lines are rebalanced across partitions before further processing.
    """

    def read_lines(source_path: str, prefix: str) -> DataFrame:
        options = {"recursiveFileLookup": True, "pathGlobFilter": prefix + pattern}
        lines_df = spark.read.options(**options).text(source_path, lineSep="\n")
        columns = to_aliased_columns(
            path="_metadata.file_path",
            file_name=f"substring({_FILE_NAME_EXPR}, {len(prefix) + 1})",
            line_text=_LINE_TEXT_EXPR,
            header_rank="if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL)",
        )
        is_gzip = "endswith(_metadata.file_name, '.gz')"
        non_gzip_df = lines_df.filter(f"NOT {is_gzip}").select(*columns)
        return non_gzip_df.unionByName(
            lines_df.filter(is_gzip).select(*columns).hint("rebalance")
        )

    visible_df = read_lines(str(folder), "")
    copies_path = _copy_hidden_files(spark, str(folder))
    return (
        visible_df.unionByName(read_lines(copies_path, _COPY_PREFIX))
        if copies_path
        else visible_df
    )


@dataclass(frozen=True)
class LandingBatch:
    """A batch of landing files, decompressed and validated against the CSV grammar only once.

    Every line is a header, blank (empty or only spaces), malformed or a valid record. ``files``
    has one row per file, with a ``fingerprint`` of its content.
    """

    layout: CsvLayout
    files: DataFrame
    _lines: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, layout: CsvLayout, pattern: str = "*"
    ) -> LandingBatch:
        """Read, validate and fingerprint the files in a landing folder."""
        lines_df = read_landing_with_headers(spark, folder, pattern)
        lines_df = checkpoint_as_table(
            lines_df.selectExpr("*", f"{layout.is_record} AS is_record")
        )
        fingerprint_sql = "string(sum(CAST(xxhash64(line_text) AS decimal(28,0))))"
        aggregates = to_aliased_columns(
            header="min(header_rank)", fingerprint=fingerprint_sql
        )
        return cls(
            layout, lines_df.groupBy("path", "file_name").agg(*aggregates), lines_df
        )

    def without(self, loaded_files_df: DataFrame) -> LandingBatch:
        """Deduplicate files by name and fingerprint, and exclude those in ``loaded_files_df``."""
        file_keys = ["file_name", "fingerprint"]
        deduplicated_df = self.files.groupBy(*file_keys).agg(
            *to_aliased_columns(first="min(struct(path, header))")
        )
        new_files_df = deduplicated_df.join(
            loaded_files_df, file_keys, "left_anti"
        ).select(*file_keys, "first.*")
        return replace(self, files=checkpoint_as_table(new_files_df))

    @property
    def body(self) -> DataFrame:
        """The data lines, excluding headers and blank lines."""
        # Safe to broadcast: one row per file is smaller than the file listing on the driver.
        lines_df = self._lines.join(
            broadcast(self.files.select("path", "header")), "path"
        )
        return lines_df.filter(f"header_rank IS DISTINCT FROM header AND {HAS_TEXT}")

    @property
    def records(self) -> DataFrame:
        """The parsed records. See :func:`parse_records`."""
        return _split_fields(self.body.filter("is_record"), self.layout)

    @property
    def malformed(self) -> DataFrame:
        """The malformed lines. See :func:`get_malformed_lines`."""
        return self.body.filter("NOT is_record").selectExpr(*_MALFORMED_COLUMNS)


def read_landing(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the ``file_name`` and ``line_text`` of every non-blank line, excluding headers."""
    batch = LandingBatch.read(spark, folder, CLAIMS_LAYOUT, pattern)
    return batch.body.select("file_name", "line_text")


def filter_data_lines(numbered_lines_df: DataFrame) -> DataFrame:
    """Drop headers and blank lines from a table with ``line_no``, matching :func:`read_landing`."""
    return numbered_lines_df.filter(f"line_no <> 1 AND {HAS_TEXT}").drop("line_no")


def _split_fields(valid_df: DataFrame, layout: CsvLayout) -> DataFrame:
    split_df = valid_df.selectExpr("file_name", f"{layout.values} AS fields")
    # Spark may evaluate a downstream filter before validation, so missing fields must not raise.
    field_exprs = [
        f"get(fields, {position}) AS {name}"
        for position, name in enumerate(layout.fields)
    ]
    return split_df.selectExpr(*field_exprs, "file_name AS source_file_name")


def parse_records(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each well-formed line into its fields, followed by ``source_file_name``."""
    return _split_fields(lines_df.filter(layout.is_record), layout)


def get_malformed_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the ``source_file_name`` and ``line_text`` of lines that do not match ``layout``."""
    return lines_df.filter(f"NOT {layout.is_record}").selectExpr(*_MALFORMED_COLUMNS)
