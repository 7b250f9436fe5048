"""Read and write web archives: WARC records in ZIP packages that follow the WACZ layout.

A package contains ``archive/*.warc.gz`` members, stored without ZIP compression, and CDXJ indexes
under ``indexes/`` that give each record's offset. This allows any record to be read by byte range.
"""

from claimyard.llm.warc.reading import (
    find_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from claimyard.llm.warc.writing import page_id_of, write_packages

__all__ = [
    "find_packages",
    "page_id_of",
    "read_index",
    "read_records",
    "resolve_revisits",
    "write_packages",
]
