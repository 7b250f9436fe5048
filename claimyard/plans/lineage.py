"""Lineage of stored claims: the fact table's build rule and the active loads."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from claimyard.operators import codes, incident, staging
from claimyard.sources import tables
from claimyard.sources.warehouse import Warehouse, new_run_id

# A load ID encodes the load type. A plain run ID denotes a full load of all raw claims.
_FULL_LOAD_ID_PATTERN = re.compile(r"\d{8}T\d{12}-[0-9a-f]{8}")
STREAMED = "stream-"
_ADDED = "-added"
_RESTATED = "-restated-"
# Appended to a load ID to identify its malformed lines and the rows recovered by quarantine review.
LINES, REVIEWED = "-lines", "_review-"
# Marks reviewed rows whose original versions are already in the leniently validated typed claims.
AMENDED_SUFFIX = "-amended"


@dataclass(frozen=True)
class FactRule:
    """The fact table's source ``layer``, and whether the incident's corrupt amounts are excluded."""

    layer: str = tables.CLAIMS_TYPED.name
    purged: bool = True

    @classmethod
    def of(cls, warehouse: Warehouse) -> FactRule:
        """Read the rule from the stored fact table's metadata."""
        return cls(**warehouse.notes(tables.SPENDING_FACT).get("rule", {}))

    @property
    def notes(self) -> dict:
        """The metadata to store with a fact table built using this rule."""
        return {"rule": asdict(self)}

    @property
    def acceptance(self) -> str:
        """The SQL predicate a raw claim must satisfy to enter the source layer."""
        return (
            staging.STRICT_RULE
            if self.layer == tables.CLAIMS_STAGE.name
            else staging.LENIENT_RULE
        )

    def fact_rows(self, typed_df: DataFrame) -> DataFrame:
        """Exclude rows with corrupt amounts if ``purged`` is set, and add the service category."""
        return codes.with_service_category(
            incident.purge(typed_df) if self.purged else typed_df
        )


REPORTING_RULE = FactRule()
ALL_STAGED_RULE = FactRule(tables.CLAIMS_STAGE.name, purged=False)


@dataclass(frozen=True)
class Load:
    """A claims ingestion run. Its ``id`` names its staging and quarantine partitions."""

    id: str = field(default_factory=new_run_id)
    started: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @classmethod
    def streamed(cls, batch_id: int) -> Load:
        """Create a load for a streaming micro-batch."""
        return cls(f"{STREAMED}{batch_id:010d}")

    @classmethod
    def added(cls) -> Load:
        """Create an incremental load that appends new files to the raw claims."""
        return cls(new_run_id() + _ADDED)

    @classmethod
    def restated(cls, months: Iterable[str]) -> Load:
        """Create a load that restates the given months."""
        return cls(
            f"{new_run_id()}{_RESTATED}{zlib.crc32(' '.join(sorted(months)).encode()):08x}"
        )


def is_whole(load_id: str) -> bool:
    """Return whether the ID denotes a full load of all raw claims."""
    return bool(_FULL_LOAD_ID_PATTERN.fullmatch(load_id))


def list_quarantine_loads(warehouse: Warehouse) -> list[str]:
    """Return all load IDs in the quarantine table: batch loads by time, then micro-batches."""
    return sorted(
        {name.removesuffix(LINES) for name in warehouse.partitions(tables.QUARANTINE)}
    )


def list_active_loads(warehouse: Warehouse) -> list[str]:
    """Return the IDs of loads that are not superseded, so each rejected row is counted once.

    A full load supersedes all earlier batch loads, and a restatement supersedes earlier
    restatements of the same months. A micro-batch is active while it is in the staging table.
    """
    quarantine_ids = list_quarantine_loads(warehouse)
    staged_ids = warehouse.partitions(tables.CLAIMS_STAGE)
    last_full_id = max(filter(is_whole, quarantine_ids), default="")
    batch_load_ids = [
        load_id
        for load_id in quarantine_ids
        if load_id >= last_full_id and not load_id.startswith(STREAMED)
    ]
    latest_ids = {
        load_id.rpartition(_RESTATED)[2]: load_id for load_id in batch_load_ids
    }
    return [
        *latest_ids.values(),
        *(load_id for load_id in staged_ids if _is_micro_batch(load_id)),
    ]


def list_incremental_partitions(warehouse: Warehouse) -> list[str]:
    """Return the staging partitions of streamed and reviewed rows, which fact builds exclude."""
    active_ids = set(list_active_loads(warehouse))
    return [
        load_id
        for load_id in warehouse.partitions(tables.CLAIMS_STAGE)
        if _is_micro_batch(load_id)
        or (REVIEWED in load_id and load_id.partition(REVIEWED)[0] in active_ids)
    ]


def _is_micro_batch(load_id: str) -> bool:
    return load_id.startswith(STREAMED) and REVIEWED not in load_id
