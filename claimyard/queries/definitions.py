"""Reference definitions of the queries in plain DuckDB SQL.

The ``.sql`` files favor readability over performance, and the tests compare each query with its
definition. A file may select from the raw tables and from any other definition by name. ``$NAME``
placeholders expand to long field or value lists.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path
from string import Template

from claimyard.functions.places import JURISDICTIONS
from claimyard.schemas import CLAIM_FIELDS, CODE_LIST_FIELDS, REGISTRY_FIELDS

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _alias_fields_by_position(names: Sequence[str]) -> str:
    return ", ".join(
        f"fields[{position}] AS {name}" for position, name in enumerate(names, 1)
    )


_FIELD_LISTS = {
    "CLAIM_FIELDS": _alias_fields_by_position(CLAIM_FIELDS),
    "REGISTRY_FIELDS": _alias_fields_by_position(REGISTRY_FIELDS),
    "CODE_LIST_FIELDS": _alias_fields_by_position(CODE_LIST_FIELDS),
    "JURISDICTIONS": ", ".join(map(str, JURISDICTIONS.items())),
}
_DEFINITIONS = {
    path.stem: Template(path.read_text()).safe_substitute(_FIELD_LISTS)
    for path in Path(__file__).parent.glob("*/*.sql")
}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _DEFINITIONS


def render_definition(name: str, **overrides: str) -> str:
    """Render the SQL for ``name`` as a single statement with its dependencies as CTEs.

    ``overrides`` supplies alternative SQL for any definition or raw table it depends on.
    """
    definitions, ctes = _DEFINITIONS | overrides, {}

    def add_cte(table: str) -> None:
        for dependency in _TABLE_NAME_PATTERN.findall(definitions[table]):
            if (
                dependency in definitions
                and dependency not in ctes
                and dependency != table
            ):
                add_cte(dependency)
        ctes[table] = f"{table} AS (\n{definitions[table]}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


# Definitions that reuse another definition with different raw inputs.
_UPDATED_REGISTRY = "FROM npi_raw UNION ALL BY NAME FROM npi_updates"
_DEFINITIONS |= {
    "updated_providers": render_definition(
        "located_providers", npi_raw=_UPDATED_REGISTRY
    ),
    "refreshed_percentiles": render_definition(
        "provider_role_percentiles",
        claims_raw=_DEFINITIONS["restated_raw_claims"],
        npi_raw=_UPDATED_REGISTRY,
    ),
    "restated_entries": render_definition(
        "quarantine_entries", claims_raw="FROM claims_restated"
    ),
    "landed_entries": render_definition(
        "quarantine_entries", claims_raw="FROM claim_csv_records"
    ),
    "counted_updates": render_definition(
        "counted_providers", npi_raw="FROM npi_updates"
    ),
}
