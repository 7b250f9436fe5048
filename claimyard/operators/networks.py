"""Provider graph operators: NPI replacement chains and billing affiliation groups.

Both algorithms need a number of iterations logarithmic in the length of the longest chain. Each
iteration is checkpointed to a table on shared storage, and every join uses a :class:`Lookup`, so
even a hub node with a third of all edges does not cause skew.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from claimyard.functions.identifiers import padded_id
from claimyard.functions.sql import case_when, to_aliased_columns
from claimyard.operators.integrity import RegistryValidator
from claimyard.operators.lookup import Lookup
from claimyard.operators.roles import (
    BILLING,
    ID_COLUMNS,
    ROLES,
    unpivot_roles,
    role_column,
)
from claimyard.sources.scratch import checkpoint, checkpoint_as_table

# Number of pointer jumps per iteration.
_JUMPS_PER_PASS = 3


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Resolve chains of ``node`` to ``target`` links (at most one per node) by pointer jumping.

    Returns each linked ``node`` with its final ``target``, the ``hops`` to it, and ``ends``, which
    is false if the chain leads into a cycle. The distance covered multiplies with each iteration.
    A chain contains subchains of every shorter length, so once an iteration resolves no new nodes,
    only cyclic chains remain.
    """
    paths = links.selectExpr("node", "target", "1L AS hops", "false AS ends")
    prev_open_count = None
    while True:
        pointers = Lookup(paths, "node", open="count_if(NOT ends)")
        paths = pointers.rows
        if pointers.measured["open"] in (0, prev_open_count):
            return paths
        prev_open_count = pointers.measured["open"]
        for _ in range(_JUMPS_PER_PASS):
            joined = pointers.attach(
                paths, "target", _next="target", _hops="hops", _ends="ends"
            )
            paths = joined.selectExpr(
                "node",
                "coalesce(_next, target) AS target",
                "hops + coalesce(_hops, 0) AS hops",
                "coalesce(_ends, true) AS ends",
            )
        paths = checkpoint_as_table(paths)


def resolve_replacements(providers: DataFrame) -> DataFrame:
    """Return each provider's final NPI after replacements, with the hop count and status."""
    registry = Lookup(
        providers.selectExpr("npi", f"{padded_id('replacement_npi')} AS target"), "npi"
    )
    chains = resolve_link_chains(
        registry.rows.filter("target <> npi").withColumnRenamed("npi", "node")
    )
    status = case_when(
        {"CURRENT": "ends IS NULL", "LOOP": "NOT ends", "REPLACED": "registered"},
        "DANGLING",
    )
    resolved = registry.attach(chains, "target", registered="true").withColumnRenamed(
        "node", "npi"
    )
    return (
        registry.rows.select("npi")
        .join(resolved, "npi", "left")
        .selectExpr(
            "npi",
            "if(NOT ends, NULL, coalesce(target, npi)) AS final_npi",
            "if(NOT ends, NULL, int(coalesce(hops, 0))) AS hops",
            f"{status} AS status",
        )
    )


def _choose_neighbours(edges: DataFrame, seed: int) -> Lookup:
    """Map each ``node`` to its neighbour with the lowest seeded hash."""
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    choice_expr = f"min(struct(xxhash64(neighbour, {seed}), neighbour)).neighbour"
    return Lookup(
        symmetric_edges.groupBy("node").agg(*to_aliased_columns(choice=choice_expr)),
        "node",
        nodes="count(*)",
    )


def _assign_cluster_labels(pointers: Lookup) -> Lookup:
    """Assign the same ``label`` to nodes whose neighbour pointers converge.

    Pointers converge on a pair of nodes that point to each other, nearly always within a few steps.
    A node that has not converged yet gets a separate label and is merged in a later iteration.
    """
    paths = pointers.rows.selectExpr("node", "node AS behind", "choice AS ahead")
    for _ in range(_JUMPS_PER_PASS):
        joined = pointers.attach(paths, "ahead", _next="choice")
        paths = joined.selectExpr("node", "ahead AS behind", "_next AS ahead")
    return Lookup(paths.selectExpr("node", "least(behind, ahead) AS label"), "node")


def with_connected_component(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label identifying each node's connected component over ``a``-``b`` edges.

    Uses tree contraction (Lacki, Mirrokni and Wlodarczyk, 2018): each node is merged with a chosen
    neighbour and the edges are rewritten between the merged nodes. The graph shrinks by at least
    half per iteration until no edges remain.
    """
    labelled = nodes.selectExpr("*", f"{key} AS component")
    edges = edges.filter("a <> b")
    for seed in count():
        pointers = _choose_neighbours(edges, seed)
        if pointers.measured["nodes"] == 0:
            break
        labels = _assign_cluster_labels(pointers)
        merged = labels.attach(labelled, "component", _label="label")
        labelled = merged.selectExpr(
            *nodes.columns, "coalesce(_label, component) AS component"
        )
        labelled_edges = labels.attach_each(
            edges, {"a": {"_a": "label"}, "b": {"_b": "label"}}
        )
        contracted_edges = labelled_edges.selectExpr(
            "least(_a, _b) AS a", "greatest(_a, _b) AS b"
        ).filter("a <> b")
        edges = checkpoint_as_table(contracted_edges.distinct())
    return labelled


def build_affiliation_groups(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each registered provider that has claims, with its group's ID, size and total paid."""
    pairs = claims.groupBy(*ID_COLUMNS).agg(*to_aliased_columns(paid="sum(total_paid)"))
    registered_id_exprs = {
        role_column(role): f"if({role.lower()}_unknown, NULL, {role_column(role)})"
        for role in ROLES
    }
    pairs = checkpoint(
        RegistryValidator(providers)(pairs).select(
            *to_aliased_columns(**registered_id_exprs), "paid"
        )
    )
    billed_expr = f"sum(paid) FILTER (WHERE provider_role = '{BILLING}')"
    members = (
        unpivot_roles(pairs, "paid")
        .groupBy("npi")
        .agg(*to_aliased_columns(billed=billed_expr))
    )
    members = checkpoint(
        with_connected_component(
            members, "npi", pairs.select(*ID_COLUMNS).toDF("a", "b")
        )
    )
    agg_exprs = {
        "group_id": "min(npi)",
        "group_size": "count(*)",
        "group_paid": "coalesce(sum(billed), 0)",
    }
    groups = Lookup(
        members.groupBy("component").agg(*to_aliased_columns(**agg_exprs)), "component"
    )
    return groups.attach(members, "component").select("npi", *agg_exprs)
