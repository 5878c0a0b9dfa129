"""Bow-tie decomposition, and community-based graph partitioning to reduce cross-partition edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from linkrank.operators.communities import compute_community_paths
from linkrank.operators.components import (
    validate_id_types,
    find_strong_components,
    find_weak_components,
)
from linkrank.operators.degrees import degrees
from linkrank.operators.depth import breadth_first_search
from linkrank.operators.graph import LinkGraph, reverse_links, get_source_nodes
from linkrank.operators.groups import Grouping
from linkrank.plans.concurrency import run_concurrently
from linkrank.plans.ordering import SlicedWindow
from linkrank.plans.skew import skew_join
from linkrank.plans.storage import (
    materialize,
    materialize_with_metrics,
    write_scratch_table,
)

_REGION_SQL = """
    CASE WHEN from_core AND to_core THEN 'core'
         WHEN to_core THEN 'in'
         WHEN from_core THEN 'out'
         WHEN from_in AND to_out THEN 'tube'
         WHEN attached THEN 'tendril'
         ELSE 'island' END
"""


def compute_bow_tie_regions(links: DataFrame) -> DataFrame:
    """Return the bow-tie decomposition as ``node, region, region_size`` (Broder et al., 2000).

    The *core* is the largest strongly connected component, with ties broken by smallest node. Nodes
    that reach it are *in*, and nodes reachable from it are *out*. A *tube* leads from in to out,
    bypassing the core. The rest of the core's weakly connected component is *tendril*, and all
    other nodes are *island*.

    Only the two searches from the core use all links. Tubes, tendrils and islands are classified
    using only the links of the nodes that neither search reaches.
    """
    validate_id_types(links)
    spark = links.sparkSession
    forward, backward = run_concurrently(
        spark,
        lambda: LinkGraph.build(links),
        lambda: LinkGraph.build(reverse_links(links)),
    )
    reachability = _compute_core_reachability(forward, backward)
    unreached = reachability.filter("NOT from_core AND NOT to_core").select("node")
    outgoing, incoming = run_concurrently(
        spark,
        lambda: _get_outgoing_edges(unreached, forward, reachability),
        lambda: _get_outgoing_edges(unreached, backward, reachability),
    )
    internal_edges = outgoing.filter("NOT from_core AND NOT to_core").select(
        "src", "dst"
    )
    from_in_seeds = get_source_nodes(incoming.filter("to_core"))
    to_out_seeds = get_source_nodes(outgoing.filter("from_core"))
    boundary_nodes = get_source_nodes(
        outgoing.union(incoming).filter("from_core OR to_core")
    )
    from_in, to_out, attached = run_concurrently(
        spark,
        lambda: _find_reachable_nodes(LinkGraph.build(internal_edges), from_in_seeds),
        lambda: _find_reachable_nodes(
            LinkGraph.build(reverse_links(internal_edges)), to_out_seeds
        ),
        lambda: _expand_to_weak_components(boundary_nodes, internal_edges),
    )
    flagged = _flag_membership(
        unreached, from_in=from_in, to_out=to_out, attached=attached
    )
    nodes = reachability.filter("from_core OR to_core").unionByName(
        flagged, allowMissingColumns=True
    )
    regions = materialize(nodes.selectExpr("node", f"{_REGION_SQL} AS region"))
    # Safe to broadcast: there are at most six regions.
    sizes = regions.groupBy("region").agg(expr("count(*) AS region_size"))
    return regions.join(broadcast(sizes), "region").select(
        "node", "region", "region_size"
    )


def partition_by_community(edges: DataFrame, partitions: int) -> Grouping:
    """Return each ``node`` of distinct ``edges`` with its ``out_degree`` and a partition label.

    Nodes are sorted by community hierarchy and split into contiguous ranges of equal weight, where
    a node's weight is its out-degree plus one. No partition exceeds its target weight by more than
    one node, and each partition boundary splits at most one community per level.
    """
    if partitions < 1:
        raise ValueError(f"the number of partitions must be positive, not {partitions}")
    nodes = degrees(edges).join(compute_community_paths(edges), "node", "left")
    nodes = materialize(nodes.selectExpr("0 AS line", "path", "node", "out_degree"))
    window = SlicedWindow.over(nodes, ["line"], ["path", "node"])
    label_sql = f"int((running_weight - 1 - out_degree) * {partitions:d} DIV total_weight) AS label"
    assignments = window.running_totals(weight="1 + out_degree").selectExpr(
        "node", label_sql, "out_degree"
    )
    assignments, metrics = materialize_with_metrics(assignments, size="count(*)")
    return Grouping(assignments, metrics["size"])


def _compute_core_reachability(forward: LinkGraph, backward: LinkGraph) -> DataFrame:
    """Return ``node, from_core, to_core`` for every node.

    The node with the highest in-degree * out-degree is tried as the pivot first. Every other
    strongly connected component is entirely upstream of it, downstream of it or neither, so the
    pivot's component is the core if it is larger than each of those three sets. Otherwise, fall
    back to computing all strongly connected components.
    """
    sources = forward.out_degrees()
    targets = backward.out_degrees().toDF("node", "in_degree")
    nodes = sources.select("node").union(targets.select("node"))

    def search_from_pivot(
        candidates: DataFrame, score_sql: str
    ) -> tuple[DataFrame, dict[str, int]]:
        pivot = write_scratch_table(
            candidates.orderBy(expr(score_sql).desc(), "node").limit(1).select("node")
        )
        downstream, upstream = run_concurrently(
            nodes.sparkSession,
            lambda: _find_reachable_nodes(forward, pivot),
            lambda: _find_reachable_nodes(backward, pivot),
        )
        return materialize_with_metrics(
            _flag_membership(nodes, from_core=downstream, to_core=upstream),
            core="count_if(from_core AND to_core)",
            before="count_if(to_core AND NOT from_core)",
            after="count_if(from_core AND NOT to_core)",
            aside="count_if(NOT from_core AND NOT to_core)",
        )

    reachability, sizes = search_from_pivot(
        sources.join(targets, "node"), "double(in_degree) * out_degree"
    )
    if sizes["core"] > max(sizes["before"], sizes["after"], sizes["aside"]):
        return reachability
    return search_from_pivot(find_strong_components(forward.edges()), "group_size")[0]


def _get_outgoing_edges(
    nodes: DataFrame, graph: LinkGraph, reachability: DataFrame
) -> DataFrame:
    """Return the ``src, dst`` out-edges of ``nodes``, with each target's ``reachability`` flags."""
    edges = skew_join(
        write_scratch_table(graph.send(nodes, "src")), reachability, ["node"]
    )
    return write_scratch_table(edges.withColumnRenamed("node", "dst"))


def _expand_to_weak_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Expand ``nodes`` to their weakly connected components. The result may contain duplicates."""
    components = write_scratch_table(find_weak_components(links))
    matched_ids = (
        components.join(nodes, "node", "left_semi").select("group_id").distinct()
    )
    return (
        skew_join(components, matched_ids, ["group_id"], "left_semi")
        .select("node")
        .union(nodes)
    )


def _flag_membership(nodes: DataFrame, **subsets: DataFrame) -> DataFrame:
    """Return one row per ``node``, with a boolean membership column for each named subset."""
    tagged = nodes.selectExpr("node", "-1 AS subset")
    for index, subset in enumerate(subsets.values()):
        tagged = tagged.union(subset.select("node", lit(index)))
    flags = (expr(f"bool_or(subset = {i}) AS {name}") for i, name in enumerate(subsets))
    return tagged.groupBy("node").agg(*flags)


def _find_reachable_nodes(graph: LinkGraph, seeds: DataFrame) -> DataFrame:
    return write_scratch_table(breadth_first_search(graph, seeds).select("node"))
