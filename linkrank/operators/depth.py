"""Click depth, computed by breadth-first search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from linkrank.operators.graph import LinkGraph, get_all_nodes
from linkrank.plans.storage import (
    CHECKPOINT_INTERVAL,
    ScratchAppender,
    checkpoint_with_metrics,
)


def find_max_out_degree_node(graph: LinkGraph) -> DataFrame:
    """Return the ``node`` with the highest out-degree, breaking ties by smallest id."""
    return (
        graph.out_degrees().orderBy(desc("out_degree"), "node").limit(1).select("node")
    )


def compute_click_depths(graph: LinkGraph, start_nodes: DataFrame) -> DataFrame:
    """Return ``node, depth, via`` for every node: its shortest distance from ``start_nodes`` and
    its smallest predecessor on a shortest path. Both are null for unreachable nodes."""
    null_columns = "int(NULL) AS depth", "nullif(node, node) AS via"
    defaults = get_all_nodes(graph.edges()).selectExpr("node", *null_columns)
    agg_exprs = [expr("min(depth) AS depth"), expr("min_by(via, depth) AS via")]
    return (
        breadth_first_search(graph, start_nodes)
        .union(defaults)
        .groupBy("node")
        .agg(*agg_exprs)
    )


def breadth_first_search(graph: LinkGraph, start_nodes: DataFrame) -> DataFrame:
    """Return ``node, depth, via`` for each visit in a breadth-first search from ``start_nodes``.

    Finished nodes are moved to scratch storage and their out-edges pruned once that halves the
    graph or retaining them has cost as much, so the long tail of a search writes little data. A
    pruned node may be revisited, but has no out-edges by then, and only its first visit counts.
    """
    agg_exprs = [
        expr("coalesce(min(IF(own, depth, NULL)), min(depth) + 1) AS depth"),
        expr("IF(bool_or(own), min(IF(own, via, NULL)), min(src)) AS via"),
        expr("NOT bool_or(own) AS is_new"),
        expr("max(IF(own, out_degree, 0)) AS n_edges"),
    ]
    null_predecessor = "nullif(node, node) AS via"
    visited = start_nodes.selectExpr(
        "node", "0 AS depth", null_predecessor, "true AS is_new"
    )
    appender = ScratchAppender(start_nodes.sparkSession)
    n_checkpointed_rows = 0
    n_edges = graph.edge_count()
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            visited = (
                graph.send_and_keep(visited, "is_new").groupBy("node").agg(*agg_exprs)
            )
        visited, metrics = checkpoint_with_metrics(
            visited,
            frontier="count_if(is_new)",
            size="count(*)",
            spent="nvl(sum(n_edges), 0)",
        )
        finished = visited.filter("NOT is_new").select("node", "depth", "via")
        if not metrics["frontier"]:
            break
        n_checkpointed_rows += metrics["size"]
        if 2 * (metrics["spent"] + n_checkpointed_rows) >= n_edges:
            appender.append(finished)
            graph = graph.without_sources(finished)
            visited = visited.filter("is_new")
            n_edges = n_edges - metrics["spent"]
            n_checkpointed_rows = 0
    return appender.together_with(finished)
