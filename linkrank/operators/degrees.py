"""Node degrees and the graph statistics derived from them.

``edges`` are distinct ``src, dst`` pairs. A self-loop is both an in-edge and an out-edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from linkrank.operators.graph import PARTITION, get_partition_id
from linkrank.plans.ordering import get_top_rows, with_position


def out_degree(edges: DataFrame) -> DataFrame:
    """Return ``src, out_degree`` for the nodes with out-edges."""
    return edges.groupBy("src").agg(expr("count(*) AS out_degree"))


def degrees(edges: DataFrame, weight: str = "1") -> DataFrame:
    """Return ``node, in_degree, out_degree, self_loops``, weighted by SQL expression ``weight``."""
    endpoints = edges.selectExpr(
        "posexplode(array(src, dst)) AS (side, node)",
        f"{weight} AS weight",
        "src = dst AS loop",
    )
    return endpoints.groupBy("node").agg(
        expr("sum(IF(side = 1, weight, 0)) AS in_degree"),
        expr("sum(IF(side = 0, weight, 0)) AS out_degree"),
        expr("sum(IF(side = 0 AND loop, weight, 0)) AS self_loops"),
    )


def sort_by_out_degree(edges: DataFrame) -> DataFrame:
    """Assign each source a ``position`` by descending ``out_degree``, breaking ties by ``src``."""
    return with_position(out_degree(edges), [desc("out_degree"), "src"])


def top_out_degree(edges: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows of `sort_by_out_degree` without a full sort."""
    return get_top_rows(out_degree(edges), [desc("out_degree"), "src"], limit)


def merge_adjacency_blocks(blocks: DataFrame) -> DataFrame:
    """Merge numbered blocks into ``src, dsts, out_degree``; each list must fit in one task.

    Rankings load the blocks directly. Only adjacency lists that span several blocks are shuffled.
    """
    blocks = blocks.select("src", "dsts", "out_degree")
    merged = (
        blocks.filter("size(dsts) < out_degree")
        .groupBy("src", "out_degree")
        .agg(expr("sort_array(flatten(collect_list(dsts))) AS dsts"))
    )
    return blocks.filter("size(dsts) = out_degree").unionByName(merged)


def compute_partition_sizes(edges: DataFrame, partitions: int) -> DataFrame:
    """Count the sources and edges per source partition, without repartitioning the edges."""
    partition_stats = (
        out_degree(edges)
        .groupBy(get_partition_id("src", partitions))
        .agg(
            expr("count(*) AS n_sources"),
            expr("sum(out_degree) AS n_edges"),
            expr("max(out_degree) AS max_out_degree"),
        )
    )
    all_partitions = edges.sparkSession.range(partitions).selectExpr(
        f"int(id) AS {PARTITION}"
    )
    return all_partitions.join(partition_stats, PARTITION, "left").fillna(0)


def summarise_graph(edges: DataFrame) -> DataFrame:
    """Return a one-row summary: graph size, self-loops, orphans, dead ends and maximum degrees."""
    return degrees(edges).selectExpr(
        "count(*) AS n_nodes",
        "coalesce(sum(out_degree), 0) AS n_edges",
        "coalesce(sum(self_loops), 0) AS n_self_loops",
        "count_if(in_degree = 0) AS n_orphans",
        "count_if(out_degree = 0) AS n_dead_ends",
        "coalesce(max(in_degree), 0) AS max_in_degree",
        "coalesce(max(out_degree), 0) AS max_out_degree",
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return the node count per direction and degree, and the fraction with at least that degree.

    The window partitions are small: m edges allow at most sqrt(2m) + 1 distinct degrees.
    """
    counts = (
        degrees(edges)
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(expr("count(*) AS n_nodes"))
    )
    return counts.selectExpr(
        "*",
        "sum(n_nodes) OVER (PARTITION BY direction ORDER BY degree DESC)"
        " / sum(n_nodes) OVER (PARTITION BY direction) AS share_at_least",
    )
