"""PageRank for a fixed number of iterations, not normalised (Brin and Page, 1998).

Nodes with out-edges start at rank 1. In each iteration a node's rank becomes::

    (1 - damping) + damping * sum(rank / out-degree of each ranked node that links to it)

A node that receives no contributions is dropped and contributes nothing afterwards. Dangling nodes
(those without out-edges) are ranked, but their rank is not redistributed. Out-degrees never change.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkrank.operators.graph import PARTITION, LinkGraph, partition_by_source
from linkrank.operators.matrix import Arrays, LinkMatrix, Shard
from linkrank.plans.storage import (
    CHECKPOINT_INTERVAL,
    checkpoint_partitioned,
    checkpoint_if_due,
)

# Default damping factor (the fraction of its rank that a page propagates) and iteration count.
DAMPING = 0.85
ITERATIONS = 3


def check_iterations(iterations: int) -> None:
    """Raise ``ValueError`` if the number of iterations is negative."""
    if iterations < 0:
        raise ValueError(
            f"the number of iterations must not be negative, not {iterations}"
        )


def damped_rank_sql(total_sql: str, damping: float) -> str:
    """Return the SQL for a node's damped rank, given the SQL for its total contributions."""
    return f"{_base_rank(damping)}D + {damping}D * {total_sql}"


def _base_rank(damping: float) -> float:
    if not 0 <= damping <= 1:
        raise ValueError(f"the damping factor must be between 0 and 1, not {damping}")
    return round(1 - damping, 15)


def seed_ranks(graph: LinkGraph) -> DataFrame:
    """Initialise ``rank`` to 1 for every ``node`` with out-edges."""
    return graph.out_degrees().selectExpr("node", "1D AS rank")


def attach_ranks(graph: LinkGraph, ranks: DataFrame | None = None) -> DataFrame:
    """Join the adjacency blocks of ranked sources to their ``rank``; initial ranks need no join."""
    return (
        graph.blocks.selectExpr("*", "1D AS rank")
        if ranks is None
        else graph.attach(ranks)
    )


def compute_contributions(ranked_blocks: DataFrame) -> DataFrame:
    """Return the rank contribution (``share``) of each edge from ``src`` to ``node``."""
    per_block = ranked_blocks.selectExpr("src", "dsts", "rank / out_degree AS share")
    return per_block.selectExpr("src", "explode(dsts) AS node", "share")


def sum_contributions(contribs: DataFrame) -> DataFrame:
    """Return the ``total`` of the incoming contributions for each ``node``."""
    return contribs.groupBy("node").agg(expr("sum(share) AS total"))


def apply_damping(totals: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute the damped ``rank`` of each ``node`` from its total contributions."""
    return totals.selectExpr("node", f"{damped_rank_sql('total', damping)} AS rank")


def pagerank_step(
    graph: LinkGraph, ranks: DataFrame | None = None, damping: float = DAMPING
) -> DataFrame:
    """Run one iteration from ``ranks``, or from the initial ranks if omitted."""
    return _run_iteration(graph, ranks, damping).drop(PARTITION)


def _run_iteration(
    graph: LinkGraph, ranks: DataFrame | None, damping: float
) -> DataFrame:
    """Run one iteration. On a partitioned graph, contributions are pre-aggregated per partition
    and shuffled directly to the `PARTITION` where the next iteration needs them."""
    blocks = attach_ranks(graph, ranks)
    if not graph.partitions:
        return apply_damping(sum_contributions(compute_contributions(blocks)), damping)
    contribs = blocks.selectExpr(
        PARTITION, "explode(dsts) AS node", "rank / out_degree AS share"
    )
    partial_sums = contribs.groupBy(PARTITION, "node").agg(expr("sum(share) AS share"))
    grouped = partition_by_source(partial_sums, graph.partitions, "node").groupBy(
        PARTITION, "node"
    )
    return grouped.agg(expr(f"{damped_rank_sql('sum(share)', damping)} AS rank"))


def pagerank(
    graph: LinkGraph | LinkMatrix,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    start: DataFrame | None = None,
) -> DataFrame:
    """Return ``node, rank`` after ``iterations``, resuming from the ranks in ``start`` if given.

    A `LinkMatrix` costs more to build and far less per iteration, so it suits long runs.
    """
    check_iterations(iterations)
    if isinstance(graph, LinkMatrix):
        state = pack_ranks(graph, start)
        for completed in range(0, iterations, CHECKPOINT_INTERVAL):
            num_steps = min(CHECKPOINT_INTERVAL, iterations - completed)
            state = checkpoint_partitioned(
                advance_ranks(graph, state, num_steps, damping)
            )
        return unpack_ranks(graph, state)
    ranks = start
    for completed in range(iterations):
        ranks = _run_iteration(graph, checkpoint_if_due(ranks, completed), damping)
    return seed_ranks(graph) if ranks is None else ranks.drop(PARTITION)


def pack_ranks(matrix: LinkMatrix, ranks: DataFrame | None = None) -> DataFrame:
    """Convert ``node, rank`` rows, or the initial ranks if omitted, to a ``matrix`` state."""

    def init_state(shard: Shard) -> Arrays:
        is_source = shard.edges["out_degree"] > 0
        return {"rank": is_source.astype(float), "known": is_source}

    if ranks is None:
        return matrix.start(init_state)
    return matrix.state_of(ranks.selectExpr("node", "double(rank) AS rank"))


def advance_ranks(
    matrix: LinkMatrix, state: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Run a few iterations on a state from `pack_ranks`.

    Each iteration appends two metrics to ``figures``: the L1 change in ranks (treating unranked
    nodes as 0) and the new total rank.
    """
    base = _base_rank(damping)

    def compute_messages(shard: Shard, state: Arrays) -> Arrays:
        contribs = state["rank"] / np.maximum(shard.edges["out_degree"], 1)
        # A positive contribution implies a ranked source; count other ranked sources separately.
        return {
            "share": contribs,
            "others": (state["known"] & ~(contribs > 0)).astype(np.float32),
        }

    def update_state(_: Shard, state: Arrays, messages: Arrays) -> Arrays:
        is_ranked = (messages["share"] > 0) | (messages["others"] > 0)
        rank = np.where(is_ranked, base + damping * messages["share"], 0)
        metrics = [
            *state.get("figures", ()),
            np.abs(rank - state["rank"]).sum(),
            rank.sum(),
        ]
        return {
            "rank": rank,
            "known": is_ranked,
            "figures": np.array(metrics[-2 * iterations :]),
        }

    return matrix.multiply(state, iterations, compute_messages, update_state)


def unpack_ranks(matrix: LinkMatrix, state: DataFrame) -> DataFrame:
    """Convert a state from `pack_ranks` back to ``node, rank`` rows."""
    return (
        matrix.node_rows(state, rank="DOUBLE", known="BOOLEAN")
        .filter("known")
        .drop("known")
    )


def compute_rank_history(
    graph: LinkGraph, start: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Return ``node, rank_0, ..., rank_<iterations>``: the ranks in ``start`` and after each of
    a few iterations, null where the node is unranked.

    Each row retains the node's previous ranks, so comparing iterations needs no join.
    """
    check_iterations(iterations)
    latest_col = f"rank_{iterations}"
    total_sql = f"sum(IF(own, NULL, {latest_col} / out_degree))"
    shifted = [
        expr(f"max(IF(own, rank_{i + 1}, NULL)) AS rank_{i}") for i in range(iterations)
    ]
    next_rank = expr(f"{damped_rank_sql(total_sql, damping)} AS {latest_col}")

    null_ranks = [f"double(NULL) AS rank_{i}" for i in range(iterations)]
    history = start.selectExpr("node", *null_ranks, f"rank AS {latest_col}")
    for _ in range(iterations):
        messages = graph.send_and_keep(history, senders=f"{latest_col} IS NOT NULL")
        history = messages.groupBy("node").agg(*shifted, next_rank)
    return history


def get_ranks_at_iteration(history: DataFrame, iteration: int) -> DataFrame:
    """Return the ``node, rank`` rows for one iteration of a `compute_rank_history` result."""
    return history.selectExpr("node", f"rank_{iteration} AS rank").filter(
        "rank IS NOT NULL"
    )


def rank_delta_sql(iteration: int) -> str:
    """Return the SQL for a node's absolute rank change in one iteration of a
    `compute_rank_history` result, treating unranked nodes as 0."""
    return f"abs(nvl(rank_{iteration}, 0) - nvl(rank_{iteration - 1}, 0))"
