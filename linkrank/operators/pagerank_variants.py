"""PageRank with other starts, weights, damping factors, periods and rules for stopping."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from linkrank.functions.times import quarter_start
from linkrank.operators.graph import LinkGraph
from linkrank.operators.matrix import Arrays, LinkMatrix, Shard
from linkrank.operators.pagerank import (
    DAMPING,
    ITERATIONS,
    advance_ranks,
    check_iterations,
    apply_damping,
    damped_rank_sql,
    pagerank,
    pack_ranks,
    seed_ranks,
    sum_contributions,
    unpack_ranks,
)
from linkrank.plans.storage import (
    CHECKPOINT_INTERVAL,
    materialize,
    checkpoint_partitioned,
    checkpoint_with_metrics,
    checkpoint_if_due,
)


def pagerank_until_converged(
    graph: LinkGraph, tolerance: float = 0.001, damping: float = DAMPING
) -> DataFrame:
    """Return ``node, rank, n_rounds`` from the first iteration that moves the ranks, in sum, by at
    most ``tolerance`` times their total. An unranked node counts as 0.

    One job runs several iterations and measures each of them.
    """
    _check_convergence_params(tolerance, damping)
    steps = range(1, CHECKPOINT_INTERVAL + 1)
    settled = {
        f"step_{i}": f"nvl(sum(figures[{2 * i - 2}] - {tolerance}D * figures[{2 * i - 1}]), 0) <= 0"
        for i in steps
    }
    matrix = LinkMatrix.build(graph.edges(), graph.edge_count())
    state, done = pack_ranks(matrix), 0
    while True:
        ahead = advance_ranks(matrix, state, CHECKPOINT_INTERVAL, damping)
        ahead, is_settled = checkpoint_with_metrics(ahead, **settled)
        step = next((i for i in steps if is_settled[f"step_{i}"]), CHECKPOINT_INTERVAL)
        if step < CHECKPOINT_INTERVAL:
            ahead = checkpoint_partitioned(advance_ranks(matrix, state, step, damping))
        state, done = ahead, done + step
        if is_settled[f"step_{step}"]:
            return unpack_ranks(matrix, state).withColumn("n_rounds", lit(done))


def normalized_pagerank(
    graph: LinkGraph, tolerance: float = 0.001, damping: float = DAMPING
) -> DataFrame:
    """Return textbook PageRank as ``node, rank``: every node is kept, the ranks sum to 1, and each
    is within the relative ``tolerance`` of its exact value.

    Rank that reaches a dead end is spread evenly, like the restarts, so it only scales the result.
    The scores are therefore summed without it, one path length per iteration, and scaled at the
    end.

    The test for stopping is a proven bound. If the last iteration added to no score more than the
    fraction f of its value after iteration m, then no score lacks more than the fraction
    (m + 1) * f. An earlier m gives a smaller factor, enlarged by how much scores have grown since.
    """
    _check_convergence_params(tolerance, damping)

    def ones(shard: Shard) -> Arrays:
        return dict.fromkeys(
            ["score", "added"], np.ones(len(shard.edges["out_degree"]))
        )

    def share(precision: type, shard: Shard, state: Arrays) -> Arrays:
        shares = state["added"] / np.maximum(shard.edges["out_degree"], 1)
        return {"share": shares.astype(precision)}

    def update(precision: type, _: Shard, state: Arrays, arrived: Arrays) -> Arrays:
        added = damping * arrived["share"]
        score = state["score"] + added
        figures = np.array([(added / score).max(), score.sum()])
        return {"score": score, "added": added.astype(precision), "figures": figures}

    matrix = LinkMatrix.build(graph.edges(), graph.edge_count())
    state, factor, precision = matrix.start(ones), math.inf, np.float64
    for done in count(CHECKPOINT_INTERVAL, CHECKPOINT_INTERVAL):
        steps = partial(share, precision), partial(update, precision)
        state, found = checkpoint_with_metrics(
            matrix.multiply(state, CHECKPOINT_INTERVAL, *steps),
            growth="coalesce(max(figures[0]), 0)",
            total="coalesce(sum(figures[1]), 1)",
        )
        # Rounding additions this small moves a score by about a millionth of the tolerance.
        if found["growth"] <= 10 * tolerance:
            precision = np.float32
        factor = min(factor, done + 1)
        if factor * found["growth"] <= tolerance / (1 + tolerance):
            break
        # The largest growth never rises from one iteration to the next.
        factor /= (1 - found["growth"]) ** CHECKPOINT_INTERVAL
    scores = matrix.node_rows(state, score="DOUBLE")
    return scores.select("node", (col("score") / found["total"]).alias("rank"))


def warm_start_pagerank(
    graph: LinkGraph, earlier_ranks: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Rank a graph starting each source at its highest ``rank`` in ``earlier_ranks``, else at 1."""
    known = earlier_ranks.groupBy("node").agg(expr("max(rank) AS earlier"))
    start = seed_ranks(graph).join(known, "node", "left")
    return pagerank(
        graph, iterations, start=start.selectExpr("node", "nvl(earlier, rank) AS rank")
    )


def weighted_pagerank(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Rank distinct ``src, dst, weight`` edges; a node divides its rank in proportion to weight."""
    check_iterations(iterations)
    edges = materialize(edges)
    graph = LinkGraph.build(edges.selectExpr("src", "struct(dst AS id, weight) AS dst"))
    totals = checkpoint_partitioned(
        edges.groupBy(expr("src AS node")).agg(expr("sum(weight) AS out_weight"))
    )
    ranks = totals.selectExpr("node", "1D AS rank")
    for done in range(iterations):
        sources = totals.join(
            checkpoint_if_due(ranks, done).hint("shuffle_hash"), "node"
        )
        sent = graph.send(sources, "rank / out_weight AS rate")
        shares = sent.selectExpr("node.id AS node", "node.weight * rate AS share")
        ranks = apply_damping(sum_contributions(shares), damping)
    return ranks


def run_damping_sweep(
    graph: LinkGraph, dampings: Mapping[str, float], iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``node`` and one rank column per named damping factor, all from the same shuffles."""
    check_iterations(iterations)
    shares = [f"{name} / out_degree AS {name}" for name in dampings]
    sums = [
        expr(f"{damped_rank_sql(f'sum({name})', d)} AS {name}")
        for name, d in dampings.items()
    ]
    ranks = seed_ranks(graph).selectExpr(
        "node", *(f"rank AS {name}" for name in dampings)
    )
    for done in range(iterations):
        ranks = (
            graph.send(checkpoint_if_due(ranks, done), *shares)
            .groupBy("node")
            .agg(*sums)
        )
    return ranks


def get_observed_quarters(links: DataFrame) -> list[date]:
    """Return the first days of the quarters in which links were seen, four a year at most."""
    quarters = (
        links.dropna(subset="seen_at").select(quarter_start("seen_at")).distinct()
    )
    return sorted(row[0] for row in quarters.collect())


def quarterly_pagerank(
    links: DataFrame, quarters: Sequence[date], iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``quarter_start, node, rank`` for the graph of the ``src, dst, seen_at`` links as it
    stood at the end of each of the ``quarters``.

    All quarters are ranked at once, as the disjoint parts of one graph.
    """
    seen = links.select("src", "dst", quarter_start("seen_at").alias("quarter"))
    wanted = explode(lit(sorted(set(quarters))).cast("array<date>"))
    edges = materialize(seen.groupBy("src", "dst").agg(expr("min(quarter) AS since")))
    copies = edges.withColumn("quarter", wanted).filter("quarter >= since")
    graph = LinkGraph.build(
        copies.selectExpr(
            "struct(quarter, src AS id) AS src", "struct(quarter, dst AS id) AS dst"
        )
    )
    ranks = pagerank(graph, iterations)
    return ranks.selectExpr("node.quarter AS quarter_start", "node.id AS node", "rank")


def _check_convergence_params(tolerance: float, damping: float) -> None:
    if tolerance <= 0 or not 0 <= damping < 1:
        raise ValueError(
            "ranks settle only with a positive tolerance and a damping factor below 1"
        )
