"""HITS scores: good hubs link to good authorities (Kleinberg, 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkrank.operators.graph import LinkGraph, reverse_links
from linkrank.plans.concurrency import run_concurrently
from linkrank.plans.storage import CHECKPOINT_INTERVAL, checkpoint_with_metrics


def compute_hits_scores(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``node, hub, authority``, with each score column normalized to sum to 1.

    Normalization commutes with the update step, so it is only applied at checkpoints.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    forward, backward = run_concurrently(
        links.sparkSession,
        lambda: LinkGraph.build(links),
        lambda: LinkGraph.build(reverse_links(links)),
    )
    score_sum = expr("sum(score) AS score")

    def propagate(graph: LinkGraph, scores: DataFrame) -> DataFrame:
        return graph.send(scores, "score").groupBy("node").agg(score_sum)

    def normalize(scores: DataFrame) -> DataFrame:
        scores, metrics = checkpoint_with_metrics(
            scores, total="coalesce(sum(score), 1)"
        )
        return scores.withColumn("score", col("score") / metrics["total"])

    authorities = propagate(
        forward, forward.out_degrees().selectExpr("node", "1D AS score")
    )
    for iteration in range(1, iterations):
        if iteration % CHECKPOINT_INTERVAL == 0:
            authorities = normalize(authorities)
        authorities = propagate(forward, propagate(backward, authorities))
    authorities = normalize(authorities)
    hubs = normalize(propagate(backward, authorities))
    joined = hubs.toDF("node", "hub").join(
        authorities.toDF("node", "authority"), "node", "full"
    )
    return joined.fillna(0.0, ["hub", "authority"])
