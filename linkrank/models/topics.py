"""Topic classification of unlabelled pages by label propagation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from linkrank.models.evaluation import EvaluationResult, evaluate
from linkrank.operators.graph import LinkGraph, get_neighbour_links
from linkrank.operators.topic_ranks import random_walk_with_restart


def classify_topics(
    links: DataFrame, catalog: DataFrame, cutoff: datetime, iterations: int = 3
) -> EvaluationResult:
    """Train on labelled pages created before ``cutoff`` and predict topics for all other pages as
    ``page_id, topic, predicted_topic, confidence``. Their ``topic`` is used only for evaluation.

    Labels propagate from the training pages along links in both directions. Each page splits its
    score among its neighbours, so a hub has little influence on any one of them. Confidence is the
    top topic's share of the page's total score. Unreached pages fall back to the most common topic.
    """
    is_training = col("topic").isNotNull() & (col("created_at") < cutoff)
    seeds = catalog.filter(is_training).selectExpr("topic", "page_id AS node")
    majority_topic, majority_share = _get_most_common_topic(seeds)

    scores = random_walk_with_restart(
        LinkGraph.build(get_neighbour_links(links)), seeds, iterations
    )
    # Compare at single precision so that floating-point summation order does not decide ties.
    top_topics = scores.groupBy(expr("node AS page_id")).agg(
        expr("min(struct(-float(score), topic)).topic AS winner"),
        expr("round(max(score) / sum(score) + 1e-10, 6) AS share"),
    )
    pages_to_classify = catalog.filter(~coalesce(is_training, lit(False)))
    predictions = pages_to_classify.join(top_topics, "page_id", "left").select(
        "page_id",
        "topic",
        coalesce("winner", lit(majority_topic)).alias("predicted_topic"),
        coalesce("share", lit(majority_share)).alias("confidence"),
    )
    return evaluate(
        predictions,
        "accuracy on held-out labels",
        model=expr("avg(int(topic = predicted_topic))"),
        baseline=avg((col("topic") == majority_topic).cast("int")),
    )


def _get_most_common_topic(seeds: DataFrame) -> tuple[str | None, float]:
    counts = seeds.groupBy("topic").count()
    most_common = counts.selectExpr(
        "min(struct(-count, topic)).topic", "max(count) / sum(count)"
    )
    topic, share = most_common.first()
    return topic, share or 0.0
