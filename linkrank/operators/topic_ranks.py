"""Topic-sensitive PageRank: random walks with restart from each topic's seed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    posexplode,
)

from linkrank.operators.graph import LinkGraph, get_all_nodes
from linkrank.operators.pagerank import (
    DAMPING,
    ITERATIONS,
    check_iterations,
    damped_rank_sql,
)
from linkrank.plans.skew import skew_join
from linkrank.plans.storage import (
    materialize,
    checkpoint_partitioned,
    checkpoint_if_due,
)

_TOPICS_PER_ROW = 16


def random_walk_with_restart(
    graph: LinkGraph,
    seeds: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Run a random walk with restart and return ``topic, node, score`` rows with a positive score.
    Each of the distinct ``topic, node`` seeds has an initial score and a restart weight of 1.

    The most frequent topics are packed into the columns of one row per node, which avoids most of
    the shuffle. Each remaining topic gets its own rows, with its score in the first score column.
    """
    check_iterations(iterations)
    topics_by_frequency = seeds.groupBy("topic").count().orderBy(desc("count"), "topic")
    top_topics = [
        row["topic"] for row in topics_by_frequency.take(_TOPICS_PER_ROW)
    ] or [None]
    score_columns = [f"score_{i}" for i in range(len(top_topics))]
    topic_index = array_position(lit(top_topics), col("topic")) - 1
    scores = seeds.withColumn("slot", topic_index).selectExpr(
        "node",
        "IF(slot < 0, topic, NULL) AS rare_topic",
        *(
            f"double(greatest(slot, 0) = {i}) AS {name}"
            for i, name in enumerate(score_columns)
        ),
    )

    restart_sql = damped_rank_sql("0", damping)
    restart_scores = scores.selectExpr(
        "node", "rare_topic", *(f"({restart_sql}) * {name}" for name in score_columns)
    )
    contribution_exprs = [
        f"{damping}D * {name} / out_degree AS {name}" for name in score_columns
    ]
    score_aggs = [expr(f"sum({name}) AS {name}") for name in score_columns]
    for iteration in range(iterations):
        contributions = graph.send(
            checkpoint_if_due(scores, iteration), "rare_topic", *contribution_exprs
        )
        scores = (
            contributions.union(restart_scores)
            .groupBy("node", "rare_topic")
            .agg(*score_aggs)
        )

    unpivoted_scores = scores.select(
        "*", posexplode(array(*score_columns)).alias("slot", "score")
    )
    topic = coalesce("rare_topic", get(lit(top_topics), "slot"))
    return unpivoted_scores.filter("score > 0").select(
        topic.alias("topic"), "node", "score"
    )


def topic_pagerank(
    graph: LinkGraph,
    labels: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute topic-sensitive PageRank (Haveliwala, 2002) and return ``topic, node, score`` rows
    with a positive score. ``labels`` has distinct ``node, topic`` rows."""
    labeled_nodes = labels.filter("topic IS NOT NULL").select("topic", "node")
    seeds = materialize(
        labeled_nodes.join(get_all_nodes(graph.edges()), "node", "left_semi")
    )
    # The recurrence is linear, so scores can be normalized by the seed count once at the end.
    scores = checkpoint_partitioned(
        random_walk_with_restart(graph, seeds, iterations, damping)
    )
    scores_with_counts = skew_join(scores, seeds.groupBy("topic").count(), ["topic"])
    return scores_with_counts.selectExpr("topic", "node", "score / count AS score")
