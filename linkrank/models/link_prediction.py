"""Link prediction based on popularity and reciprocity.

The formation rate of a missing link is the sum of two learned components:

* popularity (preferential attachment): targets gain links in proportion to their in-degree;
* reciprocity: a page links back to a page that links to it, at a rate that depends on the degrees
  of both.

The rates are estimated by replaying the most recent window of the training data. Every possible
target has a score, and the top-k search is exact: the best targets are among the pages that link to
the source and the most popular pages that it does not link to yet.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from linkrank.models.evaluation import EvaluationResult
from linkrank.operators.degrees import degrees
from linkrank.operators.graph import reverse_links, join_endpoint_values
from linkrank.plans.concurrency import run_concurrently
from linkrank.plans.ordering import get_top_per_group, with_position
from linkrank.plans.settings import shuffle_partitions
from linkrank.plans.skew import skew_join
from linkrank.plans.storage import (
    materialize,
    checkpoint_partitioned,
    checkpoint_with_metrics,
)

_EDGE_KEY = ["src", "dst"]

# Bucket pairs by log2 of source out-degree and target in-degree, giving at most 64 * 64 classes.
_DEGREE_CLASS_EXPR = (
    "int(log2(src.out_degree)) * 64 + int(log2(dst.in_degree + 1)) AS degree_class"
)

# Pseudocount that smooths each class's rate towards the overall rate.
_SMOOTHING = 50

_POSITIONS_PER_ROW = 4096


@dataclass(frozen=True)
class _GraphSnapshot:
    """Distinct ``edges``, their ``nodes`` with degrees, and summary counts."""

    edges: DataFrame
    nodes: DataFrame
    n_edges: int
    n_nodes: int
    n_sources: int

    @classmethod
    def of(cls, edges: DataFrame) -> _GraphSnapshot:
        nodes, counts = checkpoint_with_metrics(
            degrees(edges).drop("self_loops"),
            n_edges="coalesce(sum(out_degree), 0)",
            n_nodes="count(*)",
            n_sources="count_if(out_degree > 0)",
        )
        return cls(edges, nodes, **counts)


@dataclass(frozen=True)
class _LinkFormationRates:
    growth: float
    reciprocity: float
    reciprocity_by_class: DataFrame


def suggest_links(
    links: DataFrame,
    cutoff: datetime,
    top_k: int = 5,
    lookback: timedelta = timedelta(days=90),
) -> EvaluationResult:
    """Suggest ``top_k`` new targets per source, trained on the ``src, dst, seen_at`` links seen
    before ``cutoff``. Predictions have the columns ``src, position, dst, score, is_hit``.

    Later links are used only for evaluation. The baseline suggests the most popular targets.
    """
    first_seen = expr("min(seen_at) AS seen_at")
    edges = checkpoint_partitioned(
        links.filter("src <> dst AND seen_at IS NOT NULL")
        .groupBy(*_EDGE_KEY)
        .agg(first_seen)
    )
    train_graph = _GraphSnapshot.of(edges.filter(col("seen_at") < cutoff))
    test_edges = edges.filter(col("seen_at") >= cutoff).selectExpr(
        *_EDGE_KEY, "true AS is_hit"
    )

    rates, popular_targets = run_concurrently(
        links.sparkSession,
        lambda: _estimate_rates(train_graph, cutoff - lookback),
        lambda: checkpoint_partitioned(_find_popular_targets(train_graph, top_k)),
    )
    order_by = [desc("score"), desc("in_degree"), "dst"]
    top_candidates = get_top_per_group(
        _score_candidates(train_graph, popular_targets, rates), ["src"], order_by, top_k
    )
    labelled = top_candidates.join(test_edges, _EDGE_KEY, "left").selectExpr(
        "src",
        "int(position) AS position",
        "dst",
        "score",
        "nvl(is_hit, false) AS is_hit",
    )
    suggestions, metrics = checkpoint_with_metrics(labelled, hits="count_if(is_hit)")
    baseline_hits = popular_targets.join(test_edges, _EDGE_KEY, "left_semi").count()
    return EvaluationResult(
        suggestions, "suggestions that came true", metrics["hits"], baseline_hits
    )


def _estimate_rates(
    graph: _GraphSnapshot, window_start: datetime
) -> _LinkFormationRates:
    """Estimate link formation rates from the links first seen at or after ``window_start``."""
    is_recent = col("seen_at") >= window_start
    earlier_graph = _GraphSnapshot.of(graph.edges.filter(~is_recent))
    class_counts, metrics = checkpoint_with_metrics(
        _find_missing_reciprocal_links(earlier_graph)
        .join(graph.edges.filter(is_recent), _EDGE_KEY, "left")
        .groupBy("degree_class")
        .agg(expr("count(seen_at) AS appeared"), expr("count(*) AS missing")),
        overall="(coalesce(sum(appeared), 0) + 1) / (coalesce(sum(missing), 0) + 100)",
    )
    rate_expr = f"(appeared + {_SMOOTHING * metrics['overall']}D) / (missing + {_SMOOTHING}) AS rate"
    growth = 1 - earlier_graph.n_edges / (graph.n_edges + 1)
    return _LinkFormationRates(
        growth, metrics["overall"], class_counts.selectExpr("degree_class", rate_expr)
    )


def _score_candidates(
    graph: _GraphSnapshot, popular_targets: DataFrame, rates: _LinkFormationRates
) -> DataFrame:
    """Score popularity and reciprocity candidates by the probability that the link will form."""
    reciprocal_candidates = (
        _find_missing_reciprocal_links(graph)
        .join(broadcast(rates.reciprocity_by_class), "degree_class", "left")
        .fillna(rates.reciprocity, ["rate"])
    )
    popularity_expr = (
        f"{rates.growth}D * in_degree / greatest({graph.n_sources} - in_degree, 1)"
    )
    return (
        popular_targets.unionByName(reciprocal_candidates, allowMissingColumns=True)
        .groupBy(*_EDGE_KEY, "in_degree")
        .agg(expr(f"-expm1(-{popularity_expr} - coalesce(max(rate), 0)) AS score"))
    )


def _find_missing_reciprocal_links(graph: _GraphSnapshot) -> DataFrame:
    """Return the missing ``src, dst`` links whose reverse exists and whose source has out-links."""
    missing_links = materialize(
        reverse_links(graph.edges).join(graph.edges, _EDGE_KEY, "left_anti")
    )
    return (
        join_endpoint_values(missing_links, graph.nodes, graph.n_nodes)
        .filter("src.out_degree > 0")
        .selectExpr(
            "src.node AS src", "dst.node AS dst", "dst.in_degree", _DEGREE_CLASS_EXPR
        )
    )


def _find_popular_targets(graph: _GraphSnapshot, top_k: int) -> DataFrame:
    """Return ``src, dst, in_degree`` for each source's ``top_k`` most popular unlinked targets.

    Only the top ``out_degree + top_k + 1`` nodes need checking per source, so the candidate count
    is roughly the edge count. Candidates for high-degree sources are split across tasks.
    """
    targets = graph.nodes.selectExpr("node AS dst", "in_degree")
    ranked_targets = with_position(targets, [desc("in_degree"), "dst"])
    positions_expr = f"sequence(first, least(first + {_POSITIONS_PER_ROW} - 1, last))"
    candidate_positions = (
        graph.nodes.filter("out_degree > 0")
        .selectExpr("node AS src", f"out_degree + {top_k:d} + 1 AS last")
        .selectExpr("*", f"explode(sequence(1L, last, {_POSITIONS_PER_ROW}L)) AS first")
        .repartition(shuffle_partitions(targets.sparkSession), "src", "first")
        .selectExpr("src", f"explode({positions_expr}) AS position")
    )
    candidates = skew_join(
        candidate_positions, ranked_targets, ["position"], lookup_rows=graph.n_nodes
    )
    missing_links = candidates.filter("src <> dst").join(
        graph.edges, _EDGE_KEY, "left_anti"
    )
    return get_top_per_group(missing_links, ["src"], ["position"], top_k).drop(
        "position"
    )
