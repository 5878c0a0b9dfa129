"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, percentile_approx, spark_partition_id

from linkrank.operators.graph import LinkGraph
from linkrank.plans.storage import materialize, checkpoint_if_due

WHOLE_DUMP = "(all)"

_MERGE_FAN_IN = 128


def estimate_graph_size(triples: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct source, target and edge counts per ``file_name`` and for `WHOLE_DUMP`.

    The HyperLogLog standard error is 1.04 / sqrt(2 ** precision), 0.8% by default.
    """
    metric_columns = {
        "sources": "subject",
        "targets": "object",
        "edges": "subject, object",
    }
    file_sketches = materialize(
        triples.groupBy(expr("file_name AS scope")).agg(
            expr("count(*) AS n_triples"),
            *(
                expr(f"hll_sketch_agg(xxhash64({columns}), {precision:d}) AS {name}")
                for name, columns in metric_columns.items()
            ),
        )
    )
    merged_sketches = file_sketches.selectExpr(
        f"'{WHOLE_DUMP}' AS scope",
        "coalesce(sum(n_triples), 0) AS n_triples",
        *(f"hll_union_agg({name}) AS {name}" for name in metric_columns),
    )
    return file_sketches.union(merged_sketches).selectExpr(
        "scope",
        "n_triples",
        *(
            f"coalesce(hll_sketch_estimate({name}), 0) AS est_{name}"
            for name in metric_columns
        ),
    )


def find_frequent_targets(links: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return ``dst, est_lines, n_triples`` for all targets with at least ``min_share`` of the
    links. Targets below half that share are never returned.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the links, here under
    a quarter of ``min_share``. Each task builds one sketch, and a tree aggregation merges them.
    """
    if not 2e-5 <= min_share <= 1:
        raise ValueError(f"the share must be between 0.00002 and 1, not {min_share}")
    num_counters = math.ceil(16 / min_share)
    num_candidates = math.ceil(2 / min_share)
    leaf_id = (spark_partition_id() % _MERGE_FAN_IN**2).alias("leaf")
    leaf_sketches = links.groupBy(leaf_id).agg(
        expr("count(*) AS n_triples"),
        expr(f"approx_top_k_accumulate(dst, {num_counters}) AS sketch"),
    )
    merge_aggs = [
        expr("sum(n_triples) AS n_triples"),
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    ]
    partial_sketches = leaf_sketches.groupBy(col("leaf") % _MERGE_FAN_IN).agg(
        *merge_aggs
    )
    top_k_sql = (
        f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (dst, est_lines)"
    )
    return (
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        partial_sketches.groupBy(lit(True))
        .agg(*merge_aggs)
        .selectExpr(top_k_sql, "n_triples")
        .filter(col("est_lines") >= 0.75 * min_share * col("n_triples"))
    )


def estimate_rank_quantiles(
    entries: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return approximate rank percentiles for each ``run``. Each estimate is an observed rank
    within n / ``accuracy`` positions of the exact percentile."""
    fractions = [percentile / 100 for percentile in percentiles]
    run_quantiles = entries.groupBy("run").agg(
        expr("count(*) AS n_entries"),
        percentile_approx("rank", fractions, accuracy).alias("est_rank"),
    )
    return (
        run_quantiles.withColumn("pct", lit(list(percentiles)))
        .selectExpr("run", "n_entries", "inline(arrays_zip(pct, est_rank))")
        .select("run", "pct", "n_entries", "est_rank")
    )


def estimate_supporter_counts(
    graph: LinkGraph, max_distance: int = 3, precision: int = 10
) -> DataFrame:
    """Return ``node, in_degree, est_supporters``, estimating how many nodes, itself included, can
    reach each node within ``max_distance`` hops (Boldi, Rosa and Vigna, 2011).

    Each node keeps a HyperLogLog sketch of its supporters and merges in those of its in-neighbors.
    """
    if max_distance < 1:
        raise ValueError(f"the distance must be positive, not {max_distance}")
    initial_supporters = graph.edges().selectExpr(
        "stack(3, dst, src, 1, dst, dst, 0, src, src, 0) AS (node, supporter, is_edge)"
    )
    state = initial_supporters.groupBy("node").agg(
        expr("sum(is_edge) AS in_degree"),
        expr(f"hll_sketch_agg(supporter, {precision:d}) AS sketch"),
    )
    merge_aggs = [
        expr("max(IF(own, in_degree, NULL)) AS in_degree"),
        expr("hll_union_agg(sketch) AS sketch"),
    ]
    for iteration in range(1, max_distance):
        state = (
            graph.send_and_keep(checkpoint_if_due(state, iteration))
            .groupBy("node")
            .agg(*merge_aggs)
        )
    return state.selectExpr(
        "node", "in_degree", "hll_sketch_estimate(sketch) AS est_supporters"
    )
