"""Summary and diagnostic reports for PageRank results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from linkrank.functions.ranks import rank_desc, format_rank_sentence
from linkrank.operators.degrees import degrees
from linkrank.operators.graph import LinkGraph
from linkrank.operators.pagerank import (
    ITERATIONS,
    attach_ranks,
    check_iterations,
    compute_contributions,
    pagerank,
    pagerank_step,
    rank_delta_sql,
    compute_rank_history,
    get_ranks_at_iteration,
    seed_ranks,
    sum_contributions,
)
from linkrank.plans.ordering import SlicedWindow, get_top_per_group, get_top_rows
from linkrank.plans.storage import CHECKPOINT_INTERVAL, checkpoint_partitioned


def get_top_ranked(ranks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` pages with their ``position``, breaking ties by smallest node."""
    return get_top_rows(ranks, [rank_desc("rank"), "node"], top_n)


def get_top_ranked_per_topic(
    ranks: DataFrame, pages: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` pages per ``topic``. ``pages`` must have one row per ``node``."""
    labelled = ranks.join(pages.filter("topic IS NOT NULL"), "node")
    return get_top_per_group(labelled, ["topic"], [rank_desc("rank"), "node"], top_n)


def format_rank_sentences(ranks: DataFrame) -> DataFrame:
    """Add a ``line`` column with each page's rank formatted as a sentence."""
    return ranks.withColumn("line", format_rank_sentence(col("node"), col("rank")))


def compute_rank_positions(ranks: DataFrame) -> DataFrame:
    """Return each page's ``position`` and ``cumulative_share`` of rank, by descending rank."""
    window = SlicedWindow.over(
        ranks.withColumn("table", lit(0)), ["table"], [rank_desc("rank"), "node"]
    )
    return window.running_totals(rows="1", rank="rank").selectExpr(
        "node",
        "rank",
        "running_rows AS position",
        "running_rank / total_rank AS cumulative_share",
    )


def build_page_profiles(graph: LinkGraph, ranks: DataFrame) -> DataFrame:
    """Return each node's degrees, ``role`` and rank (null if unranked)."""
    role_sql = """
        CASE WHEN in_degree = 0 THEN 'orphan' WHEN out_degree = 0 THEN 'dead_end' ELSE 'inner' END
    """
    return (
        degrees(graph.edges())
        .join(ranks.hint("shuffle_hash"), "node", "left")
        .selectExpr("node", "in_degree", "out_degree", f"{role_sql} AS role", "rank")
    )


def find_unranked_nodes(graph: LinkGraph, iterations: int = ITERATIONS) -> DataFrame:
    """Return the nodes that are unranked after ``iterations``, with the last iteration in which
    each was ranked (``last_round``, 0 for the initial state) and its rank at that iteration.
    """
    history = compute_rank_history(graph, seed_ranks(graph), iterations)
    iterations_desc = range(iterations, -1, -1)
    when_clauses = " ".join(
        f"WHEN rank_{i} IS NOT NULL THEN {i}" for i in iterations_desc
    )
    return history.filter(f"rank_{iterations} IS NULL").select(
        "node",
        expr(f"CASE {when_clauses} END AS last_round"),
        coalesce(*(f"rank_{i}" for i in iterations_desc)).alias("last_rank"),
    )


def summarize_iterations(graph: LinkGraph, iterations: int = 10) -> DataFrame:
    """Summarise the initial state and each iteration: ranked page count, total and maximum rank,
    rank about to be lost through dangling nodes, and total absolute rank change."""
    check_iterations(iterations)
    ranks, completed = seed_ranks(graph), 0
    parts = [
        ranks.selectExpr("node", "0 AS round_no", "rank", "double(NULL) AS change")
    ]
    while completed < iterations:
        num_steps = min(CHECKPOINT_INTERVAL, iterations - completed)
        history = checkpoint_partitioned(compute_rank_history(graph, ranks, num_steps))
        stack_args = ", ".join(
            f"{completed + i}, rank_{i}, {rank_delta_sql(i)}"
            for i in range(1, num_steps + 1)
        )
        parts.append(history.selectExpr("node", f"stack({num_steps}, {stack_args})"))
        ranks, completed = (
            get_ranks_at_iteration(history, num_steps),
            completed + num_steps,
        )

    sources = graph.out_degrees().hint("shuffle_hash")
    ranked = reduce(
        DataFrame.union, (part.join(sources, "node", "left") for part in parts)
    )
    all_iterations = ranks.sparkSession.range(
        iterations + 1, numPartitions=1
    ).selectExpr("int(id) AS round_no", "IF(id > 0, 0D, NULL) AS change")
    return (
        ranked.unionByName(all_iterations, allowMissingColumns=True)
        .groupBy("round_no")
        .agg(
            expr("count(rank) AS n_ranked"),
            expr("coalesce(sum(rank), 0) AS total_rank"),
            expr("max(rank) AS max_rank"),
            expr(
                "coalesce(sum(IF(out_degree IS NULL, rank, NULL)), 0) AS dead_end_rank"
            ),
            expr("sum(change) AS total_change"),
        )
    )


def get_top_contributors(
    graph: LinkGraph, top_n: int = 3, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each page's ``top_n`` incoming edges by contribution in the last iteration, with
    the contribution (``share``) and its ``fraction`` of the page's incoming total."""
    contribs = compute_contributions(
        attach_ranks(graph, checkpoint_partitioned(pagerank(graph, iterations - 1)))
    )
    top_contribs = get_top_per_group(
        contribs, ["node"], [rank_desc("share"), "src"], top_n
    )
    return top_contribs.join(
        sum_contributions(contribs).hint("shuffle_hash"), "node"
    ).selectExpr("node AS dst", "position", "src", "share", "share / total AS fraction")


def preview_stages(
    graph: LinkGraph, rows_per_stage: int = 5, rank_rows: int = 100
) -> DataFrame:
    """Return a few arbitrary ``stage, node, target, amount`` rows per stage of one iteration."""
    contribs = compute_contributions(attach_ranks(graph))
    stages = [
        ("edge", graph.edges(), ("src", "dst", "NULL"), rows_per_stage),
        ("degree", graph.out_degrees(), ("node", "NULL", "out_degree"), rows_per_stage),
        ("start", seed_ranks(graph), ("node", "NULL", "rank"), rows_per_stage),
        ("share", contribs, ("src", "node", "share"), rows_per_stage),
        ("rank", pagerank_step(graph), ("node", "NULL", "rank"), rank_rows),
    ]
    previews = (
        df.limit(max_rows).selectExpr(
            f"'{stage}' AS stage",
            f"string({node}) AS node",
            f"string({target}) AS target",
            f"double({amount}) AS amount",
        )
        for stage, df, (node, target, amount), max_rows in stages
    )
    return reduce(DataFrame.unionByName, previews)


def build_inspection_report(
    triples: DataFrame, graph: LinkGraph, top_n: int = 10
) -> DataFrame:
    """Return an overview of a dump as ``section, position, node, predicate, target, amount``.

    Includes the ``top_n`` sources by out-degree, a few triples, and rows from `preview_stages`.
    """
    top_sources = graph.out_degrees().orderBy(desc("out_degree"), "node").limit(top_n)
    sections = [
        top_sources.selectExpr(
            "'top' AS stage", "node", "double(out_degree) AS amount"
        ),
        triples.limit(5).selectExpr(
            "'triple' AS stage", "subject node", "predicate", "object target"
        ),
        preview_stages(graph).filter("stage IN ('start', 'share', 'rank')"),
    ]
    report = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )
    position = "bigint(row_number() OVER (PARTITION BY stage ORDER BY amount DESC, node)) position"
    return report.selectExpr(
        "stage AS section", position, "node", "predicate", "target", "amount"
    )
