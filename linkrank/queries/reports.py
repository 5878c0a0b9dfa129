"""Summary and diagnostic reports for a three-iteration PageRank run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import addresses, rank_reports
from linkrank.operators.pagerank import pagerank
from linkrank.queries import inputs


def top_ranked_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-ranked pages in the dump."""
    return rank_reports.get_top_ranked(pagerank(inputs.dump_graph(spark, sf_dir)))


def top_pages_per_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-ranked pages per topic in the crawl."""
    ranks = pagerank(inputs.build_crawl_graph(spark, sf_dir))
    top_pages = rank_reports.get_top_ranked_per_topic(
        ranks, inputs.load_catalog_nodes(spark, sf_dir)
    )
    return top_pages.selectExpr("topic", "position", "node AS page_id", "url", "rank")


def rank_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ranked page's overall position and the cumulative share of total rank."""
    return rank_reports.compute_rank_positions(
        pagerank(inputs.dump_graph(spark, sf_dir))
    )


def host_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate page ranks by host."""
    return addresses.aggregate_ranks_by_host(pagerank(inputs.dump_graph(spark, sf_dir)))


def page_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's in-degree, out-degree, role and rank."""
    graph = inputs.dump_graph(spark, sf_dir)
    return rank_reports.build_page_profiles(graph, pagerank(graph))


def rank_dropouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pages dropped from the final ranks, with the last iteration that ranked each."""
    return rank_reports.find_unranked_nodes(inputs.dump_graph(spark, sf_dir))


def rank_round_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report rank leakage and convergence metrics over ten iterations."""
    return rank_reports.summarize_iterations(inputs.dump_graph(spark, sf_dir))


def top_contributors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's top three incoming links by rank contribution."""
    return rank_reports.get_top_contributors(inputs.dump_graph(spark, sf_dir))


def preview_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a few rows from each stage of one iteration, for inspecting a new dump."""
    return rank_reports.preview_stages(inputs.dump_graph(spark, sf_dir))
