"""PageRank and HITS queries over the dump and the crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from linkrank.functions.text import add_brackets
from linkrank.jobs import ranking as jobs
from linkrank.operators import pagerank_variants as variants
from linkrank.operators.changes import apply_change_feed
from linkrank.operators.graph import LinkGraph
from linkrank.operators.hubs import compute_hits_scores
from linkrank.operators.pagerank import ITERATIONS, pagerank
from linkrank.operators.topic_ranks import topic_pagerank
from linkrank.plans.storage import materialize, new_scratch_path
from linkrank.queries import inputs
from linkrank.sources.archive import restore_lines
from linkrank.sources.tables import read_table
from linkrank.sources.text import read_ranks


def pagerank_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PageRank on the dump's text files, write compact-format output and read it back."""
    output_path = new_scratch_path(spark, "ranks")
    jobs.rank_dump(
        spark, inputs.restore_dump_files(spark, sf_dir), ITERATIONS, output_path
    )
    return read_ranks(spark, output_path).select("node", "rank")


def pagerank_tuple_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PageRank on the dump's text files, write tuple-format output and read it back."""
    output_path = new_scratch_path(spark, "ranks")
    jobs.rank_dump(
        spark,
        inputs.restore_dump_files(spark, sf_dir),
        ITERATIONS,
        output_path,
        dialect="tuple",
    )
    ranks = read_ranks(spark, output_path, "tuple")
    return ranks.selectExpr("node", "written_node AS quoted_node", "rank")


def pagerank_partitioned_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PageRank on the dump files with links partitioned by source, and read the output back."""
    output_path = new_scratch_path(spark, "ranks")
    jobs.rank_dump_partitioned(
        spark, inputs.restore_dump_files(spark, sf_dir), ITERATIONS, output_path
    )
    return read_ranks(spark, output_path).select("node", "rank")


def rank_report(
    spark: SparkSession, sf_dir: str, partitioned: bool = False
) -> DataFrame:
    """Report each page's rank after a single iteration over the dump's text files."""
    return jobs.preview_ranks(
        spark, inputs.restore_dump_files(spark, sf_dir), partitioned
    )


def variant_runs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all four job variants on the bzip2 dump and return each run's top-ranked page."""
    dump_path = inputs.restore_dump_files(spark, sf_dir, "bzip2")
    benchmark_dir = new_scratch_path(spark, "study")
    return jobs.compare_variants(
        spark, dump_path, f"{benchmark_dir}/runs", f"{benchmark_dir}/timings"
    )


def timed_runs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log PageRank timings with and without partitioning, and compare them with previous runs."""
    benchmark_dir = new_scratch_path(spark, "study")
    log_path = restore_lines(
        read_table(spark, sf_dir, "run_log_lines"), f"{benchmark_dir}/log"
    )
    dump_path = inputs.restore_mixed_dump_files(spark, sf_dir)
    return jobs.benchmark_partitioning(
        spark, dump_path, ITERATIONS, f"{benchmark_dir}/runs", log_path
    )


def inspect_dump_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the top out-degrees and each stage of one iteration, from the dump's text files."""
    return jobs.inspect_dump(spark, inputs.restore_mixed_dump_files(spark, sf_dir))


def pagerank_restart(
    spark: SparkSession, sf_dir: str, iterations: int = 20, stop_after: int = 10
) -> DataFrame:
    """Run PageRank on the dump, interrupt it partway, then resume from the last checkpoint."""
    links = inputs.dump_links(spark, sf_dir)
    checkpoint_path = new_scratch_path(spark, "progress")
    for saved_iteration in jobs.ResumableRanking(
        links, iterations, checkpoint_path
    ).advance():
        if saved_iteration >= stop_after:
            break
    return jobs.ResumableRanking(links, iterations, checkpoint_path).finish()


def pagerank_edge_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PageRank on the crawl and publish the ranks with page URLs."""
    page_links = read_table(spark, sf_dir, "page_links")
    catalog = read_table(spark, sf_dir, "page_catalog")
    return jobs.rank_crawl(page_links, catalog, new_scratch_path(spark, "ranks"))


def pagerank_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PageRank on the dump until convergence."""
    return variants.pagerank_until_converged(inputs.dump_graph(spark, sf_dir))


def pagerank_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run normalized PageRank on the crawl, so that the ranks sum to 1."""
    return variants.normalized_pagerank(inputs.build_crawl_graph(spark, sf_dir)).toDF(
        "page_id", "rank"
    )


def pagerank_warm_start(
    spark: SparkSession, sf_dir: str, run: str = "frames_keyed-4"
) -> DataFrame:
    """Run PageRank on the dump, initialized with the ranks of a previous ``run``."""
    entries = inputs.load_run_entries(spark, sf_dir).filter(col("run") == run)
    initial_ranks = entries.select(add_brackets("node").alias("node"), "rank")
    return variants.warm_start_pagerank(inputs.dump_graph(spark, sf_dir), initial_ranks)


def pagerank_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PageRank on the dump, weighting each link by its occurrence count."""
    links = inputs.dump_links(spark, sf_dir)
    return variants.weighted_pagerank(
        links.groupBy("src", "dst").agg(expr("count(*) AS weight"))
    )


def pagerank_damping_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PageRank on the dump with three damping factors, returning one column per factor."""
    damping_factors = {"rank_50": 0.5, "rank_85": 0.85, "rank_95": 0.95}
    return variants.run_damping_sweep(inputs.dump_graph(spark, sf_dir), damping_factors)


def pagerank_after_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PageRank on the dump before and after applying the change feed."""
    original_graph = inputs.dump_graph(spark, sf_dir)
    updated_edges = apply_change_feed(
        original_graph.edges(), read_table(spark, sf_dir, "link_changes")
    )
    ranks_after = pagerank(LinkGraph.build(materialize(updated_edges))).toDF(
        "node", "rank_after"
    )
    return (
        pagerank(original_graph)
        .toDF("node", "rank_before")
        .join(ranks_after, "node", "full")
    )


def pagerank_by_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run topic-sensitive PageRank on the crawl for each topic."""
    graph = inputs.build_crawl_graph(spark, sf_dir)
    catalog = inputs.load_catalog_nodes(spark, sf_dir)
    return topic_pagerank(graph, catalog).toDF("topic", "page_id", "score")


def pagerank_by_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill PageRank for each quarter-end snapshot of the crawl."""
    page_links = read_table(spark, sf_dir, "page_links")
    return jobs.backfill_quarters(page_links, new_scratch_path(spark, "quarters"))


def hubs_and_authorities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for the crawl's pages."""
    scores = compute_hits_scores(inputs.load_crawl_links(spark, sf_dir))
    return scores.withColumnRenamed("node", "page_id")
