"""Expose each stage from dump lines to ranks as a DataFrame, for step-by-step validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs.ranking import DEFAULT_PARTITIONS
from linkrank.operators import degrees, graph
from linkrank.operators import pagerank as ranking
from linkrank.plans.storage import materialize
from linkrank.queries import inputs
from linkrank.sources import run_folders, text
from linkrank.sources.archive import decode_folder_name


def read_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the dump's bzip2 files, one row per line."""
    return text.read_lines(spark, inputs.restore_dump_files(spark, sf_dir, "bzip2"))


def to_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the source and target of each triple in the dump."""
    return inputs.dump_links(spark, sf_dir)


def source_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pages that have at least one outgoing link."""
    return graph.get_source_nodes(inputs.dump_links(spark, sf_dir))


def out_degree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each page's distinct targets."""
    return degrees.out_degree(inputs.load_dump_edges(spark, sf_dir))


def seed_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the initial rank to every source page."""
    return ranking.seed_ranks(inputs.dump_graph(spark, sf_dir))


def contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each link's rank contribution in the first iteration."""
    return ranking.compute_contributions(
        ranking.attach_ranks(inputs.dump_graph(spark, sf_dir))
    )


def sum_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the contributions to each page in the first iteration."""
    return ranking.sum_contributions(contributions(spark, sf_dir))


def pagerank_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the damping factor to the summed contributions to get the first iteration's ranks."""
    return ranking.pagerank_step(inputs.dump_graph(spark, sf_dir))


def refresh_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source pages that enter the second iteration, with their updated ranks."""
    link_graph = inputs.dump_graph(spark, sf_dir)
    ranked_links = ranking.attach_ranks(link_graph, ranking.pagerank_step(link_graph))
    return ranked_links.filter("is_first").select("src", "out_degree", "rank")


def pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PageRank directly on the dump table."""
    return ranking.pagerank(inputs.dump_graph(spark, sf_dir))


def pagerank_partitioned(
    spark: SparkSession, sf_dir: str, partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Run PageRank directly on the dump table, with the links partitioned by source."""
    links = materialize(inputs.dump_links(spark, sf_dir))
    return ranking.pagerank(graph.LinkGraph.partitioned(links, partitions))


def partition_balance(
    spark: SparkSession, sf_dir: str, partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Report the skew that partitioning the links by source would produce."""
    return degrees.compute_partition_sizes(
        inputs.load_dump_edges(spark, sf_dir), partitions
    )


def scan_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the lines of the files directly inside each run's folder."""
    lines = run_folders.scan_runs(spark, inputs.restore_run_root(spark, sf_dir))
    return lines.select(decode_folder_name("run").alias("run"), "value")
