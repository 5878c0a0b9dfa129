"""Helpers that load the source tables in the formats the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import graph, rank_lines, run_log, triples
from linkrank.plans.storage import new_scratch_path
from linkrank.sources.archive import restore_dump, restore_lines, restore_run_folders
from linkrank.sources.tables import read_table


def load_dump_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triples parsed from the dump."""
    return triples.parse_triples(read_table(spark, data_dir, "link_lines"))


def dump_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's ``src, dst`` links, including duplicates."""
    return triples.to_edges(load_dump_triples(spark, data_dir))


def load_dump_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's distinct ``src, dst`` edges."""
    return graph.deduplicate_edges(dump_links(spark, data_dir))


def dump_graph(spark: SparkSession, data_dir: str) -> graph.LinkGraph:
    """Build the link graph from the dump."""
    hot_sources = triples.hot_sources(read_table(spark, data_dir, "link_lines"))
    return graph.LinkGraph.build(dump_links(spark, data_dir), hot_sources)


def restore_dump_files(
    spark: SparkSession, data_dir: str, compression: str = "none"
) -> str:
    """Restore the dump as text files and return their path."""
    lines = read_table(spark, data_dir, "link_lines")
    return restore_lines(lines, new_scratch_path(spark, "dump"), compression)


def restore_mixed_dump_files(spark: SparkSession, data_dir: str) -> str:
    """Restore each dump file as plain text or bzip2 based on its name, and return their path."""
    return restore_dump(
        read_table(spark, data_dir, "link_lines"), new_scratch_path(spark, "dump")
    )


def load_crawl_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl's resolved ``src, dst, seen_at`` links, including duplicates."""
    return graph.extract_crawl_links(read_table(spark, data_dir, "page_links"))


def build_crawl_graph(spark: SparkSession, data_dir: str) -> graph.LinkGraph:
    """Build the link graph from the crawl."""
    return graph.LinkGraph.build(load_crawl_links(spark, data_dir))


def load_catalog_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page catalog with ``page_id`` renamed to ``node``."""
    return read_table(spark, data_dir, "page_catalog").withColumnRenamed(
        "page_id", "node"
    )


def load_run_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines of files directly under each run directory, with a ``run`` column."""
    return rank_lines.filter_run_lines(read_table(spark, data_dir, "rank_lines"))


def load_run_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``run, node, rank`` rows that have a finite rank."""
    return rank_lines.parse_finite_ranks(load_run_lines(spark, data_dir)).select(
        "run", "node", "rank"
    )


def restore_run_root(spark: SparkSession, data_dir: str) -> str:
    """Restore the run output directories and return their root path."""
    lines = read_table(spark, data_dir, "rank_lines")
    run_folders = read_table(spark, data_dir, "run_folders")
    return restore_run_folders(lines, run_folders, new_scratch_path(spark, "output"))


def load_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``line_id, process, seconds`` rows of the timing log."""
    return run_log.parse_timings(read_table(spark, data_dir, "run_log_lines"))
