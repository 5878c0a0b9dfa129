"""Queries over the rank files and output directories of previous ranking runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkrank.jobs import runs as jobs
from linkrank.operators import rank_lines, runs, sketches
from linkrank.plans.storage import materialize, new_scratch_path
from linkrank.queries import inputs
from linkrank.sources.archive import decode_folder_name
from linkrank.sources.tables import read_table

PAGE_PREFIX = "http://lore.example/resource/"


def best_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan all run output directories and return each run's top-ranked page."""
    top_pages = jobs.find_best_pages(spark, inputs.restore_run_root(spark, sf_dir))
    return top_pages.withColumn("run", decode_folder_name("run"))


def import_runs_job(
    spark: SparkSession, sf_dir: str, prefix: str = PAGE_PREFIX
) -> DataFrame:
    """Import the run output files and write their ranks keyed by run and page name."""
    named_ranks = jobs.import_runs(
        spark,
        inputs.restore_run_root(spark, sf_dir),
        prefix,
        new_scratch_path(spark, "runs"),
    )
    return named_ranks.withColumn("run", decode_folder_name("run"))


def load_run_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the rank files of all runs into one typed table."""
    table = jobs.RunRankTable(spark, new_scratch_path(spark, "run-ranks"))
    table.load(inputs.load_run_lines(spark, sf_dir))
    return table.ranks.read()


def rejected_rank_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rank file lines that fail to parse, with the rejection reason."""
    rejected_lines = rank_lines.get_rejected_lines(inputs.load_run_lines(spark, sf_dir))
    return rejected_lines.select("line_id", "run", "value", "reason")


def parse_named_ranks(
    spark: SparkSession, sf_dir: str, prefix: str = PAGE_PREFIX
) -> DataFrame:
    """Extract the names and ranks of pages whose URL starts with ``prefix``."""
    parsed_ranks = rank_lines.parse_rank_lines(inputs.load_run_lines(spark, sf_dir))
    return rank_lines.extract_named_ranks(parsed_ranks, prefix).select(
        "line_id", "run", "name", "rank"
    )


def top_pages_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-ranked pages per run."""
    return runs.get_top_pages_per_run(inputs.load_run_entries(spark, sf_dir))


def run_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each pair of runs for matching pages and rank values."""
    return runs.compare_runs(inputs.load_run_entries(spark, sf_dir))


def run_rank_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's Spearman rank correlation with the latest completed run."""
    run_folders = read_table(spark, sf_dir, "run_folders")
    return runs.compute_rank_correlations(
        inputs.load_run_entries(spark, sf_dir), run_folders
    )


def rank_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report position changes and added or removed pages between the two latest completed runs."""
    run_folders = read_table(spark, sf_dir, "run_folders")
    return runs.compute_rank_changes(
        inputs.load_run_entries(spark, sf_dir), run_folders
    )


def run_folder_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each run's output directory before its ranks are used."""
    run_folders = read_table(spark, sf_dir, "run_folders")
    return runs.audit_runs(inputs.load_run_lines(spark, sf_dir), run_folders)


def approx_rank_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of each run's ranks."""
    return sketches.estimate_rank_quantiles(inputs.load_run_entries(spark, sf_dir))


def rank_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the serving table from earlier completed runs, then upsert the latest run."""
    entries = materialize(inputs.load_run_entries(spark, sf_dir))
    run_folders = read_table(spark, sf_dir, "run_folders")
    table = jobs.ServingTable(spark, new_scratch_path(spark, "serving"))
    table.apply_runs(
        entries,
        run_folders.filter(~col("run").isin(runs.get_latest_runs(run_folders, 1))),
    )
    table.apply_runs(entries, run_folders)
    return table.read()
