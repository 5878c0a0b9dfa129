"""Reports on the timing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs.runs import report_run_times
from linkrank.operators import run_log
from linkrank.plans.storage import new_scratch_path
from linkrank.queries import inputs
from linkrank.sources.archive import restore_lines
from linkrank.sources.tables import read_table


def run_time_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the three series that compare two machine classes from the log's text files."""
    lines = read_table(spark, sf_dir, "run_log_lines")
    return report_run_times(spark, restore_lines(lines, new_scratch_path(spark, "log")))


def parse_run_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the log into a labelled, sorted table of runs and durations."""
    timings = run_log.add_run_labels(
        run_log.sort_runs(inputs.load_timings(spark, sf_dir))
    )
    return timings.select("line_id", "process", "label", "seconds", "position")


def runs_by_machine(spark: SparkSession, sf_dir: str, machine: str = "8") -> DataFrame:
    """Return the labelled timings for one machine class."""
    return run_log.add_run_labels(
        run_log.filter_runs_by_name(inputs.load_timings(spark, sf_dir), machine)
    )


def runs_by_machine_and_workers(
    spark: SparkSession, sf_dir: str, machine: str = "8", workers: str = "2"
) -> DataFrame:
    """Return the labelled timings whose names start with ``machine`` and end with ``workers``."""
    return run_log.add_run_labels(
        run_log.filter_runs_by_name(
            inputs.load_timings(spark, sf_dir), machine, workers
        )
    )


def distinct_run_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct run labels in order of first appearance in the sorted log."""
    return run_log.get_distinct_labels(inputs.load_timings(spark, sf_dir))


def run_time_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the durations and failures of each configuration."""
    lines = read_table(spark, sf_dir, "run_log_lines")
    return run_log.summarize_timings(run_log.parse_submissions(lines))


def worker_speedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the speedup from adding workers for each script and machine class."""
    return run_log.compute_worker_speedup(inputs.load_timings(spark, sf_dir))


def partitioning_gain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare run times with and without partitioning the links by source."""
    return run_log.compute_partitioning_gain(inputs.load_timings(spark, sf_dir))
