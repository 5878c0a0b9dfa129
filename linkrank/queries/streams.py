"""Run each streaming job to completion by replaying a stored table in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.storage import new_scratch_path
from linkrank.queries import inputs
from linkrank.sources.tables import read_table
from linkrank.streaming.base import replay_table
from linkrank.streaming.changes import HourlyChanges, LiveDegrees, TrendingTargets
from linkrank.streaming.links import EdgeIngest, RankRefresh
from linkrank.streaming.runs import BestPageWatch


def stream_edge_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest streamed dump lines into an edge table, adding each link exactly once."""
    job = EdgeIngest(spark, new_scratch_path(spark, "ingest"))
    return job.catch_up(_replay_table(spark, sf_dir, "link_lines"))


def stream_rank_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the published ranks as crawled links stream in."""
    job = RankRefresh(spark, new_scratch_path(spark, "refresh"))
    return job.catch_up(_replay_table(spark, sf_dir, "page_links"))


def stream_best_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each run's top-ranked page as its rank files arrive."""
    job = BestPageWatch(spark, new_scratch_path(spark, "best"))
    return job.catch_up(_replay_table(spark, sf_dir, "rank_lines"))


def stream_live_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the degrees of the dump's pages as link changes stream in."""
    job = LiveDegrees(spark, new_scratch_path(spark, "degrees"))
    job.create(inputs.dump_links(spark, sf_dir))
    return job.catch_up(_replay_table(spark, sf_dir, "link_changes"))


def stream_change_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the change feed's adds, removes and late events per hourly event-time window."""
    job = HourlyChanges(spark, new_scratch_path(spark, "hours"))
    return job.catch_up(_replay_table(spark, sf_dir, "link_changes"))


def stream_trending_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the pages that gain links from the most distinct sources per one-day sliding window."""
    job = TrendingTargets(spark, new_scratch_path(spark, "trending"))
    return job.catch_up(_replay_table(spark, sf_dir, "link_changes"))


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_table(
        read_table(spark, data_dir, table), new_scratch_path(spark, "feed")
    )
