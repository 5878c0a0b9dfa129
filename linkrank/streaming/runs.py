"""Streaming jobs over the output lines of in-progress ranking runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkrank.operators.rank_lines import filter_run_lines, parse_finite_ranks
from linkrank.operators.runs import top_page_agg
from linkrank.sources.versioned import VersionedTable
from linkrank.streaming.base import StreamJob


class BestPageWatch(StreamJob):
    """Maintains each run's top-ranked page and entry count from ``file_path, value`` lines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = "run STRING, node STRING, rank DOUBLE, n_entries BIGINT"
        self.best = VersionedTable(spark, f"{path}/best", schema, keys=["run"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        ranks_by_run = parse_finite_ranks(filter_run_lines(stream_df)).groupBy("run")
        top_pages = ranks_by_run.agg(
            top_page_agg().alias("best"), expr("count(*) AS n_entries")
        )
        return top_pages.select("run", "best.node", "best.rank", "n_entries")

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.best.upsert(batch_df, version)

    def read(self) -> DataFrame:
        return self.best.read()
