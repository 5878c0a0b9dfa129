"""Streaming jobs that ingest newly discovered links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.graph import LinkGraph, extract_crawl_links
from linkrank.operators.pagerank import ITERATIONS, pagerank
from linkrank.operators.triples import classify_lines
from linkrank.plans.concurrency import run_concurrently
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.versioned import VersionedTable
from linkrank.streaming.base import StreamJob, deduplicate_stream


class EdgeIngest(StreamJob):
    """Appends deduplicated links from dump lines to an edge table; quarantines malformed lines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.edges = VersionedTable(spark, f"{path}/edges", "src STRING, dst STRING")
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", SCHEMAS["link_lines"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        lines = classify_lines(stream_df).filter("kind IN ('triple', 'short')")
        malformed_expr = (
            "IF(kind = 'short', struct(line_id, file_name, value), NULL) AS broken"
        )
        return deduplicate_stream(
            lines.selectExpr("subject AS src", "object AS dst", malformed_expr)
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        malformed_lines = batch_df.filter("broken IS NOT NULL").select("broken.*")
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(malformed_lines, version),
            lambda: self.edges.append(batch_df.filter("broken IS NULL"), version),
        )

    def read(self) -> DataFrame:
        return self.edges.read()


class RankRefresh(StreamJob):
    """Recomputes PageRank over all ingested links after each batch of crawl records."""

    def __init__(
        self, spark: SparkSession, path: str, iterations: int = ITERATIONS
    ) -> None:
        super().__init__(spark, path)
        self.iterations = iterations
        self.edges = VersionedTable(spark, f"{path}/edges", "src BIGINT, dst BIGINT")
        self.ranks = VersionedTable(
            spark, f"{path}/ranks", "page_id BIGINT, rank DOUBLE"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(extract_crawl_links(stream_df).select("src", "dst"))

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.edges.append(batch_df, version)
        ranks = pagerank(LinkGraph.build(self.edges.read(version)), self.iterations)
        self.ranks.replace(ranks.toDF("page_id", "rank"), version)

    def read(self) -> DataFrame:
        return self.ranks.read()
