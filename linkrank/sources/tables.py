"""Read and write plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "link_lines": "line_id BIGINT, file_name STRING, value STRING",
    "link_changes": (
        "change_id BIGINT, op STRING, src STRING, dst STRING,"
        " changed_at TIMESTAMP, published_at TIMESTAMP"
    ),
    "page_links": "src_id BIGINT, dst_id BIGINT, seen_at TIMESTAMP",
    "frontier_links": "src_id BIGINT, dst_id BIGINT, seen_at TIMESTAMP",
    "page_catalog": "page_id BIGINT, url STRING, topic STRING, created_at TIMESTAMP",
    "rank_lines": "line_id BIGINT, file_path STRING, value STRING",
    "run_folders": "run STRING, complete BOOLEAN, written_at TIMESTAMP",
    "run_log_lines": "line_id BIGINT, value STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and read it back; fails if ``path`` exists."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
