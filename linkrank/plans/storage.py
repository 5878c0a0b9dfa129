"""Fault-tolerant storage for intermediate results, so they survive executor loss.

All data is written to the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from linkrank.plans.settings import (
    SHUFFLE_PARTITIONS,
    TemporarySettings,
    is_local,
    shuffle_partitions,
)

# Iterations between checkpoints. Bounds how many are partially recomputed after executor loss.
CHECKPOINT_INTERVAL = 5

_FIXED_PARTITIONING_SETTINGS = TemporarySettings(
    {
        # A checkpoint only preserves its partitioning when AQE is disabled.
        "spark.sql.adaptive.enabled": "false",
        SHUFFLE_PARTITIONS: shuffle_partitions,
        # Disable optimizations based on size estimates, which drift after a few iterations.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
        # Reuse the generated class across iterations to avoid recompiling it.
        "spark.sql.codegen.useIdInClassName": "false",
    }
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="linkrank-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so they can be reused without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_partitioned(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitioning so joins on its key avoid a shuffle."""
    with _FIXED_PARTITIONING_SETTINGS.applied_to(rows.sparkSession):
        return materialize(rows)


def checkpoint_if_due(rows: DataFrame, iterations_done: int) -> DataFrame:
    """Checkpoint ``rows`` every `CHECKPOINT_INTERVAL` iterations, preserving partitioning."""
    return (
        checkpoint_partitioned(rows)
        if iterations_done and iterations_done % CHECKPOINT_INTERVAL == 0
        else rows
    )


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL ``aggregates`` over them in the same pass."""
    observation = Observation()
    metric_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` with their partitioning and evaluate SQL ``aggregates`` in one pass."""
    with _FIXED_PARTITIONING_SETTINGS.applied_to(rows.sparkSession):
        return materialize_with_metrics(rows, **aggregates)


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` in a scratch Parquet table for compression and column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_scratch_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write ``rows`` to a scratch table and return the table and its row count.

    Unlike a checkpoint, a table has accurate size statistics. Iterative self-joins need this
    reset periodically, because each self-join squares Spark's size estimate.
    """
    observation = Observation()
    with _FIXED_PARTITIONING_SETTINGS.applied_to(rows.sparkSession):
        table = write_scratch_table(rows.observe(observation, expr("count(*) AS size")))
    return table, observation.get["size"]


class ScratchAppender:
    """An append-only scratch table that accumulates finalized rows across iterations."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = new_scratch_path(spark, "finished")
        self._exists = False

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the scratch table without rewriting existing data."""
        rows.write.mode("append").parquet(self._path)
        self._exists = True

    def together_with(self, remaining_rows: DataFrame) -> DataFrame:
        """Union the appended rows with ``remaining_rows``, which must have the same schema."""
        if not self._exists:
            return remaining_rows
        reader = remaining_rows.sparkSession.read.schema(remaining_rows.schema)
        return reader.parquet(self._path).union(remaining_rows)
