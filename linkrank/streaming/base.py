"""Shared streaming utilities: file sources, stateful deduplication and exactly-once batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linkrank.plans.settings import (
    SHUFFLE_PARTITIONS,
    TemporarySettings,
    shuffle_partitions,
)
from linkrank.plans.storage import materialize

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Arbitrarily late rows are accepted, so state never expires and must be able to exceed memory.
_ROCKSDB_STATE_SETTINGS = TemporarySettings(
    {
        _STATE_STORE_PROVIDER_KEY: lambda spark: spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        SHUFFLE_PARTITIONS: shuffle_partitions,
    }
)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in ``input_dir`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def read_text_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the plain or compressed text files that arrive in ``input_dir`` as a stream of
    ``line_id, file_name, value`` rows. ``line_id`` is null because text files have no line ids.
    """
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(input_dir).selectExpr(
        "bigint(NULL) AS line_id", "_metadata.file_name", "value"
    )


def replay_table(df: DataFrame, staging_dir: str, num_batches: int = 3) -> DataFrame:
    """Write a table to a new ``staging_dir`` and stream it back in micro-batches for a backfill."""
    files_per_batch = shuffle_partitions(df.sparkSession)
    df.repartition(num_batches * files_per_batch).write.parquet(staging_dir)
    return read_parquet_stream(df.sparkSession, staging_dir, df.schema, files_per_batch)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates`` this aggregates, so duplicates are combined before the shuffle. A row
    is new if its earliest and latest batch timestamps are equal.
    """
    grouped = stream_df.withColumn("_batch", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(expr("min(_batch) = max(_batch) AS _new"))
        .filter("_new")
        .drop("_new")
    )


class StreamJob(ABC):
    """A streaming job that maintains tables under ``path`` and can be stopped safely at any time.

    Batch n writes version n + 1 of each table from version n of the tables, in any order, so a
    batch replayed after a restart only writes the missing versions. The streaming checkpoint is
    also stored under ``path``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch of the transformed stream to the rows that `write_batch` needs."""
        return batch_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        """Write ``version`` of the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. "1 minute"), or else ``availableNow``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._handle_batch)
        )
        writer = writer.trigger(
            **{"processingTime": interval} if interval else {"availableNow": True}
        )
        with _ROCKSDB_STATE_SETTINGS.applied_to(self.spark):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only if the batch is evaluated, so materialize replays too.
        self.write_batch(materialize(self.condense(batch_df)), batch_id + 1)
