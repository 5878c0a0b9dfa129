"""Temporary Spark session config overrides, scoped to the planning of one query."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution will not coalesce.

    Use the session's value if explicitly configured; otherwise derive it from the number of cores.
    """
    for key in (_INITIAL_PARTITIONS, SHUFFLE_PARTITIONS):
        if configured_value := spark.conf.get(key, None):
            return int(configured_value)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_local(spark)
        else max(4 * num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


class TemporarySettings:
    """Config overrides applied inside a ``with`` block and reverted when the last thread exits it.

    A value may be a callable that takes the session.
    """

    def __init__(
        self, settings: Mapping[str, str | Callable[[SparkSession], object]]
    ) -> None:
        self._settings = dict(settings)
        self._lock = threading.Lock()
        self._users: Counter[SparkSession] = Counter()
        self._originals: dict[SparkSession, dict[str, str | None]] = {}

    @contextmanager
    def applied_to(self, spark: SparkSession) -> Iterator[None]:
        """Apply the settings to ``spark`` for the duration of the block."""
        with self._lock:
            if not self._users[spark]:
                self._originals[spark] = {
                    key: spark.conf.get(key, None) for key in self._settings
                }
                _apply_settings(spark, self._settings)
            self._users[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._users[spark] -= 1
                if not self._users[spark]:
                    del self._users[spark]
                    _apply_settings(spark, self._originals.pop(spark))


def _apply_settings(spark: SparkSession, settings: Mapping[str, object]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, str(value(spark) if callable(value) else value))
