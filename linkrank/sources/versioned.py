"""Parquet tables with atomic, idempotent commits, for a single writer and any number of readers.

Each write creates a new segment folder, which becomes visible once a numbered commit log entry
references it, so readers never see partial writes. Each entry lists the few segments that make up
the table, so reads and writes do not slow down as history grows. Nothing is overwritten or deleted;
superseded segments can be expired externally.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod
from pyspark.sql.types import StructType

from linkrank.plans.key_filter import KeyBloomFilter
from linkrank.plans.settings import shuffle_partitions
from linkrank.sources.filesystem import Folder, escape_glob

COMMIT_MARKER = "_COMMITTED"

# Number of deltas that can accumulate before the most recent are compacted into one segment.
MAX_PENDING_CHANGES = 16


class _TableSegment(NamedTuple):
    """A table's data folder, optionally split into ``buckets`` by key or named ``partitions``."""

    name: str
    version: int
    n_bytes: int
    buckets: int = 0
    partitions: Sequence[str] = ()


class _TableStorage:
    """Storage for a table's segments and commit log."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there are no commits."""
        return max((segment.version for segment in self._parts()), default=None)

    def _log_length(self) -> int:
        """Find the length of the commit log by exponential search, avoiding a folder listing."""
        bound = 1
        while self._folder.exists(f"_log/{bound}"):
            bound *= 2
        return bisect_left(
            range(bound), True, key=lambda n: not self._folder.exists(f"_log/{n}")
        )

    def _parts(self, version: int | None = None) -> list[_TableSegment]:
        """Return the table's segments as of ``version``, oldest first."""
        for log_index in reversed(range(self._log_length())):
            segments = [
                _TableSegment(*fields)
                for fields in json.loads(self._folder.read_text(f"_log/{log_index}"))
            ]
            if version is None or segments[-1].version <= version:
                return segments
        return []

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )

    def _write(
        self, rows: DataFrame, version: int, is_full: bool, *partition_by: str
    ) -> _TableSegment:
        """Write an uncommitted segment."""
        name = f"{version:010d}-{'full' if is_full else 'part'}-{uuid.uuid4().hex}"
        rows.write.parquet(
            f"{self._folder.path}/{name}", partitionBy=list(partition_by) or None
        )
        return _TableSegment(name, version, self._folder.size(name))

    def _commit(self, segments: Sequence[_TableSegment]) -> None:
        staging_path = f"{segments[-1].name}/{COMMIT_MARKER}"
        self._folder.write_text(staging_path, json.dumps(segments))
        self._folder.make_folder("_log")
        self._folder.rename(staging_path, f"_log/{self._log_length()}")

    def _scan(self, *segments: _TableSegment) -> DataFrame:
        paths = [
            escape_glob(f"{self._folder.path}/{segment.name}") for segment in segments
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)


class VersionedTable(_TableStorage):
    """A table whose versions are either full snapshots or deltas of inserted and updated rows.

    Writing a version at or below the latest is a no-op, so replayed batches are idempotent. If no
    version is given, a write creates the next one, unless it has no rows to insert or update. A
    ``bucketed`` table buckets its large segments by key so that `read_around` can prune them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        bucketed: bool = False,
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys, self._bucketed = list(keys), bucketed

    def read(self, version: int | None = None) -> DataFrame:
        """Return the table as of ``version`` (default: latest); empty before the first commit."""
        return self._merged([self._scan(segment) for segment in self._parts(version)])

    def read_around(self, wanted: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows matching the keys in ``wanted``, scanning only those keys' buckets."""
        keys = [col(key).cast(self._schema[key].dataType) for key in self._keys]
        bloom_filter = KeyBloomFilter.of(wanted, keys)
        scans = []
        for segment in self._parts(version):
            scan = self._scan(segment)
            if "_bucket" in scan.columns:
                bucket_ids = wanted.select(
                    collect_set(self._bucket(segment.buckets))
                ).first()[0]
                scan = scan.filter(
                    f"_bucket IN ({', '.join(map(str, [-1, *bucket_ids]))})"
                )
            scans.append(bloom_filter.keep(scan).join(wanted, self._keys, "left_semi"))
        return self._merged(scans)

    def read_ledger(self, schema: str) -> DataFrame:
        """Return the ledger committed with the latest version; empty before the first commit."""
        paths = [
            f"{escape_glob(self._folder.path)}/{segment.name}-ledger"
            for segment in self._parts()
        ]
        return self._spark.read.schema(schema).parquet(*paths[-1:])

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        if (commit_version := self._number_for(version)) is not None:
            self._commit(
                [self._write_large(self._typed(rows), commit_version, is_full=True)]
            )

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to a table without keys."""
        if self._keys:
            raise ValueError("a table with keys takes upserts, not appends")
        self._change(rows, version)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        ledger: DataFrame | None = None,
    ) -> None:
        """Insert ``rows``, which must have unique keys, replacing stored rows with the same keys.

        An optional ``ledger`` of caller metadata, such as processed inputs, is committed with them.
        """
        if not self._keys:
            raise ValueError("an upsert needs a table with keys")
        self._change(rows, version, ledger)

    def _number_for(self, version: int | None) -> int | None:
        """Return the version number to write, or None if ``version`` is at or below the latest."""
        latest = self.latest_version()
        next_version = 0 if latest is None else latest + 1
        if version is None:
            return next_version
        return version if version >= next_version else None

    def _change(
        self, rows: DataFrame, version: int | None, ledger: DataFrame | None = None
    ) -> None:
        if (commit_version := self._number_for(version)) is None:
            return
        segments = self._parts()
        new_segment = self._write(self._typed(rows), commit_version, is_full=False)
        if version is None and ledger is None and self._scan(new_segment).isEmpty():
            return
        if len(segments) > MAX_PENDING_CHANGES:
            # Size-tiered compaction: include an older segment only once the newer ones add up to a
            # similar size, so that each row is rewritten a logarithmic number of times.
            to_compact = [segments.pop(), new_segment]
            while segments and segments[-1].n_bytes <= 2 * sum(
                segment.n_bytes for segment in to_compact
            ):
                to_compact.insert(0, segments.pop())
            compacted = self._merged([self._scan(segment) for segment in to_compact])
            new_segment = self._write_large(
                compacted, commit_version, is_full=not segments
            )
        if ledger is not None:
            ledger.write.parquet(f"{self._folder.path}/{new_segment.name}-ledger")
        self._commit([*segments, new_segment])

    def _write_large(
        self, rows: DataFrame, version: int, is_full: bool
    ) -> _TableSegment:
        if not self._bucketed:
            return self._write(rows, version, is_full)
        buckets = shuffle_partitions(self._spark)
        # Buckets match Spark's hash partitioning, so rows just grouped by key skip another shuffle.
        rows = rows.repartition(buckets, *self._keys).withColumn(
            "_bucket", self._bucket(buckets)
        )
        return self._write(rows, version, is_full, "_bucket")._replace(buckets=buckets)

    def _bucket(self, buckets: int) -> Column:
        keys = (col(key).cast(self._schema[key].dataType) for key in self._keys)
        return pmod(F.hash(*keys), lit(buckets))

    def _merged(self, scans: Sequence[DataFrame]) -> DataFrame:
        """Merge segments, given oldest first, keeping the latest row per key in a keyed table."""
        base, *deltas = (
            scan.select(*self._schema.names) for scan in scans or [self._scan()]
        )
        if not (self._keys and deltas):
            return reduce(DataFrame.union, deltas, base)
        updates = deltas[0]
        if len(deltas) > 1:
            tagged = (
                scan.withColumn("_order", lit(order))
                for order, scan in enumerate(deltas)
            )
            value_columns = [
                name for name in self._schema.names if name not in self._keys
            ]
            latest_values = [
                expr(f"max_by({name}, _order) AS {name}") for name in value_columns
            ]
            updates = (
                reduce(DataFrame.union, tagged).groupBy(*self._keys).agg(*latest_values)
            )
        unchanged = base.join(updates, self._keys, "left_anti")
        return updates.unionByName(unchanged).select(*self._schema.names)


class PartitionedTable(_TableStorage):
    """A table partitioned by one column, where each commit replaces a set of partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ) -> None:
        super().__init__(spark, path, schema)
        self._column = partition_column

    def replace_partitions(self, values: Iterable[object], rows: DataFrame) -> None:
        """Replace the partitions in ``values`` with ``rows``, emptying any that have no rows."""
        segments, replaced = self._parts(), {str(value) for value in values}
        version = segments[-1].version + 1 if segments else 0
        new_segment = self._write(self._typed(rows), version, False, self._column)
        segments = [
            segment._replace(partitions=sorted({*segment.partitions} - replaced))
            for segment in segments
        ]
        active_segments = [segment for segment in segments if segment.partitions]
        self._commit(
            [*active_segments, new_segment._replace(partitions=sorted(replaced))]
        )

    def read(self) -> DataFrame:
        """Return the latest version of every partition; superseded versions are not scanned."""
        partition_value = col(self._column).cast("string")
        scans = [
            self._scan(segment).filter(partition_value.isin(segment.partitions))
            for segment in self._parts()
        ]
        return reduce(DataFrame.unionByName, scans or [self._scan()]).select(
            *self._schema.names
        )
