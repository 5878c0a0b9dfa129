"""Shuffle per-word records in compressed blocks.

The overhead of a Spark row exceeds the size of a word, so each task packs its records for a shard
into a single row. With very high shard counts, these blocks would shrink to one record each. In
that case a multi-stage shuffle routes them to progressively narrower shard ranges, which keeps
blocks large at any scale.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from linkrank.llm.arrays import lengths_to_offsets, runs, assign_shards
from linkrank.llm.words import as_binary, as_buffer
from linkrank.llm.workers import release_memory
from linkrank.plans.settings import shuffle_partitions

BLOCKS_SCHEMA = "shard INT, numbers BINARY, strings BINARY"

# Maximum number of blocks that one batch of records is partitioned into.
FAN_OUT_CONFIG_KEY = "spark.linkrank.maxFanOut"
DEFAULT_FAN_OUT = 8_192

_BLOCKS_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "numbers": pa.binary(), "strings": pa.binary()}
)
_HEADER = struct.Struct("<IB")

Batches = Iterator[pa.RecordBatch]


class Block(NamedTuple):
    """Records stored as the columns of a uint64 matrix, with an optional string per record."""

    numbers: np.ndarray
    strings: pa.Array | None


@dataclass(frozen=True)
class Sharding:
    """Hash-partitions records into ``n_shards`` shards."""

    n_shards: int
    max_fan_out: int = DEFAULT_FAN_OUT

    @classmethod
    def of(cls, spark: SparkSession, min_shards: float) -> Sharding:
        """Create a sharding with at least ``min_shards`` shards, and enough to use all cores."""
        fan_out = int(spark.conf.get(FAN_OUT_CONFIG_KEY, str(DEFAULT_FAN_OUT)))
        return cls(
            max(math.ceil(min_shards), spark.sparkContext.defaultParallelism), fan_out
        )

    def deal(
        self,
        hashes: np.ndarray,
        columns: Sequence[np.ndarray],
        strings: pa.Array | None = None,
    ) -> pa.RecordBatch:
        """Pack records into `BLOCKS_SCHEMA` rows. Presorting by the first column aids compression."""
        return _blocks(
            0, assign_shards(hashes, self.n_shards), self._spans[0], columns, strings
        )

    def apply(
        self,
        blocks: DataFrame,
        func: Callable[[int, Iterator[Block]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with the id and blocks of each shard, including empty shards."""

        def process_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            yield from func(key[0].as_py(), _deserialize_blocks(batches))
            release_memory()

        for span in self._spans[1:]:
            blocks = _reshard_blocks(blocks, span, span * self._fan_out)
        spark = blocks.sparkSession
        placeholders = spark.range(0, self.n_shards, 1, 1).selectExpr(
            "int(id)", "NULL", "NULL"
        )
        n_partitions = min(self.n_shards, 4 * shuffle_partitions(spark))
        partitioned = blocks.union(placeholders).repartitionById(n_partitions, "shard")
        return partitioned.groupBy("shard").applyInArrow(process_shard, schema)

    @property
    def _hops(self) -> int:
        return max(1, math.ceil(math.log(self.n_shards, self.max_fan_out)))

    @property
    def _fan_out(self) -> int:
        return math.ceil(self.n_shards ** (1 / self._hops))

    @property
    def _spans(self) -> list[int]:
        """The number of shards covered by one block before each shuffle stage."""
        return [self._fan_out**stage for stage in reversed(range(self._hops))]


def _reshard_blocks(blocks: DataFrame, span: int, previous_span: int) -> DataFrame:
    """Repartition blocks into narrower shard ranges, about one shard's worth of data at a time."""

    def reshard_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        blocks_by_width = defaultdict(list)
        for block in _deserialize_blocks(batches):
            blocks_by_width[len(block.numbers)].append(block)
        for same_width_blocks in blocks_by_width.values():
            numbers, strings = zip(*same_width_blocks)
            numbers = np.concatenate(numbers, axis=1)
            order = np.argsort(numbers[0])
            *columns, shard_offsets = numbers.take(order, axis=1)
            strings = (
                None if strings[0] is None else pa.concat_arrays(strings).take(order)
            )
            yield _blocks(key[0].as_py(), shard_offsets, span, columns, strings)

    # Salt by source partition so routing stays deterministic when a retried task repacks records.
    salted = blocks.withColumn("salt", spark_partition_id() % previous_span)
    return salted.groupBy("shard", "salt").applyInArrow(reshard_group, BLOCKS_SCHEMA)


def _blocks(
    base_shard: int,
    shards: np.ndarray,
    span: int,
    columns: Sequence[np.ndarray],
    strings: pa.Array | None,
) -> pa.RecordBatch:
    """Pack one row per range of ``span`` shards; ``shards`` is relative to ``base_shard``."""
    if span > 1:
        columns, shards = [*columns, shards % span], shards // span * span
    order = np.argsort(shards, kind="stable")
    rows = []
    for shard, row_slice in runs(shards[order]):
        numbers = [column[order[row_slice]] for column in columns]
        compressed_strings = None
        if strings is not None:
            data, offsets = as_buffer(strings.take(order[row_slice]))
            numbers.append(np.diff(offsets))
            compressed_strings = zstandard.compress(data, 1)
        rows.append(
            {
                "shard": base_shard + shard,
                "numbers": _pack(numbers),
                "strings": compressed_strings,
            }
        )
    return pa.RecordBatch.from_pylist(rows, _BLOCKS_ARROW_SCHEMA)


def _deserialize_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for numbers, strings in zip(batch["numbers"], batch["strings"]):
            if strings.is_valid:
                matrix = _unpack(numbers.as_py())
                data = zstandard.decompress(strings.as_py())
                yield Block(
                    matrix[:-1], as_binary(data, lengths_to_offsets(matrix[-1]))
                )
            elif numbers.is_valid:
                yield Block(_unpack(numbers.as_py()), None)


def _pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress integer columns one byte plane at a time, delta-encoding the first column."""
    first, *others = (column.astype("<u8") for column in columns)
    columns = [np.diff(first, prepend=np.uint64(0)), *others]
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=len(first) * sum(widths)
    )
    parts = [_HEADER.pack(len(first), len(widths)), bytes(widths)]
    for column, width in zip(columns, widths, strict=True):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _unpack(block: bytes) -> np.ndarray:
    n_records, n_columns = _HEADER.unpack_from(block)
    payload_offset = _HEADER.size + n_columns
    widths = block[_HEADER.size : payload_offset]
    payload = np.frombuffer(zstandard.decompress(block[payload_offset:]), np.uint8)
    planes = iter(payload.reshape(sum(widths), n_records))
    columns = np.zeros((n_columns, n_records), "<u8")
    for column, width in zip(columns, widths, strict=True):
        for byte_index in range(width):
            column.view(np.uint8)[byte_index::8] = next(planes)
    np.cumsum(columns[0], out=columns[0])
    return columns
