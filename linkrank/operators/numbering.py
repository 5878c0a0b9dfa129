"""Encode URLs as numeric IDs, since URLs are costly to hash, sort and shuffle in each iteration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from linkrank.plans.shipping import pickle_module_by_value
from linkrank.plans.storage import materialize, checkpoint_partitioned

pickle_module_by_value(__name__)

# Bytes of links that a task buffers at a time. Addresses are deduplicated within each buffer.
STRETCH_BYTES = 32 << 20

_PACKED_LINKS_SCHEMA = "src ARRAY<BIGINT>, dst ARRAY<BIGINT>, addresses ARRAY<STRING>"


def number_of(address_col: str) -> Column:
    """Hash an address column to a numeric ID. `EncodedLinks` checks for hash collisions."""
    return xxhash64(address_col)


@dataclass(frozen=True)
class EncodedLinks:
    """Checkpointed ``src, dst`` ``links`` with numeric IDs, and a ``node, address`` lookup table.

    On a hash collision, the links keep their original addresses and there is no lookup table.
    """

    links: DataFrame
    addresses: DataFrame | None = None

    @classmethod
    def build(cls, links: DataFrame) -> EncodedLinks:
        """Encode the endpoints of ``links``, keeping duplicate links.

        The input is read once unless there is a hash collision.
        """
        links = links.select("src", "dst").dropna()
        encoded = links.withColumns(
            {f"{name}_number": number_of(name) for name in links.columns}
        )
        packed = materialize(encoded.mapInArrow(_pack_batches, _PACKED_LINKS_SCHEMA))
        exploded = packed.selectExpr("explode(addresses) AS address")
        keyed = exploded.select(number_of("address").alias("node"), "address")
        addresses = checkpoint_partitioned(keyed.repartition("node").distinct())
        if addresses.groupBy("node").count().filter("count > 1").count():
            return cls(materialize(links))
        return cls(packed.selectExpr("inline(arrays_zip(src, dst))"), addresses)

    def with_addresses(self, rows: DataFrame) -> DataFrame:
        """Decode ``node`` IDs back to addresses. ``rows`` must have one row per node."""
        if self.addresses is None:
            return rows
        joined = rows.join(self.addresses.hint("merge"), "node")
        return joined.withColumn("node", col("address")).select(*rows.columns)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack IDs into one row per batch, splitting each group's unique addresses across its rows."""
    for group in _group_batches(batches):
        links = pa.Table.from_batches(group)
        columns = {
            "src": links["src_number"].combine_chunks(),
            "dst": links["dst_number"].combine_chunks(),
            "addresses": pa.chunked_array(
                links["src"].chunks + links["dst"].chunks
            ).unique(),
        }
        yield pa.record_batch(
            {name: _split_array(values, len(group)) for name, values in columns.items()}
        )


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group, group_bytes = [], 0
    for batch in batches:
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= STRETCH_BYTES:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _split_array(values: pa.Array, num_chunks: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(num_chunks + 1) * len(values) // num_chunks, values
    )
