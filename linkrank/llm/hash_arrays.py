"""Hash tables stored as sorted arrays, written by tasks and memory-mapped by workers.

A table has one file per shard. A directory indexed by hash prefix points into a sorted array of
hash remainders, and each entry's values are dictionary-encoded within the shard. This stores an
n-gram in five or six bytes while keeping its counts exact.
"""

from __future__ import annotations

import mmap
import re
import struct
import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from linkrank.llm.arrays import hash_rows, lengths_to_offsets, runs, assign_shards
from linkrank.llm.sharding import Sharding

# Header preceding each array in a file: row count, column count and item size in bytes.
_ARRAY_HEADER = struct.Struct("<QII")

# The OS limits memory mappings per process. Shards beyond this cap are remapped on each lookup.
_MAX_MAPPED_SHARDS = 1_000


@dataclass(frozen=True)
class Shard:
    """A hash table shard. Entries for hash prefix ``b`` are at ``directory[b]:directory[b + 1]``."""

    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, values: np.ndarray, remainder_bits: int
    ) -> Shard:
        """Build a shard from sorted, distinct ``hashes`` and one column of ``values`` per hash."""
        prefix_bits = (len(hashes) // 32).bit_length() or 1
        bucket_sizes = np.bincount(
            (hashes >> (64 - prefix_bits)).view(np.int64), minlength=1 << prefix_bits
        )
        remainders = (hashes << prefix_bits >> (64 - remainder_bits)).astype(
            f"<u{remainder_bits // 8}"
        )
        codes, uniques = pd.factorize(hash_rows(values))
        # Code 0 is reserved for missing hashes and maps to all-zero values.
        dictionary = np.zeros((len(values), len(uniques) + 1), values.dtype)
        dictionary[:, codes + 1] = values
        return cls(
            _downcast(lengths_to_offsets(bucket_sizes)),
            remainders,
            _downcast(codes + 1),
            _downcast(dictionary),
        )

    @classmethod
    def map(cls, path: str) -> Shard:
        """Memory-map a shard file. Pages are loaded on demand and shared between workers."""
        with open(path, "rb") as file:
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        arrays, offset = [], 0
        while offset < len(buffer):
            n_rows, n_columns, itemsize = _ARRAY_HEADER.unpack_from(buffer, offset)
            offset += _ARRAY_HEADER.size
            arrays.append(
                np.ndarray((n_columns, n_rows), f"<u{itemsize}", buffer, offset)
            )
            offset += _align_to_8_bytes(arrays[-1].nbytes)
        *vectors, values = arrays
        return cls(*(vector[0] for vector in vectors), values)

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        arrays = map(
            np.atleast_2d, (self.directory, self.remainders, self.codes, self.values)
        )
        return b"".join(
            _ARRAY_HEADER.pack(*array.shape[::-1], array.itemsize)
            + array.tobytes().ljust(_align_to_8_bytes(array.nbytes), b"\0")
            for array in arrays
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's dictionary code (0 if missing) using a vectorized binary search."""
        if not len(self.codes):
            return np.zeros(len(hashes), np.intp)
        prefix_bits = (len(self.directory) - 1).bit_length() - 1
        prefixes = (hashes >> (64 - prefix_bits)).view(np.int64)
        dtype = self.remainders.dtype
        targets = (hashes << prefix_bits >> (64 - 8 * dtype.itemsize)).astype(dtype)
        positions = self.directory[prefixes].astype(np.intp)
        sizes = self.directory[prefixes + 1] - positions
        for _ in range(int(sizes.max() - 1).bit_length()):
            half = sizes >> 1
            sizes -= half
            positions += half * (
                self.remainders.take(positions + half, mode="clip") <= targets
            )
        found = (self.remainders.take(positions, mode="clip") == targets) & (sizes > 0)
        return self.codes.take(positions, mode="clip") * found


@dataclass(frozen=True)
class ShardedHashTable:
    """Lookup table from hashes to ``n_values`` counts, stored in a folder shared by all workers.

    With 32 ``remainder_bits``, the false positive rate for missing hashes is about one in 10^8.
    With 64, there are no false positives.
    """

    folder: str
    sharding: Sharding
    n_values: int
    remainder_bits: int = 32

    def write(self, shard_id: int, hashes: np.ndarray, values: np.ndarray) -> None:
        """Write one shard atomically, so task retries are safe."""
        fs, folder = self._location
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path) as stream:
            stream.write(Shard.build(hashes, values, self.remainder_bits).to_bytes())
        fs.move(temp_path, f"{folder}/{shard_id}.bin")

    def publish(self, spark: SparkSession) -> None:
        """Distribute the shard files to the executors, unless the folder is mounted on them."""
        if not self._is_mounted:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def shard(self, shard_id: int) -> Shard:
        """Return a shard, memory-mapping it on first use."""
        if shard_id in self._mapped:
            return self._mapped[shard_id]
        _, folder = self._location
        folder = (
            folder if self._is_mounted else SparkFiles.get(folder.rpartition("/")[2])
        )
        shard = Shard.map(f"{folder}/{shard_id}.bin")
        if len(self._mapped) < _MAX_MAPPED_SHARDS:
            self._mapped[shard_id] = shard
        return shard

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one column of values per hash, with zeros for missing hashes."""
        inverse, unique_hashes = pd.factorize(hashes)
        shard_ids = assign_shards(unique_hashes, self.sharding.n_shards)
        order = np.argsort(shard_ids, kind="stable")
        values = np.empty((self.n_values, len(unique_hashes)), np.int64)
        for shard_id, shard_slice in runs(shard_ids[order]):
            shard = self.shard(shard_id)
            values[:, shard_slice] = shard.values.take(
                shard.find(unique_hashes[order[shard_slice]]), axis=1
            )
        positions = np.empty_like(order)
        positions[order] = np.arange(len(order))
        return values.take(positions[inverse], axis=1)

    @cached_property
    def _mapped(self) -> dict[int, Shard]:
        return {}

    @property
    def _location(self) -> tuple[pafs.FileSystem, str]:
        if self._is_mounted:
            return pafs.LocalFileSystem(), re.sub(r"^file:(//)?", "", self.folder)
        return pafs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self.folder))

    @property
    def _is_mounted(self) -> bool:
        return self.folder.startswith(("file:", "/"))


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _align_to_8_bytes(size: int) -> int:
    return -(-size // 8) * 8
