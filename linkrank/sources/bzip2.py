"""Write bzip2 text files, which cost more to compress than most jobs spend processing them."""

from __future__ import annotations

import bz2
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit

from linkrank.plans.shipping import pickle_module_by_value
from linkrank.sources.filesystem import Folder

pickle_module_by_value(__name__)

# 100 kB blocks fit in the CPU cache during compression and decompression; files are 20% larger.
COMPRESSION_LEVEL = 1


def write_bzip2_lines(lines: DataFrame, path: str) -> None:
    """Write ``value`` to a new scratch folder of bzip2 files; nulls become empty lines.

    Spark's built-in codec is written in Java and has a fixed block size, so tasks compress their
    lines with libbz2 and Spark writes the raw bytes. The files are not readable until this returns.
    """
    text = lines.select(concat_ws("", "value", lit("\n")).cast("binary").alias("value"))
    chunks = text.mapInArrow(_compress_and_split, "value BINARY").selectExpr(
        "string(value)"
    )
    chunks.write.option("maxRecordsPerFile", 0).text(
        path, compression="none", lineSep="\0"
    )
    folder = Folder(lines.sparkSession, path)
    for part in folder.matches("part-*"):
        if part.size:
            folder.rename(part.name, f"{part.name}.bz2")


def _compress_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress a partition and split it at NUL bytes, which the writer restores as line separators.

    An empty stream is appended to the file because it is valid bzip2 and ends in a NUL byte.
    """
    compressor = bz2.BZ2Compressor(COMPRESSION_LEVEL)
    buffer = b""
    for batch in batches:
        buffer += compressor.compress(
            b"".join(batch["value"].to_numpy(zero_copy_only=False))
        )
        chunk, separator, buffer = buffer.rpartition(b"\0")
        if separator:
            yield pa.record_batch({"value": [chunk]})
    yield pa.record_batch(
        {
            "value": [
                buffer + compressor.flush() + bz2.compress(b"", COMPRESSION_LEVEL)[:-1]
            ]
        }
    )
