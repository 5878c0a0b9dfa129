"""Setup and memory management for the Python workers that run this package's array code."""

from __future__ import annotations

import ctypes
import io
import threading
import zipfile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from linkrank.plans.storage import new_scratch_path
from linkrank.sources.filesystem import Folder

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_ARCHIVE_NAME = "linkrank-workers.zip"
_LIBRARY_ROOT = Path(__file__).resolve().parents[1]
_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and cap the Arrow batch size to handle long texts.

    A batch size already set on the session is preserved. If the library was loaded from an
    archive, it is assumed to have been shipped with ``--py-files`` and is not shipped again.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
    with _LOCK:
        is_shipped = any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        )
        if _LIBRARY_ROOT.is_dir() and not is_shipped:
            folder = Folder(spark, new_scratch_path(spark, "code"))
            folder.write_bytes(_ARCHIVE_NAME, _zip_library())
            spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")


def release_memory() -> None:
    """Release unused memory to the OS, so reused workers don't stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_LIBRARY_ROOT.rglob("*.py")):
            archive.write(module, module.relative_to(_LIBRARY_ROOT.parent))
    return buffer.getvalue()
