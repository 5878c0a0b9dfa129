"""Readers for an output root that contains one subfolder of rank files per run."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    url_decode,
)

from linkrank.plans.storage import new_scratch_path
from linkrank.sources.filesystem import Folder, escape_glob

SUCCESS_MARKER = "_SUCCESS"

# File names that Spark's readers ignore.
_HIDDEN_FILES_GLOB = "{_*,.*,*._COPYING_}"

_LISTING_SCHEMA = pa.schema(
    {
        "run": pa.string(),
        "complete": pa.bool_(),
        "written_at": pa.timestamp("ms", "UTC"),
    }
)


def list_runs(spark: SparkSession, root: str) -> DataFrame:
    """Return ``run, complete, written_at`` for every subfolder, including empty ones.

    A run is complete if it has a success marker. ``written_at`` is the marker's modification time,
    falling back to the folder's.
    """
    folder = Folder(spark, root)
    marker_times = {
        entry.parent: entry.millis for entry in folder.matches(f"*/{SUCCESS_MARKER}")
    }
    run_times = {
        run.name: marker_times.get(run.name, run.millis) for run in folder.subfolders()
    }
    runs = [
        {"run": run, "complete": run in marker_times, "written_at": run_times[run]}
        for run in run_times
    ]
    return spark.createDataFrame(pa.Table.from_pylist(runs, _LISTING_SCHEMA))


def scan_runs(spark: SparkSession, root: str) -> DataFrame:
    """Return ``run, file_path, value`` for the lines of the files directly inside each subfolder.

    Root-level files, nested files and checksums are skipped. Spark cannot open data files named
    like ``_x`` or ``.x``, so those are read from copies in the shared scratch folder.
    """
    folder = Folder(spark, root)
    hidden_files = [
        entry
        for entry in folder.matches(f"*/{_HIDDEN_FILES_GLOB}")
        if entry.size
        and not entry.is_folder
        and not (entry.name[0] + entry.name[-4:] == "..crc")
    ]
    lines = _scan(spark, folder)
    if not hidden_files:
        return lines
    staging_folder = Folder(spark, new_scratch_path(spark, "hidden"))
    for entry in hidden_files:
        folder.copy(
            f"{entry.parent}/{entry.name}",
            staging_folder,
            f"{entry.parent}/{_to_visible_name(entry.name)}",
        )
    original_path = regexp_replace(
        "file_path", r"(?s)/copy(.*?)(?:(?<=\._COPYING_)\.)?\z", "/$1"
    )
    return lines.union(
        _scan(spark, staging_folder).withColumn("file_path", original_path)
    )


def watch_runs(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of `scan_runs` as files are committed, skipping hidden in-progress files."""
    folder = Folder(spark, root)
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _filter_direct_child_lines(reader.text(escape_glob(folder.path)), folder)


def _to_visible_name(name: str) -> str:
    return f"copy{name}." if name.endswith("._COPYING_") else f"copy{name}"


def _scan(spark: SparkSession, root: Folder) -> DataFrame:
    run_paths = [escape_glob(f"{root.path}/{run.name}") for run in root.subfolders()]
    # Recursive lookup disables partition discovery, which would misread a folder named a=b.
    return _filter_direct_child_lines(
        spark.read.text(run_paths, recursiveFileLookup=True), root
    )


def _filter_direct_child_lines(lines: DataFrame, root: Folder) -> DataFrame:
    path = col("_metadata.file_path")
    root_depth = len([part for part in root.path.split("/") if part])
    child_lines = lines.filter(
        size(array_remove(split(path, "/"), "")) == root_depth + 2
    )
    relative_path = substring_index(path, "/", -2)
    return child_lines.select(
        _decode_path(substring_index(relative_path, "/", 1)).alias("run"),
        _decode_path(relative_path).alias("file_path"),
        "value",
    )


def _decode_path(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
