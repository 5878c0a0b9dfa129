"""Restore text files from tables of archived lines, for jobs that need file input."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, md5, regexp_replace, shiftright, url_decode

from linkrank.plans.settings import shuffle_partitions
from linkrank.sources.bzip2 import write_bzip2_lines
from linkrank.sources.filesystem import Folder
from linkrank.sources.run_folders import SUCCESS_MARKER
from linkrank.sources.text import write_lines


def restore_lines(lines: DataFrame, path: str, compression: str = "none") -> str:
    """Write ``line_id, value`` rows to a new folder of text files and return its path.

    Compression costs far more than a shuffle, so blocks of consecutive lines are repartitioned
    evenly before they are compressed.
    """
    if compression != "none":
        lines = lines.repartition(
            shuffle_partitions(lines.sparkSession), shiftright("line_id", 10)
        )
    if compression == "bzip2":
        write_bzip2_lines(lines, path)
    else:
        write_lines(lines, path, compression)
    return path


def restore_dump(lines: DataFrame, path: str) -> str:
    """Restore lines as plain or bzip2 text based on ``file_name`` and return the output glob."""
    is_compressed = col("file_name").endswith(".bz2")
    restore_lines(lines.filter(~is_compressed), f"{path}/plain")
    restore_lines(lines.filter(is_compressed), f"{path}/packed", "bzip2")
    return f"{path}/*/part-*"


def restore_run_folders(lines: DataFrame, folders: DataFrame, root: str) -> str:
    """Rebuild an output root from ``file_path, value`` lines and its ``run, complete`` listing.

    Each line is written to its ``file_path``, at any depth. A file written by multiple tasks is
    split into parts with numeric suffixes. Characters that are unsafe in file names are
    percent-encoded; `decode_folder_name` reverses the encoding.
    """
    keyed_lines = lines.withColumn("key", md5("file_path"))
    keyed_lines.select("key", "value").write.partitionBy("key").text(f"{root}/parts")

    root_folder = Folder(lines.sparkSession, root)
    root_folder.make_folder("runs")
    for run, is_complete in folders.select("run", "complete").toLocalIterator():
        root_folder.make_folder(f"runs/{_encode_file_name(run)}")
        if is_complete:
            root_folder.write_text(
                f"runs/{_encode_file_name(run)}/{SUCCESS_MARKER}", ""
            )
    # One row per file. Nested files come first, in case a file name collides with a sibling folder.
    files = keyed_lines.select("file_path", "key").distinct().orderBy(desc("file_path"))
    for file_path, key in files.toLocalIterator():
        path = "/".join(["runs", *map(_encode_file_name, file_path.split("/"))])
        root_folder.make_folder(path.rpartition("/")[0])
        has_conflict = root_folder.exists(path) or path.endswith(f"/{SUCCESS_MARKER}")
        for index, part in enumerate(
            root_folder.matches(f"parts/key={key}/part-*"), has_conflict
        ):
            root_folder.rename(
                f"parts/key={key}/{part.name}", f"{path}+{index}" if index else path
            )
    return f"{root}/runs"


def decode_folder_name(folder_name: Column | str) -> Column:
    """Decode a folder name created by `restore_run_folders` back to its archived name."""
    return url_decode(regexp_replace(folder_name, r"\A%\z", ""))


def _encode_file_name(name: str) -> str:
    """Percent-encode a name, including non-leading dots, so no compression codec is inferred."""
    encoded = quote(name, safe=" ").replace(".", "%2E")
    return (
        f".{encoded[3:]}" if name.startswith(".") and len(name) > 1 else encoded or "%"
    )
