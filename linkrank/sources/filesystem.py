"""Folder listings and marker files on any file system that Spark can read."""

from __future__ import annotations

import re
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileEntry(NamedTuple):
    """Metadata for a file or folder, including its ``parent`` name and modification time."""

    parent: str
    name: str
    is_folder: bool
    size: int
    millis: int


class Folder:
    """A folder on a local disk, a distributed file system or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether this path, or ``name`` relative to it, exists."""
        return self._files.exists(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def is_empty(self) -> bool:
        """Return whether the folder is missing or empty."""
        return not self.exists() or len(self._files.listStatus(self._resolve(""))) == 0

    def subfolders(self) -> list[FileEntry]:
        """Return the immediate subfolders, sorted."""
        if not self.exists():
            raise FileNotFoundError(f"no such folder: {self.path}")
        entries = _to_file_entries(self._files.listStatus(self._resolve("")))
        return [entry for entry in entries if entry.is_folder]

    def matches(self, pattern: str) -> list[FileEntry]:
        """Return the entries matching a glob relative to this folder, sorted."""
        pattern = self._new_path(f"{escape_glob(self.path)}/{pattern}")
        return _to_file_entries(self._files.globStatus(pattern) or [])

    def make_folder(self, name: str = "") -> None:
        """Create a subfolder, or this folder itself, with any missing parents."""
        self._files.mkdirs(self._resolve(name))

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Creating an empty file is atomic on every file system."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small binary file; fails if it already exists."""
        with closing(self._files.create(self._resolve(name), False)) as stream:
            stream.write(content)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry under this folder."""
        if not self._files.rename(self._resolve(old_name), self._resolve(new_name)):
            raise OSError(f"cannot rename {old_name} to {new_name} in {self.path}")

    def copy(self, name: str, target: Folder, new_name: str) -> None:
        """Copy a file to a new file in ``target``, which may be on another file system."""
        copy_args = (
            self._files,
            self._resolve(name),
            target._files,
            target._resolve(new_name),
        )
        self._hadoop.FileUtil.copy(*copy_args, False, False, self._files.getConf())

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")


def _to_file_entries(statuses) -> list[FileEntry]:
    entries = set()
    for status in statuses:
        parent, name = status.getPath().toString().split("/")[-2:]
        metadata = status.isDirectory(), status.getLen(), status.getModificationTime()
        entries.add(FileEntry(parent, name, *metadata))
    return sorted(entries)
