"""Helpers for small files and directories on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import copy
import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system. Use ``path / "name"`` to build a child path."""

    def __init__(self, spark: SparkSession, path: object):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy.copy(self)
        child._path = self._new_path(self._path, name)
        return child

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_json(self) -> Any:
        with closing(self._files.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, content: Any) -> None:
        """Create the JSON file atomically, so readers never see a partial write."""
        temp_path = self / f"../_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(temp_path._path, False)) as stream:
            stream.write(bytearray(json.dumps(content).encode()))
        temp_path.move_to(self)


class Journal:
    """An append-only log stored as a directory of immutable JSON entries, numbered consecutively from 1."""

    def __init__(self, directory: HadoopPath):
        self._folder, self._seen = directory, 0

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses exponential search to avoid listing a large directory."""
        stride = 1
        while stride:
            if self._entry(self._seen + stride).exists():
                self._seen, stride = self._seen + stride, 2 * stride
            else:
                stride //= 2
        return self._seen

    def read(self, number: int) -> Any:
        return self._entry(number).read_json()

    def write(self, number: int, content: Any) -> None:
        """Append an entry. Fails if another writer has already committed this entry number."""
        self._entry(number).write_json(content)
        self._seen = number

    def _entry(self, number: int) -> HadoopPath:
        return self._folder / f"{number:010d}.json"
