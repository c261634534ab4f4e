"""Folder operations on any file system that Spark can write to. No operation deletes or overwrites data."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from forecourt.session import new_work_folder


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class Folder:
    """A path accessed through the Hadoop FileSystem API with the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path, including its scheme, for use from any session."""
        return self._file_system.makeQualified(self._hadoop_path()).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._file_system.makeQualified(self._hadoop_path()).depth()

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._hadoop_path())
        return self

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._hadoop_path()):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path())
        )

    def suffixes(self, prefix: str) -> list[str]:
        """Return the entry names that start with `prefix`, with the prefix removed."""
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def files_like(self, pattern: str) -> list[str]:
        """Return the relative paths of the files under this folder that match a glob pattern."""
        escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", self.path)
        matches = (
            self._file_system.globStatus(
                Folder(self.spark, escaped_path)._hadoop_path(pattern)
            )
            or []
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
            if entry.isFile()
        ]

    def copy(self, name: str, new_name: str) -> None:
        """Atomically copy a file to `new_name`, which must not already exist."""
        fs = self._file_system
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        with self.staged(new_name) as staging:
            file_util.copy(
                fs,
                self._hadoop_path(name),
                fs,
                staging._hadoop_path(),
                False,
                fs.getConf(),
            )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry to `new_name`, which must not already exist. Both names may include existing subfolders."""
        if self.holds(new_name):
            raise FileExistsError(
                f"Another writer has already made {self.path}/{new_name}"
            )
        if not self._file_system.rename(
            self._hadoop_path(name), self._hadoop_path(new_name)
        ):
            raise OSError(f"Could not rename {self.path}/{name} to {new_name}")

    @contextmanager
    def staged(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging path, and rename it to `name` only if the block succeeds.

        Spark skips names that start with an underscore, so readers never see a partial write.
        For a folder this requires an atomic rename, as streaming checkpoints do.
        """
        staging_name = unique_name("_staged")
        yield self / staging_name
        self.rename(staging_name, name)

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically write a small JSON file, which must not already exist."""
        with self.staged(name) as staging:
            stream = self._file_system.create(staging._hadoop_path(), False)
            try:
                stream.write(json.dumps(content).encode())
            finally:
                stream.close()

    def _hadoop_path(self, *parts: str) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            "/".join([self.path, *parts])
        )

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a `Folder` at a unique path inside the session's shared folder."""
    return Folder(spark, new_work_folder(spark, label))
