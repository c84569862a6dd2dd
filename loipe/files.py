"""File utilities for any Hadoop-compatible file system (local, HDFS, object store)."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Get the Hadoop FileSystem and Path from the JVM, as PySpark has no wrappers for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def get_file_sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the size in bytes of each file matching a glob pattern."""
    return [status.getLen() for status in _glob_statuses(spark, pattern)]


def get_directory_size(spark: SparkSession, path: str) -> int:
    """Return the recursive size of a directory in bytes, or 0 if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if exists(spark, path)
        else 0
    )


def _glob_statuses(spark: SparkSession, pattern: str) -> Any:
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with `content`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


class JsonStateFile:
    """A small JSON file that persists state, such as the progress of an interrupted job.

    A missing, empty or truncated file is treated as having no state.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    @classmethod
    def about(cls, spark: SparkSession, directory: str, name: str) -> JsonStateFile:
        """Return the library's internal state file for `name` in `directory`."""
        return cls(spark, f"{directory}/_notes/{name}.json")

    def read(self) -> dict[str, Any] | None:
        """Return the saved state, or None if there is none."""
        if not exists(self._spark, self.path):
            return None
        try:
            return json.loads(read_bytes(self._spark, self.path))
        except json.JSONDecodeError:
            return None

    def write(self, **values: Any) -> None:
        """Overwrite the saved state with `values`."""
        write_bytes(self._spark, self.path, json.dumps(values).encode())

    def clear(self) -> None:
        """Truncate the state file without deleting it."""
        write_bytes(self._spark, self.path, b"")


class OutputDirectory:
    """A managed subdirectory `name` of a caller's directory, which Spark may overwrite on each run.

    The parent directory is never overwritten, nor is anything that the library did not write.
    The output's state file (`note`) serves as the ownership marker, even when empty.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, name: str) -> None:
        self._spark = spark
        self.path = f"{parent_dir}/{name}"
        self.note = JsonStateFile.about(spark, parent_dir, name)

    def is_foreign(self) -> bool:
        """Return whether the output path exists without an ownership marker."""
        return exists(self._spark, self.path) and not exists(
            self._spark, self.note.path
        )

    def refuse_if_foreign(self) -> None:
        """Raise FileExistsError if the output path exists but is not owned by the library."""
        if self.is_foreign():
            raise FileExistsError(
                f"{self.path} was written by something else and stays as it is."
            )

    def claim(self) -> str:
        """Mark the output path as owned and return it; raise if it exists without a marker."""
        if not exists(self._spark, self.note.path):
            self.refuse_if_foreign()
            self.note.clear()
        return self.path


class TempDirectory:
    """A uniquely named temporary directory; the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str) -> None:
        self._spark = spark
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent_dir.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, hadoop_path = _get_fs_and_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)
