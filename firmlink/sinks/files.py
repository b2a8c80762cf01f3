"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at or below ``path`` is added, removed or replaced."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    summary = file_system.getContentSummary(hadoop_path)
    return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder to an unused path on the same file system, creating parent folders."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_hadoop_path(spark, path)[1], target_path
    ):
        raise OSError(f"Could not move {path} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class VersionCleaner:
    """Removes superseded table versions so that readers no longer see them.

    Versions recorded as written by this instance are deleted. All others are moved to the
    ``history`` folder and left for external cleanup.
    """

    def __init__(self, spark: SparkSession, history: str):
        self.spark = spark
        self.history = history
        self._own: set[str] = set()

    def note_written(self, folder: str) -> None:
        self._own.add(qualify_path(self.spark, folder))

    def retire(self, folder: str) -> None:
        if qualify_path(self.spark, folder) in self._own:
            file_system, hadoop_path = _resolve_hadoop_path(self.spark, folder)
            file_system.delete(hadoop_path, True)
        else:
            move(self.spark, folder, f"{self.history}/{folder.rpartition('/')[2]}")


class TemporaryFolder:
    """A new, uniquely named folder in ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/firmlink-{uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
