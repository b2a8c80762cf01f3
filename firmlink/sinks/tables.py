"""Parquet tables that stay consistent when a job is interrupted or rerun.

Every write goes to a new subfolder of the table and is committed once Spark writes its
``_SUCCESS`` marker there. A table consists of its latest overwrite plus all later appends.
Once an overwrite commits, earlier writes are removed from the table's folder, so that a plain
Parquet reader sees the same rows. A table supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlink.sinks import files
from firmlink.sinks.scratch import (
    COMPACT_CODEC,
    materialize,
    new_scratch_path,
    scratch_scope,
)


class Commit(NamedTuple):
    number: int
    mode: str
    label: str
    folder: str


class Table:
    """A Parquet table stored as a folder of commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = files.VersionCleaner(spark, f"{path}/_replaced")

    def replace(
        self, df: DataFrame, label: str = "all", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the new contents."""
        commit = self._write(df, "replace", label, partition_by)
        self.tidy()
        return self._read([commit])

    def append(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` unless ``label`` is already committed, and return the stored load."""
        if label in self.labels():
            return self.read_load(label)
        return self._read([self._write(df, "append", label, partition_by)])

    def append_missing(self, df: DataFrame, key: Sequence[str], kind: str) -> DataFrame:
        """Append the rows whose unique ``key`` is not in any load of this kind, and return all of ``df``."""
        if not self.has_loads(kind):
            return self.append(df, self.next_label(kind))
        df = materialize(df)
        self.append(self.missing(df, key, kind), self.next_label(kind))
        return df

    def missing(self, df: DataFrame, key: Sequence[str], kind: str) -> DataFrame:
        """Return the rows of ``df`` whose unique ``key`` is not in any load of this kind."""
        if not self.has_loads(kind):
            return df
        return df.join(self.read_loads(kind), list(key), "left_anti").select(
            *df.columns
        )

    def tidy(self) -> None:
        """Remove superseded and uncommitted writes from the table's folder."""
        if len(folders := files.find(self.spark, f"{self.path}/commit=*")) > 1:
            for folder in set(folders) - {
                commit.folder for commit in self.current_commits()
            }:
                self._versions.retire(folder)

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [commit.label for commit in self._commits()]

    def next_label(self, kind: str) -> str:
        """Return a label for the next load of this kind."""
        return f"{kind}-{self._next_number()}"

    def has_loads(self, kind: str) -> bool:
        return bool(self._loads(kind))

    def exists(self) -> bool:
        return bool(self._commits())

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the current snapshot using ``schema``, which defaults to that of the latest commit.

        The returned DataFrame does not see later appends and must not be used after an overwrite.
        """
        return self._read(self.current_commits(), schema)

    def read_loads(self, kind: str) -> DataFrame:
        """Read the loads whose label starts with ``kind`` followed by a hyphen."""
        return self._read(self._loads(kind))

    def read_load(self, label: str) -> DataFrame:
        """Read the latest commit with the given ``label``."""
        return self._read(
            [commit for commit in self._commits() if commit.label == label][-1:]
        )

    def read_before(self, label: str) -> DataFrame:
        """Read the snapshot from just before the load ``label`` was appended."""
        prior_commits = _commits_since_overwrite(
            self._commits()[: self.labels().index(label)]
        )
        return (
            self._read(prior_commits)
            if prior_commits
            else self.read_load(label).filter("false")
        )

    def current_commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot."""
        return _commits_since_overwrite(self._commits())

    def unused_folders(self) -> list[str]:
        """List earlier runs' superseded and uncommitted writes, which a retention job may delete at any time."""
        return sorted(files.find(self.spark, f"{self._versions.history}/*"))

    def _loads(self, kind: str) -> list[Commit]:
        return [
            commit
            for commit in self.current_commits()
            if commit.label.startswith(f"{kind}-")
        ]

    def _commits(self) -> list[Commit]:
        commits = []
        for marker in files.find(self.spark, f"{self.path}/commit=*/_SUCCESS"):
            folder = marker.removesuffix("/_SUCCESS")
            number, mode, label, _ = folder.rpartition("/commit=")[2].split("~")
            commits.append(Commit(int(number), mode, label, folder))
        return sorted(commits)

    def _next_number(self) -> int:
        return max((commit.number for commit in self._commits()), default=0) + 1

    def _write(
        self, df: DataFrame, mode: str, label: str, partition_by: Sequence[str]
    ) -> Commit:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"A label takes letters, digits, '_', '.' and '-' only: {label!r}"
            )
        number = self._next_number()
        folder = f"{self.path}/commit={number:06d}~{mode}~{label}~{uuid4().hex[:8]}"
        files.write_text(self.spark, f"{folder}/_schema.json", df.schema.json())
        self._versions.note_written(folder)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.option("compression", COMPACT_CODEC).mode("append").partitionBy(
            *partition_by
        ).parquet(folder)
        return Commit(number, mode, label, folder)

    def _read(self, commits: list[Commit], schema: str | None = None) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"No completed write in {self.path}")
        if schema:
            read_schema = StructType.fromDDL(schema)
        else:
            schema_json = files.read_text(
                self.spark, f"{commits[-1].folder}/_schema.json"
            )
            read_schema = StructType.fromJson(json.loads(schema_json))
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*(commit.folder for commit in commits)).select(
            *read_schema.names
        )


def _commits_since_overwrite(commits: list[Commit]) -> list[Commit]:
    start = max(
        (index for index, commit in enumerate(commits) if commit.mode == "replace"),
        default=0,
    )
    return commits[start:]


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the batch, not the table.

    ``combine`` reduces rows to one per key and must be associative and commutative.
    Batches are combined before being appended, and compacted once there are over ``max_parts`` commits.
    """

    def __init__(
        self,
        table: Table,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 16,
    ):
        self.table = table
        self.combine = combine
        self.max_parts = max_parts

    def upsert(self, df: DataFrame, label: str) -> None:
        self.table.append(self.combine(df), label)
        if len(self.table.current_commits()) > self.max_parts:
            self.compact()

    def read(self) -> DataFrame:
        df = self.table.read()
        return self.combine(df) if len(self.table.current_commits()) > 1 else df

    def compact(self) -> DataFrame:
        """Compact the table to one stored row per key and return its contents."""
        commits = self.table.current_commits()
        return (
            self.table.replace(self.read(), commits[-1].label)
            if len(commits) > 1
            else self.read()
        )


class Warehouse:
    """A folder of tables. Without a ``root``, it uses scratch space and lasts only for the session."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark)
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        return self._tables.setdefault(name, Table(self.spark, f"{self.root}/{name}"))

    def publish(
        self, name: str, model: Callable[[], DataFrame], label: str = "all"
    ) -> DataFrame:
        """Overwrite a table with the result of ``model``, then free the scratch space it used."""
        with scratch_scope(self.spark):
            return self[name].replace(model(), label)

    def names(self) -> list[str]:
        """List the tables that have at least one commit."""
        markers = files.find(self.spark, f"{self.root}/*/commit=*/_SUCCESS")
        return sorted({marker.split("/")[-3] for marker in markers})

    def create_views(self) -> None:
        """Register each table as a Spark SQL temporary view of the same name."""
        for name in self.names():
            self[name].read().createOrReplaceTempView(name)
