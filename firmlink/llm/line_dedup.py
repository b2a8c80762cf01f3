"""Deduplicates lines across documents using an LSM-style index of sorted runs.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
The first document containing a key owns it and keeps all its lines with that key; matching lines
in later documents are dropped. Short keys are exempt. Keys are compared by their SHA-256 hash,
truncated to 128 bits.

Documents are processed in batches. Each batch's keys are anti-joined against every run in the
index using a sort-merge join, and the remaining keys form a new run. All runs share the same
bucketing, so existing data is shuffled only when a full level is compacted into a single run at
the next level.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, whitespace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from firmlink.llm.buckets import get_default_num_buckets, read_buckets, write_buckets
from firmlink.llm.documents import document_key, sanitized_text
from firmlink.operators.sizing import broadcast_if_small
from firmlink.sinks import files
from firmlink.sinks.scratch import materialize, new_scratch_path, scratch_scope

_RUN_SCHEMA = "line_hash binary, owner long"


class Run(NamedTuple):
    """Metadata for a sorted run of the keys added by batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int
    folder: str


class LineIndex:
    """A single-writer index of previously seen line hashes, stored as a directory of sorted runs.

    A run becomes visible only once fully written, so an interrupted job leaves the index usable.
    A level is compacted when it has ``fan_in`` runs, which keeps the run count logarithmic.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError("A compaction merges at least two runs")
        self.spark = spark
        self.folder = (
            files.qualify_path(spark, folder) if folder else new_scratch_path(spark)
        )
        self.fan_in = fan_in
        self.buckets = next(
            (run.buckets for run in self._written()), get_default_num_buckets(spark)
        )

    def runs(self) -> list[Run]:
        """Return the active runs: those not yet compacted into a higher level."""
        committed_runs = self._written()
        return [
            run
            for run in committed_runs
            if not any(
                other.level > run.level and other.first <= run.first <= other.last
                for other in committed_runs
            )
        ]

    def merged_folders(self) -> list[str]:
        """Return the paths of runs superseded by compaction.

        They are needed only to replay old batches, so a retention job may delete them.
        """
        return sorted(run.folder for run in set(self._written()) - set(self.runs()))

    def add(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of ``line_hash`` and ``doc_id`` rows; return each new hash with its ``owner``.

        Batch IDs must increase. Replaying a batch is idempotent and returns the original result.
        """
        committed_runs = self._written()
        for run in committed_runs:
            if (run.first, run.level) == (batch_id, 0):
                return self._read(run.folder)
        if batch_id < 0 or any(run.last >= batch_id for run in committed_runs):
            raise ValueError(
                f"Batch {batch_id} does not come after those in {self.folder}"
            )
        self._compact()
        with scratch_scope(self.spark):
            candidate_owners = lines.groupBy("line_hash").agg(
                F.min("doc_id").cast("long").alias("owner")
            )
            new_hashes = self._write(candidate_owners, new_scratch_path(self.spark))
            for run in self.runs():
                new_hashes = new_hashes.join(
                    self._read(run.folder).hint("merge"), "line_hash", "left_anti"
                )
            return self._write(new_hashes, self._new_folder(batch_id, batch_id, 0))

    def _compact(self) -> None:
        level = 0
        while (
            len(level_runs := [run for run in self.runs() if run.level == level])
            >= self.fan_in
        ):
            level += 1
            merged = reduce(
                DataFrame.union, (self._read(run.folder) for run in level_runs)
            )
            folder = self._new_folder(level_runs[0].first, level_runs[-1].last, level)
            self._write(merged.repartition(self.buckets, "line_hash"), folder)

    def _written(self) -> list[Run]:
        success_markers = files.find(self.spark, f"{self.folder}/run-*/_SUCCESS")
        folders = (marker.removesuffix("/_SUCCESS") for marker in success_markers)
        return sorted(
            Run(*map(int, folder.split("-")[-5:-1]), folder) for folder in folders
        )

    def _new_folder(self, first: int, last: int, level: int) -> str:
        return (
            f"{self.folder}/run-{first}-{last}-{level}-{self.buckets}-{uuid4().hex[:8]}"
        )

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        write_buckets(df, folder, "line_hash", self.buckets)
        return self._read(folder)

    def _read(self, folder: str) -> DataFrame:
        return read_buckets(self.spark, folder, _RUN_SCHEMA, "line_hash", self.buckets)


def dedup_lines(docs: DataFrame, min_length: int = 10, batches: int = 4) -> DataFrame:
    """Deduplicate lines across documents, keeping each key only in its lowest ``doc_id``.

    Keys shorter than ``min_length`` code points are exempt. Documents are added to a new index in
    ``batches`` ID ranges; the batch count does not affect the result. Returns one row per input
    row with ``doc_id``, the remaining ``text``, ``n_lines`` before deduplication and ``n_dropped``.

    Null or empty text counts as one empty line, and text length is unlimited. Rows sharing an ID
    are treated as one document, so duplicate rows do not remove each other's lines. Rows with a
    null ID are treated as one document, ordered last. Empty input produces empty output.
    """
    percentiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = (
        docs.agg(percentile_approx("doc_id", percentiles, 1_000)).first()[0] or []
    )
    exceeds_bound = (
        coalesce(col("doc_id") > bound, lit(True)).cast("int")
        for bound in upper_bounds[:-1]
    )
    batched_lines = _hash_lines(docs, min_length).withColumn(
        "batch", sum(exceeds_bound, lit(0))
    )
    lines = materialize(batched_lines, partition_by=["batch"])
    index = LineIndex(docs.sparkSession)
    owners = [
        index.add(lines.filter(col("batch") == batch_id), batch_id)
        for batch_id in range(batches)
    ]
    return _remove_duplicate_lines(docs, lines, reduce(DataFrame.union, owners))


def dedup_line_batch(
    docs: DataFrame, index: LineIndex, batch_id: int, min_length: int = 10
) -> DataFrame:
    """Deduplicate one incremental batch as in :func:`dedup_lines`; earlier batches take precedence."""
    lines = materialize(_hash_lines(docs, min_length))
    return _remove_duplicate_lines(docs, lines, index.add(lines, batch_id))


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    keyed_docs = docs.select("doc_id", document_key(), sanitized_text())
    lines = keyed_docs.select(
        "doc_id", "document", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(whitespace))).filter(
        length("line") >= min_length
    )
    line_hash = unhex(substring(sha2(_ascii_lower(col("line")), 256), 1, 32))
    return stripped.select(
        "doc_id", "document", "position", line_hash.alias("line_hash")
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used
    only for pure ASCII text.
    """
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _remove_duplicate_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    # Including the document ID in the join key avoids skew from very common lines.
    is_owned = (lines["line_hash"] == owners["line_hash"]) & lines["doc_id"].eqNullSafe(
        owners["owner"]
    )
    duplicates = lines.join(owners, is_owned, "left_anti").groupBy("document")
    duplicates = materialize(duplicates.agg(collect_set("position").alias("dropped")))

    joined = docs.select("doc_id", document_key(), sanitized_text()).join(
        broadcast_if_small(duplicates), "document", "left"
    )
    joined = joined.withColumn("lines", split("text", "\n"))
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduplicated_text = array_join(
        transform(retained_positions, lambda position: col("lines")[position]), "\n"
    )
    return joined.select(
        "doc_id",
        when(col("dropped").isNull(), col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )
