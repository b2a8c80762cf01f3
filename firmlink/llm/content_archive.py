"""Content-addressed store for WARC records that deduplicates payloads and keeps headers verbatim.

A record is its ``head`` (the WARC header and any HTTP header) followed by its ``payload``. Payloads
are bucketed by their SHA-256 digest, so reconstructing the records shuffles only the headers. The
archive is append-only: each commit writes only the payloads that no earlier commit contains.
"""

import json
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    raise_error,
    sha2,
    unhex,
    when,
)

from firmlink.llm.buckets import get_default_num_buckets, read_buckets, write_buckets
from firmlink.operators.skew import skew_join
from firmlink.session import HOT_KEY_ROWS
from firmlink.sinks import files
from firmlink.sinks.scratch import materialize, new_scratch_path


def address_of(payload: Column | str) -> Column:
    """Return the payload's content ``address``, its binary SHA-256 digest."""
    return unhex(sha2(payload, 256)).alias("address")


class ArchiveCommit(NamedTuple):
    """A completed write, whose folder contains the ``heads`` and ``payloads`` datasets."""

    folder: str
    label: str | None
    buckets: int


class ContentArchive:
    """An archive stored as a folder of commits. Concurrent writers are not supported.

    A commit becomes visible only once fully written, so an interrupted job leaves the archive usable.
    A write whose ``label`` is already committed is skipped, which makes reruns idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            files.qualify_path(spark, folder) if folder else new_scratch_path(spark)
        )

    def deliveries(self) -> list[ArchiveCommit]:
        markers = files.find(
            self.spark, f"{files.escape_glob(self.folder)}/delivery-*/_complete"
        )
        commit_paths = sorted(marker.removesuffix("/_complete") for marker in markers)
        return [
            ArchiveCommit(
                path, **json.loads(files.read_text(self.spark, f"{path}/_about.json"))
            )
            for path in commit_paths
        ]

    def store(self, records: DataFrame, label: str | None = None) -> None:
        """Write records with ``head`` and ``payload`` columns. Null or empty payloads take no space."""
        payload = nullif(col("payload"), lit(b""))
        self.store_parts(
            records.select("head", address_of(payload)),
            records.select(payload.alias("payload")),
            label,
        )

    def store_parts(
        self, headers: DataFrame, payloads: DataFrame, label: str | None = None
    ) -> None:
        """Write headers (``head`` and a nullable payload ``address``) and new payloads as one commit.

        Payloads in this commit that share an address are compared byte by byte, and a hash collision
        fails the write. Only the addresses of earlier commits are read, and they are not shuffled.
        """
        commits = self.deliveries()
        if label is not None and any(commit.label == label for commit in commits):
            return
        folder = f"{self.folder}/delivery-{uuid4().hex}"
        num_buckets = (
            commits[0].buckets if commits else get_default_num_buckets(self.spark)
        )

        new_payloads = payloads.filter("payload IS NOT NULL").select(
            address_of("payload"), "payload"
        )
        is_unique = F.min("payload") == F.max("payload")
        verified_payload = when(is_unique, F.min("payload")).otherwise(
            raise_error("Two payloads share an address")
        )
        new_payloads = new_payloads.groupBy("address").agg(
            verified_payload.alias("payload")
        )
        for commit in commits:
            # Use an outer join because Spark may push an anti join below the deduplicating aggregation.
            existing = self._payloads_of(commit).select(
                "address", lit(True).alias("is_known")
            )
            new_payloads = (
                new_payloads.join(existing.hint("merge"), "address", "left")
                .filter("is_known IS NULL")
                .drop("is_known")
            )
        write_buckets(
            new_payloads, f"{folder}/payloads", "address", num_buckets, "zstd"
        )
        headers.select("head", "address").write.parquet(
            f"{folder}/heads", compression="zstd"
        )
        files.write_text(
            self.spark,
            f"{folder}/_about.json",
            json.dumps({"label": label, "buckets": num_buckets}),
        )
        files.write_text(self.spark, f"{folder}/_complete", "")

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``address``."""
        return reduce(DataFrame.union, map(self._payloads_of, self._readable()))

    def records(self) -> DataFrame:
        """The stored records as ``head`` and ``payload``. A lost or damaged payload is an error."""
        header_paths = (f"{commit.folder}/heads" for commit in self._readable())
        headers = self.spark.read.schema("head binary, address binary").parquet(
            *header_paths
        )
        header_only_records = headers.filter("address IS NULL").select(
            "head", lit(b"").alias("payload")
        )

        headers = headers.filter("address IS NOT NULL")
        ref_counts = headers.groupBy("address").count()
        hot_keys = materialize(
            ref_counts.filter(col("count") > HOT_KEY_ROWS.of(self.spark)).select(
                "address"
            )
        )
        if hot_keys.isEmpty():
            joined = self._through_buckets(headers)
        else:
            # Hot keys would skew the bucketed join, so replicate their few payloads to the headers instead.
            joined = self._through_buckets(
                skew_join(headers, hot_keys, "address", "left_anti")
            )
            hot_key_dfs = (
                skew_join(df, hot_keys, "address", "left_semi")
                for df in (headers, self.payloads())
            )
            joined = joined.unionByName(skew_join(*hot_key_dfs, "address", "left"))

        checksum_matches = address_of("payload") == col("address")
        payload = when(checksum_matches, col("payload")).otherwise(
            raise_error("A payload is lost or damaged")
        )
        return joined.select("head", payload.alias("payload")).union(
            header_only_records
        )

    def _through_buckets(self, headers: DataFrame) -> DataFrame:
        """Join each header to its ``payload``. Commits share a bucket spec, so headers are shuffled once."""
        joined = headers.withColumn("payload", lit(None).cast("binary"))
        for commit in self._readable():
            stored_payloads = self._payloads_of(commit).withColumnRenamed(
                "payload", "stored"
            )
            joined = joined.join(stored_payloads, "address", "left")
            joined = joined.withColumn("payload", coalesce("payload", "stored")).drop(
                "stored"
            )
        return joined

    def _payloads_of(self, commit: ArchiveCommit) -> DataFrame:
        schema = "address binary, payload binary"
        return read_buckets(
            self.spark, f"{commit.folder}/payloads", schema, "address", commit.buckets
        )

    def _readable(self) -> list[ArchiveCommit]:
        if not (commits := self.deliveries()):
            raise FileNotFoundError(f"No completed delivery in {self.folder}")
        return commits
