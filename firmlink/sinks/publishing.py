"""Publishing of plain Parquet datasets that other tools can read without this library."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from firmlink.sinks import files
from firmlink.sinks.scratch import COMPACT_CODEC, new_scratch_path, scratch_scope


class ParquetPublisher:
    """Publishes one Parquet folder per dataset. Without a ``root``, output lasts only for the session.

    A new version is written to a staging folder and renamed into place only when it is complete.
    Readers therefore see a complete version or, between the two renames, none. The previous
    version is kept in ``_replaced`` until a retention job removes it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def publish(
        self,
        name: str,
        model: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the dataset ``name`` with the result of ``model`` and read it back."""
        version = f"{name}-{uuid4().hex}"
        staging_path = f"{self.root}/_drafts/{version}"
        with scratch_scope(self.spark):
            df = model()
            df.write.option("compression", COMPACT_CODEC).partitionBy(
                *partition_by
            ).parquet(staging_path)
            if partition_by and not files.find(
                self.spark, f"{files.escape_glob(staging_path)}/*=*"
            ):
                # An empty partitioned write produces no data files, so add one to preserve the schema.
                df.limit(0).write.mode("append").parquet(staging_path)
        if self.exists(name):
            files.move(self.spark, self.path(name), f"{self.root}/_replaced/{version}")
        files.move(self.spark, staging_path, self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )
