"""Parquet datasets bucketed and sorted by a join key, so joins on that key avoid a shuffle.

Spark only tracks bucketing metadata in its catalog, so reads and writes temporarily register the
directory as an external table. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_default_num_buckets(spark: SparkSession) -> int:
    """Return the shuffle partition count, so data aggregated by the key already aligns with the buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_buckets(
    rows: DataFrame, folder: str, key: str, buckets: int, compression: str = "snappy"
) -> None:
    """Write bucketed Parquet to a new directory. Ideally, ``rows`` is already partitioned by ``key``."""
    options = {
        "path": folder,
        "compression": compression,
        "parquet.enable.dictionary": "false",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    with _temporary_table(rows.sparkSession) as table_name:
        rows.write.format("parquet").options(**options).bucketBy(buckets, key).sortBy(
            key
        ).saveAsTable(table_name)


def read_buckets(
    spark: SparkSession, folder: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read a dataset written by :func:`write_buckets`. The key and bucket count must match the write."""
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"firmlink_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
