"""Readers for raw crawl and register files in the landing zone."""

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from firmlink.sources.tables import read_table


@dataclass(frozen=True)
class Landing:
    """DataFrames with one row per landed file, each using the columns of the source table of the same name."""

    crawl_listings: DataFrame
    path_lists: DataFrame
    wat_files: DataFrame
    register_archives: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """Read landed files stored as rows of Parquet tables."""
        return cls(*(read_table(spark, data_dir, field.name) for field in fields(cls)))

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Landing":
        """Read downloaded files recursively from ``root``.

        Crawl index files end in ``.json`` and register archives in ``.zip``. Crawl files keep their
        original layout: ``crawl-data/<crawl id>/`` contains ``wat.paths.gz`` and the listed files.
        """

        def read_files(pattern: str) -> DataFrame:
            reader = spark.read.options(
                pathGlobFilter=pattern, recursiveFileLookup=True
            )
            return reader.load(root, format="binaryFile")

        def extract_from_path(pattern: str) -> Column:
            return regexp_extract("path", pattern, 1)

        content = col("content").alias("file_bytes")
        landed_at = col("modificationTime").cast("timestamp_ntz").alias("landed_at")
        crawl_id = extract_from_path(".*/crawl-data/([^/]+)/").alias("crawl_id")
        wat_path = extract_from_path(".*/(crawl-data/.+)").alias("wat_path")
        return cls(
            read_files("*.json").select(
                col("content").cast("string").alias("listing_text")
            ),
            read_files("*wat.paths.gz").select(crawl_id, content),
            read_files("*.wat.gz").select(wat_path, landed_at, content),
            read_files("*.zip").select(
                col("path").alias("archive_name"), landed_at, content
            ),
        )
