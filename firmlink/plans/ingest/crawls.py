"""File listings and download progress for a year's crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, lit

from firmlink.defaults import ARCHIVE_URL, CRAWL_YEAR
from firmlink.operators.ranking import with_row_numbers
from firmlink.sinks.scratch import materialize
from firmlink.sources.crawls import extract_crawl_ids, listed_files, read_path_lists
from firmlink.sources.tables import read_table


def wat_download_list(
    spark: SparkSession,
    data_dir: str,
    year: int = CRAWL_YEAR,
    base_address: str = ARCHIVE_URL,
) -> DataFrame:
    """Return the URL of every WAT file in the year's crawls, and whether it has landed.

    A downloader resumes by fetching the rows where ``is_landed`` is false.
    """
    crawls = extract_crawl_ids(read_table(spark, data_dir, "crawl_listings"), year)
    path_lists = read_path_lists(read_table(spark, data_dir, "path_lists"), crawls)
    return mark_landed(
        listed_files(path_lists), _read_landed_paths(spark, data_dir)
    ).select(
        "crawl_id",
        "wat_path",
        concat(lit(base_address), "wat_path").alias("wat_url"),
        "times_listed",
        "is_landed",
    )


def crawl_progress(
    spark: SparkSession, data_dir: str, year: int = CRAWL_YEAR
) -> DataFrame:
    """Count path lists, listed files and landed files for the year's crawls, numbered in ``crawl_id`` order."""
    crawl_ids = extract_crawl_ids(read_table(spark, data_dir, "crawl_listings"), year)
    crawls = with_row_numbers(crawl_ids.orderBy("crawl_id"), "crawl_no")
    path_lists = materialize(
        read_path_lists(read_table(spark, data_dir, "path_lists"), crawls)
    )
    list_counts = path_lists.groupBy("crawl_id").agg(
        count("is_readable").alias("list_count"),
        count_if(~col("is_readable")).alias("unreadable_lists"),
    )
    file_counts = (
        mark_landed(listed_files(path_lists), _read_landed_paths(spark, data_dir))
        .groupBy("crawl_id")
        .agg(
            count("*").alias("listed_files"),
            count_if("is_landed").alias("landed_files"),
        )
    )
    return (
        crawls.join(list_counts, "crawl_id", "left")
        .join(file_counts, "crawl_id", "left")
        .fillna(0)
    )


def mark_landed(listed: DataFrame, landed: DataFrame) -> DataFrame:
    """Add an ``is_landed`` flag indicating whether each listed ``wat_path`` appears in ``landed``."""
    landed_paths = (
        landed.select("wat_path").distinct().withColumn("is_landed", lit(True))
    )
    return listed.join(landed_paths, "wat_path", "left").fillna({"is_landed": False})


def _read_landed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    archive_paths = read_table(spark, data_dir, "wat_files").select("wat_path")
    return archive_paths.union(
        read_table(spark, data_dir, "wat_records").select("wat_path")
    )
