"""Page extraction from web archive records, with ingestion limits and reports on excluded records."""

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from firmlink.defaults import DOMAIN_SUBSTRING, HOST_SUFFIX, RUN_TIME
from firmlink.functions.times import timestamp_literal
from firmlink.functions.urls import host
from firmlink.operators.ranking import top_n_rows, top_n_per_group, with_row_numbers
from firmlink.operators.sizing import repartition_if_small
from firmlink.schemas import WEB_FIELDS
from firmlink.sinks.scratch import materialize
from firmlink.sinks.tables import Table, Warehouse
from firmlink.sources.pages import extract_pages, is_page_record, parse_payloads
from firmlink.sources.tables import read_table, read_wat_records
from firmlink.sources.warc import scan_warc_files

# Deduplication key: rows with the same values in these columns represent the same record.
RECORD_KEY = ("wat_path", "record_no")

# Load kind for pages from unpacked records, which are appended to the raw web table with their key.
RECORD_LOADS = "records"

# Initial number of records to scan per requested page, and the multiplier for each further attempt.
_SCALE_UP_FACTOR = 4


def extract_distinct_pages(
    records: DataFrame, domain_text: str = DOMAIN_SUBSTRING
) -> DataFrame:
    """Return one row per matching page record, deduplicating after parsing to avoid shuffling payloads."""
    return (
        extract_pages(records, domain_text).select(*RECORD_KEY, *WEB_FIELDS).distinct()
    )


def extract_first_pages(
    records: DataFrame, budget: int, domain_text: str = DOMAIN_SUBSTRING
) -> DataFrame:
    """Return the first ``budget`` pages, ordered by file path and record number.

    Parses a growing prefix of the sorted files until it yields enough pages. Later files cannot
    change the result, so a small budget is cheap regardless of the input size.
    """
    scan_fraction = _SCALE_UP_FACTOR * max(budget, 1) / max(records.count(), 1)
    if scan_fraction < 1:
        files = with_row_numbers(
            records.select("wat_path").distinct().orderBy("wat_path"), "file_no"
        )
        file_count = files.count()
        while scan_fraction < 1:
            last_path = (
                files.filter(col("file_no") == ceil(scan_fraction * file_count))
                .first()
                .wat_path
            )
            pages = materialize(
                extract_distinct_pages(
                    repartition_if_small(records.filter(col("wat_path") <= last_path)),
                    domain_text,
                )
            )
            if pages.count() >= budget:
                return top_n_rows(pages, RECORD_KEY, budget)
            scan_fraction *= _SCALE_UP_FACTOR
    return top_n_rows(
        extract_distinct_pages(repartition_if_small(records), domain_text),
        RECORD_KEY,
        budget,
    )


def load_pages_in_batches(
    records: DataFrame,
    raw_table: Table,
    budget: int,
    domain_text: str = DOMAIN_SUBSTRING,
) -> None:
    """Append all missing pages to the raw web table in record key order, in batches of ``budget``."""
    if budget < 1:
        raise ValueError("A run must be allowed at least one page")
    pages = extract_pages(records, domain_text).withColumnRenamed(
        "landed_at", "ingested_at"
    )
    pages = pages.select(*RECORD_KEY, *WEB_FIELDS, "ingested_at").distinct()
    pending_pages = with_row_numbers(
        raw_table.missing(pages, RECORD_KEY, RECORD_LOADS).orderBy(*RECORD_KEY),
        "place",
        0,
    )
    batches = materialize(
        pending_pages.withColumn("run", expr(f"place div {budget:d}")),
        partition_by=["run"],
    )
    for batch_id in range(ceil(pending_pages.count() / budget)):
        raw_table.append(
            batches.filter(col("run") == batch_id).select(*pages.columns),
            raw_table.next_label(RECORD_LOADS),
        )


def wat_record_scan(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Unpack every landed archive file into the ``archive_records`` table.

    For a corrupt file, complete records before the point of corruption are retained.
    """
    files = read_table(spark, data_dir, "wat_files").select("wat_path", "file_bytes")
    return Warehouse(spark, destination)["archive_records"].replace(
        scan_warc_files(files)
    )


def wat_page_extract(
    spark: SparkSession, data_dir: str, domain_text: str = DOMAIN_SUBSTRING
) -> DataFrame:
    """Extract the URL, title and industry of each page whose URL contains ``domain_text``."""
    return extract_distinct_pages(read_wat_records(spark, data_dir), domain_text)


def capped_web_ingest(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    budget: int = 50_000,
    domain_text: str = DOMAIN_SUBSTRING,
) -> DataFrame:
    """Append the first ``budget`` pages, in file order, to the raw web table.

    Reruns, including those with a larger budget, append only pages missing from the table.
    """
    pages = extract_first_pages(
        read_table(spark, data_dir, "wat_records"), budget, domain_text
    )
    rows = pages.withColumn("ingested_at", timestamp_literal(run_time))
    raw_table = Warehouse(spark, destination)["web_companies"]
    return raw_table.append_missing(rows, RECORD_KEY, RECORD_LOADS).drop("ingested_at")


def per_file_capped_ingest(
    spark: SparkSession,
    data_dir: str,
    limit: int = 50,
    domain_text: str = DOMAIN_SUBSTRING,
) -> DataFrame:
    """Return the first ``limit`` pages of each file, so that large files do not dominate the result."""
    pages = extract_distinct_pages(read_wat_records(spark, data_dir), domain_text)
    capped_pages = top_n_per_group(pages, ["wat_path"], ["record_no"], limit, "page_no")
    return capped_pages.withColumn("page_no", col("page_no").cast("bigint"))


def wat_yield_report(
    spark: SparkSession, data_dir: str, domain_text: str = DOMAIN_SUBSTRING
) -> DataFrame:
    """Report per-file counts of duplicate rows, extracted pages and excluded records by reason."""
    outcomes = ("other_type", "bad_payload", "other_domain", "kept")
    outcome = (
        when(~is_page_record(), "other_type")
        .when(~col("is_parsed"), "bad_payload")
        .when(col("url").contains(domain_text), "kept")
        .otherwise("other_domain")
    )
    records = parse_payloads(read_wat_records(spark, data_dir))
    record_counts = records.groupBy(*RECORD_KEY, outcome.alias("outcome")).count()
    return record_counts.groupBy("wat_path").agg(
        count("*").alias("record_count"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        *(count_if(col("outcome") == name).alias(name) for name in outcomes),
    )


def domain_filter_audit(
    spark: SparkSession,
    data_dir: str,
    domain_text: str = DOMAIN_SUBSTRING,
    host_suffix: str = HOST_SUFFIX,
) -> DataFrame:
    """Return the hosts for which the ingestion substring filter and a host suffix filter disagree."""
    records = (
        parse_payloads(read_wat_records(spark, data_dir).filter(is_page_record()))
        .filter(col("url").isNotNull())
        .select(
            *RECORD_KEY,
            host("url").alias("host"),
            col("url").contains(domain_text).alias("loose"),
        )
        .distinct()
    )
    matches_substring = col("loose")
    matches_suffix = col("host").endswith(host_suffix)
    return (
        records.groupBy("host")
        .agg(
            count("*").alias("record_count"),
            count_if(matches_substring & ~matches_suffix).alias("loose_only"),
            count_if(matches_suffix & ~matches_substring).alias("strict_only"),
        )
        .filter("loose_only + strict_only > 0")
    )
