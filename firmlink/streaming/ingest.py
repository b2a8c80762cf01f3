"""Streaming ingestion of WAT files, register records and raw web rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from firmlink.defaults import DOMAIN_SUBSTRING, RUN_TIME
from firmlink.functions.rules import failed_rules, register_rules
from firmlink.plans.ingest.loads import adopt_raw_table
from firmlink.plans.ingest.pages import load_pages_in_batches
from firmlink.plans.maintenance.merges import latest_records
from firmlink.plans.maintenance.stages import refresh_web_stage, web_stage
from firmlink.plans.models.staging import NAME, clean_web, filter_valid_web
from firmlink.schemas import REGISTER_FIELDS, WEB_FIELDS
from firmlink.sinks.scratch import materialize
from firmlink.sinks.tables import KeyedTable, Warehouse
from firmlink.sources.pages import extract_pages
from firmlink.sources.register_xml import parse_register_xml
from firmlink.sources.tables import read_wat_records
from firmlink.sources.warc import scan_warc_files
from firmlink.streaming.arrivals import DEFAULT_NUM_BATCHES, stream_table
from firmlink.streaming.batches import BATCH_LOADS, start_foreach_batch


def start_wat_ingest(
    files_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    domain_substring: str = DOMAIN_SUBSTRING,
) -> StreamingQuery:
    """Extract pages from incoming WAT files and append them to the raw web table."""
    pages_df = extract_pages(scan_warc_files(files_df), domain_substring).select(
        "wat_path", *WEB_FIELDS, col("landed_at").alias("ingested_at")
    )
    table = warehouse["web_companies"]
    return start_foreach_batch(pages_df, table.append, table, interval)


def latest_details(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the most recently landed valid record for each business."""
    return KeyedTable(warehouse["latest_details"], latest_records)


def start_register_upsert(
    records_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert valid incoming records into ``latest_details`` and append invalid ones to ``rejected_records``."""
    details_table = latest_details(warehouse)
    rejection_reason = when(
        col("is_well_formed"), failed_rules(register_rules(run_time))
    )
    is_rejected = col("failed_rules") != ""
    validated_df = (
        parse_register_xml(records_df)
        .withColumn("failed_rules", rejection_reason.otherwise("is_well_formed"))
        .withColumn("xml_text", when(is_rejected, col("xml_text")))
        .select(*records_df.columns, *REGISTER_FIELDS, "failed_rules")
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df, warehouse.spark)
        warehouse["rejected_records"].append(
            batch_df.filter(is_rejected).drop(*REGISTER_FIELDS), label
        )
        details_table.upsert(batch_df.filter(~is_rejected), label)

    return start_foreach_batch(validated_df, write_batch, details_table.table, interval)


def page_sightings(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding each staged page's row count and first-seen and last-seen timestamps."""

    def aggregate_sightings(df: DataFrame) -> DataFrame:
        return df.groupBy("url_normalized", "company_name_normalized").agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )

    return KeyedTable(warehouse["page_sightings"], aggregate_sightings)


def start_web_stage(
    raw_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Validate incoming web rows and aggregate them into ``page_sightings``."""
    sightings_df = filter_valid_web(raw_df).select(
        "url_normalized",
        col(NAME).alias("company_name_normalized"),
        lit(1).alias("row_count"),
        col("ingested_at").alias("first_seen_at"),
        col("ingested_at").alias("last_seen_at"),
    )
    sightings_table = page_sightings(warehouse)
    return start_foreach_batch(
        sightings_df, sightings_table.upsert, sightings_table.table, interval
    )


def stream_wat_ingest(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Append the pages of each WAT file as it lands, processing every file exactly once across restarts."""
    warehouse = Warehouse(spark, destination)
    files_df = stream_table(data_dir, "wat_files", warehouse, batches)
    start_wat_ingest(files_df, warehouse).awaitTermination()
    return warehouse["web_companies"].read_loads(BATCH_LOADS)


def stream_register_upsert(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert the latest valid record for each business from a stream, regardless of arrival order."""
    warehouse = Warehouse(spark, destination)
    records_df = stream_table(data_dir, "register_records", warehouse, batches)
    start_register_upsert(records_df, warehouse, run_time).awaitTermination()
    return latest_details(warehouse).compact()


def stream_web_stage(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Aggregate a stream to one row per valid page and title, with first-seen and last-seen timestamps."""
    warehouse = Warehouse(spark, destination)
    raw_df = stream_table(data_dir, "web_companies", warehouse, batches)
    start_web_stage(raw_df, warehouse).awaitTermination()
    return page_sightings(warehouse).compact()


def incremental_ingest_to_stage(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    pages_per_run: int = 50_000,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest WAT files and unpacked records into the raw web table and refresh its staging table.

    Records are loaded in runs of ``pages_per_run`` pages. After each loader, staging processes only
    the new raw rows. Returns each staged page with its count of valid raw rows.
    """
    warehouse = Warehouse(spark, destination)
    adopt_raw_table(warehouse, data_dir, "web_companies")
    start_wat_ingest(
        stream_table(data_dir, "wat_files", warehouse, batches), warehouse
    ).awaitTermination()
    refresh_web_stage(warehouse)
    load_pages_in_batches(
        read_wat_records(spark, data_dir), warehouse["web_companies"], pages_per_run
    )
    refresh_web_stage(warehouse)
    return clean_web(web_stage(warehouse["current_web_stage"]).read()).select(
        *WEB_FIELDS,
        "url_normalized",
        col(NAME).alias("company_name_normalized"),
        "row_count",
    )
