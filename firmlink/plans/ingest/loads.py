"""Idempotent ingestion of landed files into the raw tables: each file is loaded once, even across restarts."""

import logging
from collections import Counter
from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from firmlink.defaults import CRAWL_YEAR, DOMAIN_SUBSTRING, RUN_TIME
from firmlink.functions.times import timestamp_literal
from firmlink.operators.sizing import broadcast_if_small
from firmlink.schemas import RAW_TABLES, REGISTER_FIELDS, WEB_FIELDS
from firmlink.session import run_concurrently
from firmlink.sinks.files import qualify_path
from firmlink.sinks.ledgers import iter_pending_loads
from firmlink.sinks.scratch import materialize, new_scratch_path, scratch_scope
from firmlink.sinks.tables import Table, Warehouse
from firmlink.sources import register_zip
from firmlink.sources.crawls import extract_crawl_ids, listed_files, read_path_lists
from firmlink.sources.landing import Landing
from firmlink.sources.pages import extract_pages
from firmlink.sources.parts import filter_by_parts, part_id
from firmlink.sources.register_documents import land_documents, read_documents
from firmlink.sources.tables import read_table
from firmlink.sources.warc import scan_warc_files

log = logging.getLogger(__name__)

# Load label for the rows that a raw table contained before its first ingestion.
EXISTING_ROWS = "existing"

# Load kind for unzipped documents, which are appended to the raw register table with their ID.
DOCUMENT_LOADS = "documents"

# File names get a much higher broadcast threshold because the other join side holds the file contents.
_MAX_NAME_BYTES = 64 * 2**20


def load_web(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    year: int = CRAWL_YEAR,
    domain_text: str = DOMAIN_SUBSTRING,
) -> Counter:
    """Append pages from landed files that are listed for ``year`` and not yet loaded; return counts."""
    path_lists = read_path_lists(
        landing.path_lists, extract_crawl_ids(landing.crawl_listings, year)
    )
    listed_paths = materialize(listed_files(path_lists).select("wat_path").distinct())
    landed_paths = landing.wat_files.select("wat_path").join(
        listed_paths, "wat_path", "left_semi"
    )
    table = warehouse["web_companies"]
    counts = Counter(listed_files=listed_paths.count(), written_rows=0)
    for label, files in _iter_pending_files(
        landing.wat_files, landed_paths, warehouse["web_files"], table
    ):
        pages = extract_pages(
            scan_warc_files(files.select("wat_path", "file_bytes")), domain_text
        )
        rows = pages.select(
            *WEB_FIELDS, timestamp_literal(run_time).alias("ingested_at")
        )
        counts["written_rows"] += table.append(rows, label).count()
    log.info("Web ingestion: %s", dict(counts))
    return counts


def load_register(
    landing: Landing, warehouse: Warehouse, run_time: datetime
) -> Counter:
    """Append records from archives that have not been loaded yet; return counts."""
    archives = landing.register_archives
    table = warehouse["register_entities"]
    ledger = warehouse["register_files"]
    entry_type = col("entry")
    metric_conditions = {
        "xml_members": entry_type.isin(
            register_zip.XML_MEMBER, register_zip.MALFORMED_MEMBER
        ),
        "malformed_members": entry_type == register_zip.MALFORMED_MEMBER,
        "unreadable_archives": entry_type == register_zip.UNREADABLE_ARCHIVE,
        "records": entry_type == register_zip.RECORD,
    }
    counts = Counter(dict.fromkeys(metric_conditions, 0))
    for label, files in _iter_pending_files(
        archives, archives.select("archive_name"), ledger, table
    ):
        observation = Observation()
        entries = register_zip.scan_register_archives(files).observe(
            observation,
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        records = entries.filter(metric_conditions["records"])
        table.append(
            records.select(
                *REGISTER_FIELDS, timestamp_literal(run_time).alias("ingested_at")
            ),
            label,
        )
        counts.update(observation.get)
    log.info("Register ingestion: %s", dict(counts))
    return counts


def load_documents(
    blocks: DataFrame, warehouse: Warehouse, run_time: datetime
) -> Counter:
    """Land the documents that have not been loaded yet and append their well-formed records; return counts."""
    spark = warehouse.spark
    table = warehouse["register_entities"]
    document_ids = blocks.select("document_id").distinct()
    counts = Counter(documents=0, written_rows=0, malformed_records=0)
    for label, pending_blocks in _iter_pending_files(
        blocks, document_ids, warehouse["loaded_documents"], table, DOCUMENT_LOADS
    ):
        with scratch_scope(spark):
            scratch_dir, observation = new_scratch_path(spark), Observation()
            land_documents(pending_blocks, scratch_dir)
            records = read_documents(spark, scratch_dir).observe(
                observation,
                count_if("is_well_formed").alias("written_rows"),
                count_if(~col("is_well_formed")).alias("malformed_records"),
            )
            rows = records.filter("is_well_formed").withColumn(
                "ingested_at", timestamp_literal(run_time)
            )
            table.append(
                rows.select("document_id", *REGISTER_FIELDS, "ingested_at"), label
            )
        counts.update(
            observation.get,
            documents=warehouse["loaded_documents"].read_load(label).count(),
        )
    log.info("Document ingestion: %s", dict(counts))
    return counts


def adopt_raw_table(warehouse: Warehouse, data_dir: str, name: str) -> None:
    """Seed a warehouse table from the raw table in ``data_dir``, unless it already contains those rows."""
    spark, table = warehouse.spark, warehouse[name]
    source_is_target = table.exists() and qualify_path(spark, data_dir) == qualify_path(
        spark, warehouse.root
    )
    if not source_is_target and EXISTING_ROWS not in table.labels():
        table.append(read_table(spark, data_dir, name), EXISTING_ROWS)


def adopt_raw_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Run :func:`adopt_raw_table` for both sources concurrently."""
    copy_tasks = (
        partial(adopt_raw_table, warehouse, data_dir, name)
        for name in RAW_TABLES.values()
    )
    run_concurrently(warehouse.spark, *copy_tasks)


def _iter_pending_files(
    files: DataFrame,
    requested_keys: DataFrame,
    ledger: Table,
    table: Table,
    kind: str = "files",
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the label and landed files of each pending load, reading file keys before file contents."""
    for label, file_keys in iter_pending_loads(requested_keys, ledger, table, kind):
        file_keys = broadcast_if_small(file_keys, _MAX_NAME_BYTES)
        candidates = files
        if len(files.inputFiles()) > 1:
            matching_parts = files.select(*file_keys.columns, part_id()).join(
                file_keys, file_keys.columns, "left_semi"
            )
            candidates = filter_by_parts(files, matching_parts)
        yield label, candidates.join(file_keys, file_keys.columns, "left_semi")


def ingest_web_archives(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    landing: Landing | None = None,
    year: int = CRAWL_YEAR,
    domain_text: str = DOMAIN_SUBSTRING,
) -> DataFrame:
    """Load pages from the landed archive files for ``year`` into the raw web table; return its rows."""
    warehouse = Warehouse(spark, destination)
    load_web(
        landing or Landing.from_tables(spark, data_dir),
        warehouse,
        run_time,
        year,
        domain_text,
    )
    return warehouse["web_companies"].read().select(*WEB_FIELDS)


def ingest_register_archives(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    landing: Landing | None = None,
) -> DataFrame:
    """Load records from the landed ZIP archives into the raw register table; return its rows."""
    warehouse = Warehouse(spark, destination)
    load_register(landing or Landing.from_tables(spark, data_dir), warehouse, run_time)
    return warehouse["register_entities"].read().select(*REGISTER_FIELDS)


def ingest_register_documents(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load unzipped XML documents of any size into the raw register table; return their rows."""
    warehouse = Warehouse(spark, destination)
    load_documents(
        read_table(spark, data_dir, "register_documents"), warehouse, run_time
    )
    return warehouse["register_entities"].read_loads(DOCUMENT_LOADS).drop("ingested_at")


def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    landing: Landing | None = None,
    year: int = CRAWL_YEAR,
    domain_text: str = DOMAIN_SUBSTRING,
) -> DataFrame:
    """Append both sources' landed files to the raw tables; return row counts before and after.

    The tables are seeded from ``data_dir``. Landed files are also read from there unless
    ``landing`` is provided.
    """
    warehouse = Warehouse(spark, destination)
    landing = landing or Landing.from_tables(spark, data_dir)
    adopt_raw_tables(warehouse, data_dir)
    load_web(landing, warehouse, run_time, year, domain_text)
    load_register(landing, warehouse, run_time)
    web_counts, register_counts = (
        _summarize_row_counts(source, warehouse[name])
        for source, name in RAW_TABLES.items()
    )
    return web_counts.union(register_counts)


def _summarize_row_counts(source: str, table: Table) -> DataFrame:
    existing_count = (
        table.read_load(EXISTING_ROWS).count() if EXISTING_ROWS in table.labels() else 0
    )
    rows_before = lit(existing_count).cast("bigint")
    return table.read().agg(
        lit(source).alias("raw_table"),
        rows_before.alias("rows_before"),
        (count("*") - rows_before).alias("rows_appended"),
        count("*").alias("rows_after"),
    )
