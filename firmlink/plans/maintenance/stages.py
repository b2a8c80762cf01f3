"""Persistent staging tables, updated incrementally from unprocessed raw rows."""

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from firmlink.functions.times import timestamp_literal, written_date
from firmlink.operators.dedup import keep_smallest
from firmlink.plans.models.staging import (
    REGISTER_KEY,
    REGISTER_ORDER,
    WEB_KEY,
    WEB_ORDER,
    filter_valid_register,
    filter_valid_web,
)
from firmlink.sinks.ledgers import iter_pending_loads
from firmlink.sinks.tables import KeyedTable, Table, Warehouse
from firmlink.sources.parts import filter_by_parts, part_id
from firmlink.sources.tables import read_table


class PendingBatch(NamedTuple):
    """A batch of valid raw rows, with their keys, that a job has not yet processed."""

    label: str
    register: DataFrame
    web: DataFrame


def deliveries(
    warehouse: Warehouse, job: str, data_dir: str, run_time: datetime
) -> Iterator[PendingBatch]:
    """Yield batches of raw rows added since ``job`` last ran, skipping files it has already processed.

    A batch is committed when the caller requests the next one. If the job stops before then, the
    batch is replayed with the same label. Future-dated registrations are deferred to a later day's run.
    """
    spark = warehouse.spark
    deferred = warehouse[f"{job}_waiting"]
    register, web = (
        read_table(spark, data_dir, name)
        for name in ("register_entities", "web_companies")
    )
    run_date_part = spark.range(1).select(xxhash64(lit(run_time.date())).alias("part"))
    parts = (
        register.select(part_id())
        .union(web.select(part_id()))
        .union(run_date_part)
        .distinct()
    )
    for label, pending_parts in iter_pending_loads(
        parts, warehouse[f"{job}_parts"], deferred
    ):
        businesses = filter_by_parts(register, pending_parts)
        if deferred.exists():
            businesses = businesses.union(deferred.read())
        yield PendingBatch(
            label,
            filter_valid_register(businesses, run_time),
            filter_valid_web(filter_by_parts(web, pending_parts)),
        )
        deferred.replace(
            businesses.filter(
                written_date(col("entity_start_date")) > timestamp_literal(run_time)
            ),
            label,
        )


def get_register_stage(table: Table) -> KeyedTable:
    """Return a staging table that deduplicates valid register rows by key, without cleaning them."""
    return KeyedTable(table, lambda df: keep_smallest(df, REGISTER_KEY, REGISTER_ORDER))


def web_stage(table: Table) -> KeyedTable:
    """Return a staging table that deduplicates valid web rows by key and tracks each key's ``row_count``."""

    def deduplicate(df: DataFrame) -> DataFrame:
        row_count = col("row_count") if "row_count" in df.columns else lit(1)
        return keep_smallest(df, WEB_KEY, WEB_ORDER, row_count=F.sum(row_count))

    return KeyedTable(table, deduplicate)


def refresh_web_stage(warehouse: Warehouse) -> None:
    """Incrementally update ``current_web_stage`` from the warehouse's raw web table."""
    raw = read_table(warehouse.spark, warehouse.root, "web_companies")
    stage = web_stage(warehouse["current_web_stage"])
    ledger = warehouse["current_web_stage_parts"]
    for label, pending_parts in iter_pending_loads(
        raw.select(part_id()).distinct(), ledger, stage.table
    ):
        stage.upsert(filter_valid_web(filter_by_parts(raw, pending_parts)), label)
