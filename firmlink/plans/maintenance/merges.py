"""Key-based merges of new loads into stored tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from firmlink.defaults import LOAD_CUTOFF, RUN_TIME
from firmlink.functions.times import is_loaded_since
from firmlink.operators.dedup import keep_greatest
from firmlink.operators.ranking import with_row_numbers
from firmlink.plans.models.staging import (
    NAME,
    get_latest_per_business,
    filter_valid_register,
    web_survivors,
)
from firmlink.schemas import REGISTER_FIELDS, WEB_FIELDS
from firmlink.sinks.scratch import materialize
from firmlink.sinks.tables import Table, Warehouse
from firmlink.sources.tables import read_register_records, read_table

_STAGE_KEY = ["url_normalized", "company_name_normalized"]


def merge_web_load(stage: Table, raw: DataFrame, load_no: int) -> None:
    """Append pages missing from the staging table, assigning IDs above its current maximum.

    Existing rows are never rewritten, so an interrupted run leaves them and their IDs intact.
    """
    new_pages = web_survivors(raw).withColumnRenamed(NAME, "company_name_normalized")
    max_id = 0
    if stage.exists():
        existing = stage.read()
        new_pages = new_pages.join(existing, _STAGE_KEY, "left_anti")
        max_id = existing.agg(F.max("auto_id")).first()[0] or 0
    inserts = new_pages.select(*WEB_FIELDS, *_STAGE_KEY, lit(load_no).alias("load_no"))
    stage.append(
        with_row_numbers(inserts, "auto_id", max_id + 1), stage.next_label("merge")
    )


def web_stage_merge(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cutoff: datetime = LOAD_CUTOFF,
) -> DataFrame:
    """Populate ``web_stage`` with rows loaded before ``cutoff``, then merge in the later rows."""
    raw = read_table(spark, data_dir, "web_companies")
    stage = Warehouse(spark, destination)["web_stage"]
    merge_web_load(stage, raw.filter(~is_loaded_since(cutoff)), load_no=1)
    merge_web_load(stage, raw.filter(is_loaded_since(cutoff)), load_no=2)
    return stage.read()


def latest_records(records: DataFrame) -> DataFrame:
    """Return the latest landed record for each ABN, breaking ties by highest ``record_id``."""
    latest = keep_greatest(
        records, ["abn"], ["landed_at", "record_id", *REGISTER_FIELDS]
    )
    return latest.select(*REGISTER_FIELDS, "record_id", "landed_at")


def upsert_register(target: Table, records: DataFrame) -> DataFrame:
    """Upsert valid landed records into ``target`` and return every row with its ``action``.

    A record that landed before the existing row was loaded is marked stale and ignored.
    """
    fields = struct(*REGISTER_FIELDS)
    existing = target.read().select("abn", fields.alias("old"), "ingested_at")
    incoming = latest_records(records).select("abn", fields.alias("new"), "landed_at")
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("landed_at") < col("ingested_at"), "stale")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )

    def resolve_value(new_column: str, old_column: str) -> Column:
        return when(
            col("action").isin("inserted", "updated"), col(new_column)
        ).otherwise(col(old_column))

    merged = materialize(
        existing.join(incoming, "abn", "full")
        .withColumn("action", action)
        .withColumns(
            {
                "row": resolve_value("new", "old"),
                "ingested_at": resolve_value("landed_at", "ingested_at"),
            }
        )
        .select("row.*", "ingested_at", "action")
    )
    target.replace(merged.drop("action"))
    return merged


def register_upsert(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert landed records into ``register_current``, initializing it from the raw register if needed."""
    target = Warehouse(spark, destination)["register_current"]
    if not target.exists():
        latest = get_latest_per_business(
            read_table(spark, data_dir, "register_entities"), run_time
        )
        target.replace(latest.select(*REGISTER_FIELDS, "ingested_at"))
    records = read_register_records(spark, data_dir).filter("is_well_formed")
    return upsert_register(target, filter_valid_register(records, run_time))
