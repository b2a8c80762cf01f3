"""Matching on name variants: core names, host names and trading names."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lower,
    transform,
)

from firmlink.defaults import RUN_TIME
from firmlink.functions.rules import is_business_number
from firmlink.functions.text import compact_name, core_name, stripped
from firmlink.functions.urls import host_label
from firmlink.operators.sizing import with_pushdown_barrier
from firmlink.operators.skew import skew_join
from firmlink.plans.models.dimensions import (
    BUSINESS_COLUMNS,
    PAGE_COLUMNS,
    PAIR_COLUMNS,
)
from firmlink.plans.models.staging import NAME, Stages, web_survivors
from firmlink.sources.tables import read_register_records, read_table


def with_join_key(df: DataFrame, column_name: str, key: Column) -> DataFrame:
    """Add the join key ``key`` as ``column_name`` and drop rows where it is null or empty."""
    return with_pushdown_barrier(df, column_name, key).filter(col(column_name) != "")


def join_on_core_name(register: DataFrame, web: DataFrame) -> DataFrame:
    """Join register and web rows on non-empty ``core_name``."""
    businesses, pages = (
        with_join_key(df, "core_name", core_name(NAME)) for df in (register, web)
    )
    return skew_join(
        pages.withColumnRenamed(NAME, "web_name"),
        businesses.withColumnRenamed(NAME, "register_name"),
        "core_name",
        sparse=True,
    )


def join_on_host_name(register: DataFrame, sites: DataFrame) -> DataFrame:
    """Join register rows to sites whose ``host`` label equals their compacted core name."""
    businesses = with_join_key(register, "label", compact_name(NAME)).drop(NAME)
    pages = with_join_key(sites, "label", host_label("host"))
    return skew_join(pages, businesses, "label", sparse=True).drop("label")


def other_names(records: DataFrame) -> DataFrame:
    """Return the ``record_count`` of parsed records for each ``abn`` and lowercased ``other_name``."""
    names = array_distinct(transform("other_names", lambda name: lower(stripped(name))))
    return (
        records.filter(col("is_well_formed") & is_business_number(col("abn")))
        .select("abn", explode(names).alias("other_name"))
        .filter(col("other_name") != "")
        .groupBy("abn", "other_name")
        .agg(count("*").alias("record_count"))
    )


def core_name_match(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Match businesses to pages by name, ignoring punctuation and legal-form words."""
    stages = Stages.read(spark, data_dir, run_time).select(
        BUSINESS_COLUMNS, PAGE_COLUMNS
    )
    return join_on_core_name(*stages).select(*PAIR_COLUMNS, "core_name")


def host_name_match(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Match business names to site host names, ignoring page titles."""
    register, web = Stages.read(spark, data_dir, run_time).select(
        BUSINESS_COLUMNS, ["host", "url_normalized"]
    )
    sites = web.groupBy("host").agg(
        count_distinct("url_normalized").alias("page_count")
    )
    return join_on_host_name(register, sites).select(
        *BUSINESS_COLUMNS, "host", "page_count"
    )


def other_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match businesses, including sole traders, to pages by trading name."""
    web = web_survivors(read_table(spark, data_dir, "web_companies"))
    pages = web.select(col(NAME).alias("other_name"), "url")
    pairs = skew_join(
        pages, other_names(read_register_records(spark, data_dir)), "other_name"
    )
    return pairs.select("abn", "other_name", "url", "record_count")
