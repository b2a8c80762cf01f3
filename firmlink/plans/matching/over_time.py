"""Temporal matching based on when a page was observed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc

from firmlink.defaults import RUN_TIME
from firmlink.functions.times import written_date
from firmlink.operators.sizing import reusable
from firmlink.operators.skew import skew_join
from firmlink.operators.time_joins import interval_join
from firmlink.plans.maintenance.history import build_register_history
from firmlink.plans.models.staging import (
    NAME,
    WEB_KEY,
    get_latest_per_business,
    filter_valid_web,
)
from firmlink.sources.tables import read_table


def get_web_observations(raw: DataFrame) -> DataFrame:
    """Return the staging key and ``seen_at`` of each valid web row with a non-null load time."""
    timestamped = filter_valid_web(raw).filter(col("ingested_at").isNotNull())
    return timestamped.select(*WEB_KEY, col("ingested_at").alias("seen_at"))


def point_in_time_match(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Match each page observation by name to the business versions valid at that time, with their status."""
    observations = get_web_observations(
        read_table(spark, data_dir, "web_companies")
    ).distinct()
    versions = build_register_history(
        read_table(spark, data_dir, "register_entities"), run_time
    )
    matches = interval_join(
        observations, versions, NAME, "seen_at", "valid_from", "valid_to"
    )
    return matches.select(*observations.columns, "abn", "version_no", "entity_status")


def count_pages_seen_after(observations: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Compute ``page_count`` and ``last_seen_at`` over later days for each name and ``day`` in ``cutoffs``.

    Each page counts on the day it was last seen, so the results are running totals in descending
    date order. Each name's window partition has one row per calendar day, regardless of page count.
    """
    pages = observations.groupBy(*WEB_KEY).agg(F.max("seen_at").alias("seen_at"))
    events = pages.select(NAME, col("seen_at").cast("date").alias("day"), "seen_at")
    daily_stats = (
        events.unionByName(cutoffs, allowMissingColumns=True)
        .groupBy(NAME, "day")
        .agg(
            count("seen_at").alias("pages"),
            F.max("seen_at").alias("latest"),
            bool_or(col("seen_at").isNull()).alias("is_asked"),
        )
    )
    later_days = (
        Window.partitionBy(NAME)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        "page_count": F.sum("pages").over(later_days),
        "last_seen_at": F.max("latest").over(later_days),
    }
    return (
        daily_stats.withColumns(totals)
        .filter("is_asked AND page_count > 0")
        .select(NAME, "day", *totals)
    )


def cancelled_still_online(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return currently cancelled businesses whose name was seen online after the cancellation date."""
    latest = get_latest_per_business(
        read_table(spark, data_dir, "register_entities"), run_time
    )
    cancellation_date = written_date(col("entity_start_date")).alias("day")
    cancelled = reusable(
        latest.filter(col("entity_status") == "CAN").select(
            "abn", NAME, cancellation_date
        )
    )
    observations = get_web_observations(read_table(spark, data_dir, "web_companies"))
    page_counts = count_pages_seen_after(observations, cancelled.drop("abn"))
    return skew_join(page_counts, cancelled, [NAME, "day"]).select(
        "abn", NAME, col("day").alias("cancelled_on"), "page_count", "last_seen_at"
    )
