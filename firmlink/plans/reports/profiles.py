"""Exact matches aggregated by business, host and state."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    lower,
    struct,
)

from firmlink.defaults import DIRECTORY_BUSINESSES, RUN_TIME
from firmlink.operators.sizing import reusable
from firmlink.operators.skew import skew_join
from firmlink.plans.matching.crowds import Crowds, count_businesses
from firmlink.plans.models.dimensions import exact_pairs
from firmlink.plans.models.staging import NAME, Stages
from firmlink.plans.reports.coverage import state_code


def build_company_profiles(stages: Stages) -> DataFrame:
    """Return page and host counts and the most frequent host and industry per exactly matched business."""
    register, web = stages.select(["abn"], ["url_normalized", "host", "industry"])
    name_groups = Crowds.split(register)
    web = web.withColumn("industry", lower("industry"))
    if name_groups.exist:
        web = reusable(web)
    direct_matches = reusable(exact_pairs(name_groups.others, web).drop(NAME))
    group_matches = name_groups.reached(web)

    join_keys = ["crowd", "url_normalized"]
    direct_pages = skew_join(
        direct_matches.drop("industry").distinct(),
        group_matches,
        join_keys,
        "left_anti",
    )
    host_stats = _aggregate_value_counts(
        direct_pages, group_matches, name_groups.members, "host"
    )
    has_industry = col("industry") != ""
    industry_stats = _aggregate_value_counts(
        direct_matches.filter(has_industry),
        group_matches.filter(has_industry),
        name_groups.members,
        "industry",
    )
    return host_stats.toDF("abn", "page_count", "host_count", "main_host").join(
        industry_stats.select("abn", col("main").alias("main_industry")), "abn", "left"
    )


def _aggregate_value_counts(
    direct_matches: DataFrame, group_matches: DataFrame, members: DataFrame, column: str
) -> DataFrame:
    """Return the row count (``rows``), distinct count (``values``) and mode (``main``) of ``column`` per ABN.

    Combines each ABN's direct matches with those of its shared-name group (``crowd``). The mode must
    be either the group's mode or a value from the direct matches. Ties go to the smallest value.
    """

    def build_sort_key(row_count: Column) -> Column:
        return struct((-row_count).alias("rarity"), column)

    group_count = col("shared")
    direct_count = col("count")
    group_value_counts = group_matches.groupBy("crowd", column).agg(
        count("*").alias("shared")
    )
    group_stats = group_value_counts.groupBy("crowd").agg(
        F.sum(group_count).alias("rows"),
        count("*").alias("values"),
        F.min(build_sort_key(group_count)).alias("main"),
    )
    direct_value_counts = skew_join(
        direct_matches.groupBy("abn", "crowd", column).count(),
        group_value_counts,
        ["crowd", column],
        "left",
    )
    partial_stats = direct_value_counts.select(
        "abn",
        direct_count.alias("rows"),
        group_count.isNull().cast("bigint").alias("values"),
        build_sort_key(direct_count + coalesce(group_count, lit(0))).alias("main"),
    ).unionByName(skew_join(members, group_stats, "crowd").drop("crowd"))
    return partial_stats.groupBy("abn").agg(
        F.sum("rows").alias("rows"),
        F.sum("values").alias("values"),
        F.min("main")[column].alias("main"),
    )


def build_host_profiles(
    stages: Stages, directory_businesses: int = DIRECTORY_BUSINESSES
) -> DataFrame:
    """Count each host's pages and titles, and its exactly matched pages and businesses."""
    register, web = stages.select(["abn"], ["url_normalized", "host"]).stored()
    register_names = register.select(NAME, lit(True).alias("is_matched")).distinct()
    page_counts = (
        skew_join(web, register_names, NAME, "left")
        .groupBy("host", "url_normalized")
        .agg(bool_or("is_matched").alias("is_matched"))
        .groupBy("host")
        .agg(
            count("*").alias("page_count"),
            count_if("is_matched").alias("matched_pages"),
        )
    )
    host_titles = web.select(NAME, "host").distinct()
    title_counts = host_titles.groupBy("host").agg(count("*").alias("title_count"))
    business_counts = count_businesses(register, host_titles)
    host_stats = (
        page_counts.join(title_counts, "host")
        .join(business_counts, "host", "left")
        .fillna({"abn_count": 0})
    )
    is_directory = (col("abn_count") >= directory_businesses).alias("is_directory")
    return host_stats.select(
        "host", "page_count", "title_count", "matched_pages", "abn_count", is_directory
    )


def rank_top_industries(stages: Stages, ranks: int = 10) -> DataFrame:
    """Return each state's top industries by number of active matched businesses. Ties share a rank."""
    active_businesses = stages.register.filter(col("entity_status") == "ACT")
    pages_with_industry = stages.web.filter(col("industry") != "")
    industries = pages_with_industry.select(
        NAME, lower("industry").alias("industry")
    ).distinct()
    industry_counts = reusable(
        count_businesses(
            active_businesses.select("abn", NAME, state_code()), industries
        ).drop("abn")
    )
    # Industry is high-cardinality free text, so rank the few distinct business counts instead.
    state_window = Window.partitionBy("entity_state").orderBy(desc("abn_count"))
    preceding_count = F.sum("count").over(
        state_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (coalesce(preceding_count, lit(0)) + 1).cast("int")
    ranked_counts = (
        industry_counts.groupBy("entity_state", "abn_count")
        .count()
        .withColumn("industry_rank", rank)
    )
    top_counts = ranked_counts.filter(col("industry_rank") <= ranks)
    return skew_join(industry_counts, top_counts, ["entity_state", "abn_count"]).select(
        "entity_state", "industry", "abn_count", "industry_rank"
    )


def company_web_profile(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return one record per matched business, with its most frequent host and industry."""
    return build_company_profiles(Stages.read(spark, data_dir, run_time))


def host_profile(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    directory_businesses: int = DIRECTORY_BUSINESSES,
) -> DataFrame:
    """Return one record per web host, flagging directory sites that list many businesses."""
    return build_host_profiles(
        Stages.read(spark, data_dir, run_time), directory_businesses
    )


def top_industries_by_state(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, ranks: int = 10
) -> DataFrame:
    """Report each state's top industries by number of active, exactly matched businesses."""
    return rank_top_industries(Stages.read(spark, data_dir, run_time), ranks)
