"""Tiered matching that links each page using the highest-priority rule that finds a business."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, levenshtein, lit, nullif, when

from firmlink.defaults import MAX_EDITS, RUN_TIME
from firmlink.functions.text import core_name, normalized
from firmlink.functions.urls import host
from firmlink.operators.sizing import reusable
from firmlink.operators.skew import skew_join
from firmlink.plans.matching.names import join_on_core_name, join_on_host_name
from firmlink.plans.models.dimensions import (
    BUSINESS_COLUMNS,
    PAGE_COLUMNS,
    PAIR_COLUMNS,
    expand_name_pairs,
    find_similar_names,
)
from firmlink.plans.models.staging import NAME, Stages
from firmlink.session import run_concurrently

TITLE_TIERS = ("exact", "core", "likely")


def rank_name_pairs(register: DataFrame, web: DataFrame) -> DataFrame:
    """Return ``register_name, web_name`` pairs with each matching tier's ``TITLE_TIERS`` index as ``rank``."""
    similar_pairs, core_pairs = run_concurrently(
        web.sparkSession,
        lambda: find_similar_names(register, web),
        lambda: join_on_core_name(
            register.select(NAME).distinct(), web.select(NAME).distinct()
        ),
    )
    exact_rank, core_rank, likely_rank = (lit(rank) for rank in range(len(TITLE_TIERS)))
    rank = (
        when(col("name_distance") == 0, exact_rank).otherwise(likely_rank).alias("rank")
    )
    name_columns = ["register_name", "web_name"]
    return similar_pairs.select(*name_columns, rank).union(
        core_pairs.select(*name_columns, core_rank)
    )


def is_title_match(register_name: Column, web_name: Column) -> Column:
    """Return whether :func:`rank_name_pairs` would match these two normalized names."""
    register_core = nullif(core_name(register_name), lit(""))
    is_similar = levenshtein(register_name, web_name, MAX_EDITS) >= 0
    return is_similar | coalesce(register_core == core_name(web_name), lit(False))


def match_by_tier(stages: Stages) -> DataFrame:
    """Return each page's matches in its highest-priority ``tier``: exact, core, likely, then host.

    The first three tiers depend only on the title and are computed on distinct names. Only pages
    with no title match fall back to host matching.
    """
    register, web = stages.select(BUSINESS_COLUMNS, PAGE_COLUMNS).stored()
    ranked_pairs = reusable(rank_name_pairs(register, web))
    best_ranks = ranked_pairs.groupBy("web_name").agg(F.min("rank").alias("rank"))
    name_pairs = skew_join(ranked_pairs, best_ranks, ["web_name", "rank"], "left_semi")
    unmatched = skew_join(
        web, best_ranks.select("web_name").toDF(NAME), NAME, "left_anti"
    )
    title_matches, host_matches = run_concurrently(
        web.sparkSession,
        lambda: expand_name_pairs(register, web, name_pairs),
        lambda: join_on_host_name(
            register, unmatched.drop(NAME).withColumn("host", host(normalized("url")))
        ),
    )
    tier = get(lit(list(TITLE_TIERS)), "rank").alias("tier")
    return title_matches.select(*PAIR_COLUMNS, tier).union(
        host_matches.select(*PAIR_COLUMNS, lit("host"))
    )


def tiered_match(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Match pages to businesses using the highest-priority applicable rule, and report its tier."""
    return match_by_tier(Stages.read(spark, data_dir, run_time))
