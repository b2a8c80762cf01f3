"""Match fan-out from shared names and fuzzy matching. Row pairs are counted, never materialized."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from firmlink.defaults import MAX_EDITS, RUN_TIME
from firmlink.operators.sizing import make_all_reusable, reusable
from firmlink.operators.skew import skew_join
from firmlink.plans.matching.crowds import count_businesses
from firmlink.plans.models.dimensions import (
    get_min_distances,
    expand_name_pairs,
    find_similar_names,
)
from firmlink.plans.models.staging import NAME, Stages
from firmlink.plans.reports.coverage import count_pages_and_hosts_per_title
from firmlink.plans.reports.thresholds import aggregate_per_threshold, sum_where
from firmlink.session import run_concurrently


def find_fanout_names(stages: Stages) -> DataFrame:
    """Return exact-match names with multiple businesses or hosts, and their share of all pairs."""
    business_counts = stages.register.groupBy(NAME).agg(count("*").alias("abn_count"))
    matched_names = reusable(
        business_counts.join(count_pages_and_hosts_per_title(stages.web), NAME)
    )
    pair_counts = matched_names.withColumn(
        "pair_count", col("abn_count") * col("page_count")
    )
    pair_share = col("pair_count") / pair_counts.agg(F.sum("pair_count")).scalar()
    return pair_counts.filter("abn_count > 1 OR host_count > 1").withColumn(
        "pair_share", pair_share
    )


def summarize_matches_by_distance(
    stages: Stages, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Count the pairs, businesses, pages and ambiguous pages at each ``max_distance`` threshold."""
    register, titles = make_all_reusable(
        stages.register.select("abn", NAME),
        stages.web.groupBy(NAME).agg(count("*").alias("pages")),
    )
    name_pairs = reusable(find_similar_names(register, titles, max_edits))
    business_counts = register.groupBy(NAME).agg(count("*").alias("businesses"))
    thresholds = explode(sequence("name_distance", lit(max_edits)))
    pairs_by_threshold = name_pairs.select(
        "register_name", "web_name", thresholds
    ).toDF(NAME, "web_name", "threshold")
    pairs, matched_rows, matched_titles = run_concurrently(
        titles.sparkSession,
        lambda: expand_name_pairs(business_counts, titles, name_pairs),
        lambda: skew_join(
            register, get_min_distances(name_pairs, "register_name"), NAME
        ),
        lambda: count_businesses(register, pairs_by_threshold).join(
            titles.toDF("web_name", "pages"), "web_name"
        ),
    )
    matched_businesses = matched_rows.groupBy("abn").agg(
        F.min("name_distance").alias("name_distance")
    )

    distance = col("name_distance")
    threshold = col("threshold")
    pages = col("pages")
    row_pair_count = col("businesses") * pages
    metric_dfs = [
        aggregate_per_threshold(
            pairs,
            max_edits,
            pair_count=lambda edits: sum_where(distance <= edits, row_pair_count),
        ),
        aggregate_per_threshold(
            matched_businesses,
            max_edits,
            abn_count=lambda edits: count_if(distance <= edits),
        ),
        aggregate_per_threshold(
            matched_titles,
            max_edits,
            page_count=lambda edits: sum_where(threshold == edits, pages),
            ambiguous_pages=lambda edits: sum_where(
                (threshold == edits) & (col("abn_count") > 1), pages
            ),
        ),
    ]
    return reduce(lambda acc, df: acc.join(df, "max_distance"), metric_dfs)


def name_fanout(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report generic and shared names that cause exact-match fan-out, with their share of the dimension."""
    return find_fanout_names(Stages.read(spark, data_dir, run_time))


def match_distance_summary(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Report matched businesses, matched pages and ambiguity at each edit distance threshold."""
    return summarize_matches_by_distance(
        Stages.read(spark, data_dir, run_time), max_edits
    )
