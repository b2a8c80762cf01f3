"""One-to-one assignment of websites to businesses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, least, lit, when

from firmlink.defaults import RUN_TIME
from firmlink.operators.block_assignment import assign_with_blocks
from firmlink.operators.sizing import reusable
from firmlink.operators.skew import skew_join
from firmlink.plans.matching.crowds import Crowds
from firmlink.plans.models.dimensions import exact_pairs, find_similar_names
from firmlink.plans.models.staging import NAME, Stages


def assign_sites(stages: Stages) -> DataFrame:
    """Match ``abn`` to ``host`` one-to-one, preferring the lowest name distance, then the most pages.

    Candidate sites for a common name are computed once for the group of businesses with that name. A
    business gets individual candidates only where its other names add a page or lower the distance.
    """
    register, web = stages.select(["abn"], ["url_normalized", "host"])
    register, web = Stages(register, web.filter(col("host") != "")).stored()
    pages = web.withColumnRenamed(NAME, "web_name")
    matched_pages = skew_join(
        pages, find_similar_names(register, web), "web_name", sparse=True
    )
    matched_pages = reusable(
        matched_pages.drop("web_name").withColumnRenamed("register_name", NAME)
    )

    def score_hosts(matches: DataFrame, *group_cols: str) -> DataFrame:
        return matches.groupBy(*group_cols, "host").agg(
            F.min("name_distance").alias("best_distance"),
            (-count_distinct("url_normalized")).alias("minus_pages"),
        )

    name_groups = Crowds.split(register)
    group_matches = name_groups.reached(matched_pages)
    business_matches = exact_pairs(name_groups.others, matched_pages)
    group_candidates = reusable(score_hosts(group_matches, "crowd"))
    if name_groups.exist:
        page_keys = ["crowd", "url_normalized"]
        business_matches = skew_join(
            business_matches,
            group_matches.groupBy(*page_keys).agg(lit(True).alias("is_shared")),
            page_keys,
            "left",
        )
        business_matches = business_matches.withColumn(
            "url_normalized", when(col("is_shared").isNull(), col("url_normalized"))
        )
    group_scores = group_candidates.toDF(
        "crowd", "host", "shared_distance", "minus_shared"
    )
    candidates = skew_join(
        score_hosts(business_matches, "abn", "crowd"),
        group_scores,
        ["crowd", "host"],
        "left",
    )
    candidates = candidates.filter(
        "minus_pages < 0 OR best_distance < shared_distance"
    ).withColumns(
        {
            "best_distance": least("best_distance", "shared_distance"),
            "minus_pages": col("minus_pages") + coalesce("minus_shared", lit(0)),
        }
    )
    order_by = ["best_distance", "minus_pages"]
    assignments = assign_with_blocks(
        candidates, name_groups.members, group_candidates, "abn", "host", order_by
    )
    return assignments.select(
        "abn", "host", "best_distance", (-col("minus_pages")).alias("page_count")
    )


def one_site_per_company(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Assign at most one site per business and one business per site, best matches first."""
    return assign_sites(Stages.read(spark, data_dir, run_time))
