"""Selection of the best-matching registered business for each page."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from firmlink.defaults import MAX_EDITS, RUN_TIME
from firmlink.operators.dedup import keep_smallest
from firmlink.operators.skew import skew_join
from firmlink.plans.matching.crowds import count_businesses
from firmlink.plans.models.dimensions import PAGE_COLUMNS, find_similar_names
from firmlink.plans.models.staging import NAME, Stages


def find_best_matches(stages: Stages, max_edits: int = MAX_EDITS) -> DataFrame:
    """Classify each page as matched, ambiguous or unmatched. Ties are reported as ambiguous."""
    register, web = stages.select(["abn"], PAGE_COLUMNS).stored()
    name_pairs = find_similar_names(register, web, max_edits).toDF(
        NAME, "web_name", "best_distance"
    )
    candidates = count_businesses(register, name_pairs).withColumnRenamed(
        "web_name", NAME
    )
    best_per_title = keep_smallest(
        candidates, [NAME], ["best_distance", "abn_count", "abn"]
    )
    candidate_count = coalesce("abn_count", lit(0))
    outcome = (
        when(candidate_count == 0, "unmatched")
        .when(candidate_count == 1, "matched")
        .otherwise("ambiguous")
    )
    return skew_join(web, best_per_title, NAME, "left").select(
        *PAGE_COLUMNS,
        outcome.alias("outcome"),
        when(candidate_count == 1, col("abn")).alias("abn"),
        "best_distance",
        candidate_count.alias("candidate_count"),
    )


def best_match_per_page(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Return each staged page with its closest business by edit distance, or the reason it has none."""
    return find_best_matches(Stages.read(spark, data_dir, run_time), max_edits)
