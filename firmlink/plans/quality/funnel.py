"""Row counts at each pipeline step, from the raw tables to the matches."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from firmlink.defaults import RUN_TIME
from firmlink.operators.sizing import make_all_reusable, reusable
from firmlink.plans.models.dimensions import get_min_distances, find_similar_names
from firmlink.plans.models.staging import (
    NAME,
    REGISTER_KEY,
    WEB_KEY,
    filter_valid_register,
    filter_valid_web,
)
from firmlink.plans.quality.audits import union_by_source
from firmlink.sources.tables import read_table


def stage_funnel(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the raw, valid, staged, likely-match and exact-match rows per source.

    Matching depends only on the name, so rows are counted per name without materializing
    any row pairs.
    """
    raw_register = read_table(spark, data_dir, "register_entities")
    raw_web = read_table(spark, data_dir, "web_companies")
    register_counts, web_counts = make_all_reusable(
        _count_rows_per_name(
            filter_valid_register(raw_register, run_time), REGISTER_KEY
        ),
        _count_rows_per_name(filter_valid_web(raw_web), WEB_KEY),
    )
    name_pairs = reusable(find_similar_names(register_counts, web_counts))
    return union_by_source(
        _build_funnel(raw_web, web_counts, get_min_distances(name_pairs, "web_name")),
        _build_funnel(
            raw_register,
            register_counts,
            get_min_distances(name_pairs, "register_name"),
        ),
    )


def _count_rows_per_name(valid: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    counts_per_key = valid.groupBy(*key_columns).count()
    return counts_per_key.groupBy(NAME).agg(
        F.sum("count").alias("valid"), count("*").alias("staged")
    )


def _build_funnel(
    raw: DataFrame, name_counts: DataFrame, min_distances: DataFrame
) -> DataFrame:
    staged_count = col("staged")
    distance = col("name_distance")
    counts = name_counts.join(min_distances, NAME, "left").agg(
        F.sum("valid").alias("valid_rows"),
        F.sum(staged_count).alias("staged_rows"),
        F.sum(when(distance.isNotNull(), staged_count)).alias("likely_rows"),
        F.sum(when(distance == 0, staged_count)).alias("exact_rows"),
    )
    return counts.fillna(0).select(
        raw.groupBy().count().scalar().alias("raw_rows"), "*"
    )
