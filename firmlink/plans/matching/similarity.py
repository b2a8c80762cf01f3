"""Fuzzy name matching by word or trigram similarity, and near-duplicate detection in the register."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmlink.defaults import MAX_EDITS, RUN_TIME
from firmlink.functions.text import trigrams, words
from firmlink.operators.overlap_join import cosine_join, jaccard_join
from firmlink.operators.sizing import reusable
from firmlink.plans.models.dimensions import likely_pairs, select_normalized_names
from firmlink.plans.models.staging import NAME, Stages


def weighted_word_match(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    threshold: float = 0.8,
) -> DataFrame:
    """Match register names to titles by cosine similarity, weighting words by rarity and ignoring order."""
    return cosine_join(
        *select_normalized_names(*Stages.read(spark, data_dir, run_time)),
        words,
        threshold,
    )


def trigram_match(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    threshold: float = 0.8,
) -> DataFrame:
    """Match register names to titles by trigram Jaccard similarity, regardless of edit distance."""
    return jaccard_join(
        *select_normalized_names(*Stages.read(spark, data_dir, run_time)),
        trigrams,
        threshold,
    )


def find_near_duplicates(register: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Self-join the register to find different ABNs with similar names, keeping ``abn_a < abn_b``."""
    businesses = reusable(
        register.select(NAME, "abn", "entity_name", "entity_postcode")
    )
    left, right = (
        businesses.toDF(NAME, f"abn_{side}", f"name_{side}", f"postcode_{side}")
        for side in "ab"
    )
    same_postcode = (col("postcode_a") == col("postcode_b")).alias("same_postcode")
    pairs = likely_pairs(left, right, max_edits).filter("abn_a < abn_b")
    return pairs.select(
        "abn_a", "name_a", "abn_b", "name_b", "name_distance", same_postcode
    )


def register_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Return pairs of businesses with identical or near-identical names, which cause ambiguous matches."""
    return find_near_duplicates(
        Stages.read(spark, data_dir, run_time).register, max_edits
    )
