"""Matching of business names against parts of a page title.

Title parts are keyed by the title's hash rather than its full text, so the cost stays linear in
title length, even for very long titles.
"""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    posexplode,
    size,
    split,
    substring_index,
    trim,
)

from firmlink.defaults import MAX_EDITS, RUN_TIME
from firmlink.functions.text import digest, words
from firmlink.operators.dedup import keep_smallest
from firmlink.operators.edit_join import edit_join
from firmlink.operators.sizing import (
    make_all_reusable,
    with_pushdown_barrier,
    reusable,
    repartition_if_small,
)
from firmlink.operators.skew import skew_join
from firmlink.plans.models.dimensions import (
    BUSINESS_COLUMNS,
    PAGE_COLUMNS,
    PAIR_COLUMNS,
    expand_name_pairs,
)
from firmlink.plans.models.staging import NAME, Stages

# Delimiters between the page heading and the site name in a title.
TITLE_SEPARATORS = ("|", ": ", " - ", " \N{EN DASH} ")

# Single-word names produce too many false positives to count as mentions.
MIN_MENTION_WORDS = 2


def match_title_segments(stages: Stages, max_edits: int = MAX_EDITS) -> DataFrame:
    """Match names to title segments within ``max_edits``, keeping each pair's closest segment (first on ties)."""
    register, web = stages.select(BUSINESS_COLUMNS, PAGE_COLUMNS).stored()
    split_title = split(NAME, "|".join(map(re.escape, TITLE_SEPARATORS)))
    segments = reusable(
        _get_distinct_titles(web)
        .select("web_name", posexplode(split_title).alias("place", "piece"))
        .select(
            "web_name",
            (col("place") + 1).alias("segment_no"),
            trim("piece").alias("piece"),
        )
        .filter(col("piece") != "")
    )
    similar_pairs = edit_join(
        register.select(NAME).toDF("register_name"), segments.select("piece"), max_edits
    )
    candidates = skew_join(segments, similar_pairs, "piece", sparse=True)
    best_matches = keep_smallest(
        candidates, ["register_name", "web_name"], ["name_distance", "segment_no"]
    )
    return _expand_title_pairs(register, web, best_matches).select(
        *PAIR_COLUMNS, "segment_no", "name_distance"
    )


def match_title_mentions(stages: Stages) -> DataFrame:
    """Match names that appear as consecutive words in a title, with the position of the first occurrence.

    Wherever a title contains a name's prefix, one word n-gram is generated per distinct length of
    the names with that prefix. A common prefix ("the trustee") therefore produces a few n-grams
    rather than one candidate pair per name.
    """
    register, web = stages.select(BUSINESS_COLUMNS, PAGE_COLUMNS)
    tokenized = with_pushdown_barrier(register, "words", words(NAME)).filter(
        size("words") >= MIN_MENTION_WORDS
    )
    phrase_columns = {NAME: concat_ws(" ", "words"), "span": size("words")}
    register, web = Stages(
        tokenized.withColumns(phrase_columns).drop("words"), web
    ).stored()
    prefix = substring_index(NAME, " ", MIN_MENTION_WORDS).alias("opening")
    titles, name_prefixes = make_all_reusable(
        _get_distinct_titles(web).select("web_name", words(NAME).alias("words")),
        register.select(prefix, "span").distinct(),
    )

    def extract_ngram(length: int | str) -> Column:
        return concat_ws(" ", F.slice("words", "word_no", length))

    positions = titles.withColumn(
        "word_no", explode(expr("sequence(1, greatest(size(words), 1))"))
    )
    title_ngrams = positions.select(
        "web_name", "word_no", extract_ngram(MIN_MENTION_WORDS).alias("opening")
    )
    prefix_matches = skew_join(title_ngrams, name_prefixes, "opening").drop("opening")
    mentions = (
        skew_join(titles, prefix_matches, "web_name")
        .groupBy(extract_ngram("span").alias("register_name"), "web_name")
        .agg(F.min("word_no").alias("first_word_no"))
    )
    return _expand_title_pairs(register.drop("span"), web, mentions).select(
        *PAIR_COLUMNS, "first_word_no"
    )


def _get_distinct_titles(web: DataFrame) -> DataFrame:
    return repartition_if_small(
        web.select(NAME).distinct(), is_shuffled=True
    ).withColumn("web_name", digest(NAME))


def _expand_title_pairs(
    register: DataFrame, web: DataFrame, name_pairs: DataFrame
) -> DataFrame:
    return expand_name_pairs(register, web.withColumn(NAME, digest(NAME)), name_pairs)


def title_segment_match(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Find likely matches within compound titles, such as a heading followed by the company name."""
    return match_title_segments(Stages.read(spark, data_dir, run_time), max_edits)


def name_in_title_match(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find registered names of two or more words that appear anywhere in a page title."""
    return match_title_mentions(Stages.read(spark, data_dir, run_time))
