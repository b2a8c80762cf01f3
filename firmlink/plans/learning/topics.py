"""Topic clustering for free-text industry descriptions.

A single description is too short to show word co-occurrence, but a site's descriptions all
cover the same industry. Sites are therefore clustered by their words, and each description is
then assigned to the nearest cluster.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from firmlink.functions.text import has_text, extract_alpha_tokens, normalized
from firmlink.functions.urls import host
from firmlink.operators.ranking import top_n_per_group
from firmlink.operators.sizing import make_all_reusable, repartition_if_small
from firmlink.operators.skew import skew_join
from firmlink.sinks.scratch import materialize
from firmlink.sources.tables import read_table

# State and territory codes are stop words because they indicate location rather than industry.
STATE_CODES = ("act", "nsw", "nt", "qld", "sa", "tas", "vic", "wa")

# Fallback topic for descriptions with no informative words.
DEFAULT_TOPIC = "other"

# Hash features allocated per vocabulary word; the total is capped to bound centroid size.
_FEATURES_PER_WORD = 64
_MAX_FEATURES = 2**16

# Minimum ratio of observed to expected within-site recurrence for a word to be informative.
_MIN_RECURRENCE = 1.5

# Clusters whose centroids have at least this cosine similarity are merged as the same industry.
_TOPIC_MERGE_THRESHOLD = 0.4

# Over-cluster so that small industries get their own cluster even when large ones span several.
_CLUSTERS_PER_TOPIC = 3

# Cap on a site's weight (its informative word count), so that no directory site outweighs an industry.
_FULL_WEIGHT = 8

_WORDS_PER_TOPIC_NAME = 3
_SEED = 7


def select_informative_words(
    site_words: DataFrame, site_sizes: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return each ``word`` concentrated on particular sites, excluding generic terms such as "friendly"."""
    occurrences = col("uses")
    other_description_count = col("size") - 1
    within_site_stats = (
        skew_join(site_words, site_sizes, "host")
        .groupBy("word")
        .agg(
            count("*").alias("sites"),
            F.sum(when(other_description_count > 0, occurrences).otherwise(0)).alias(
                "chances"
            ),
            F.sum(
                (occurrences - 1)
                / greatest(other_description_count, lit(1))
                * occurrences
            ).alias("repeats"),
        )
    )
    # Expected recurrence is based on how often sites use a different description containing the word.
    background_count = expr("sum(sites) - sum(power(sites, 2)) / sum(sites)").alias(
        "in_others"
    )
    corpus_stats = (
        descriptions.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(background_count)
    )
    expected_repeats = (
        col("in_others") / descriptions.agg(F.sum("sites")).scalar() * col("chances")
    )
    # Smooth the ratio so that words with no opportunity to recur still pass the threshold.
    recurrence_ratio = (col("repeats") + 2) / (expected_repeats + 1)
    return (
        within_site_stats.join(corpus_stats, "word")
        .filter(recurrence_ratio >= _MIN_RECURRENCE)
        .select("word")
    )


def assign_description_topics(raw_df: DataFrame, themes: int = 20) -> DataFrame:
    """Return each distinct normalized ``industry`` with its ``row_count``, ``theme_id`` and ``theme``.

    Up to ``themes`` topics are named after their top words. Descriptions with no informative words get topic 0.
    """
    host_col = coalesce(host("url"), lit("")).alias("host")
    grouped_descriptions = raw_df.filter(has_text("industry")).groupBy(
        host_col, normalized("industry").alias("industry")
    )
    site_descriptions = materialize(grouped_descriptions.count())
    descriptions, site_words = make_all_reusable(
        site_descriptions.groupBy("industry")
        .agg(F.sum("count").alias("row_count"), count("*").alias("sites"))
        .withColumn("words", _words()),
        repartition_if_small(site_descriptions)
        .select("host", explode(_words()).alias("word"))
        .filter(
            ~col("word").isin(
                *StopWordsRemover.loadDefaultStopWords("english"), *STATE_CODES
            )
        )
        .groupBy("host", "word")
        .agg(count("*").alias("uses")),
    )
    site_sizes = site_descriptions.groupBy("host").agg(count("*").alias("size"))
    vocabulary = materialize(
        select_informative_words(site_words, site_sizes, descriptions)
    )
    description_counts = descriptions.select("industry", "row_count")
    if not (vocabulary_size := vocabulary.count()):
        return description_counts.withColumns(
            {"theme_id": lit(0), "theme": lit(DEFAULT_TOPIC)}
        )

    num_features = min(vocabulary_size * _FEATURES_PER_WORD, _MAX_FEATURES)
    hasher = HashingTF(
        numFeatures=num_features, binary=True, inputCol="slots", outputCol="features"
    )
    # Collect hash buckets to keep the set small, even for a site with a third of the vocabulary.
    hash_buckets = collect_set(pmod(xxhash64("word"), lit(16 * _MAX_FEATURES))).alias(
        "slots"
    )
    site_words = materialize(skew_join(site_words, vocabulary, "word", "left_semi"))
    sites = materialize(site_words.groupBy("host").agg(hash_buckets))
    # Sites with more words give a stronger co-occurrence signal, so they get a higher weight.
    weighted_sites = sites.withColumn("weight", least(size("slots"), lit(_FULL_WEIGHT)))
    kmeans = KMeans(
        k=themes * _CLUSTERS_PER_TOPIC,
        seed=_SEED,
        distanceMeasure="cosine",
        weightCol="weight",
    )
    model = kmeans.fit(hasher.transform(weighted_sites))
    topic_id = (
        get(
            lit(_merge_clusters(np.array(model.clusterCenters()), themes)), "prediction"
        )
        + 1
    )

    def predict_topics(df: DataFrame, key_col: str) -> DataFrame:
        return model.transform(hasher.transform(df)).select(
            key_col, topic_id.alias("theme_id")
        )

    topic_names = _build_topic_names(
        skew_join(site_words, predict_topics(sites, "host"), "host", "left")
    )
    description_words = descriptions.select("industry", explode("words").alias("word"))
    description_buckets = (
        skew_join(description_words, vocabulary, "word", "left_semi")
        .groupBy("industry")
        .agg(hash_buckets)
    )
    assignments = description_counts.join(
        predict_topics(description_buckets, "industry"), "industry", "left"
    )
    named_assignments = skew_join(assignments, topic_names, "theme_id", "left").fillna(
        {"theme_id": 0, "theme": DEFAULT_TOPIC}
    )
    return named_assignments.select(*description_counts.columns, "theme_id", "theme")


def _words() -> Column:
    return array_distinct(extract_alpha_tokens("industry"))


def _merge_clusters(centroids: np.ndarray, max_topics: int) -> list[int]:
    """Map clusters to zero-based topics, merging the closest pair while it is similar or ``max_topics`` is exceeded."""
    dot_products = centroids @ centroids.T
    cluster_to_topic = np.arange(len(centroids))
    while True:
        topic_ids, cluster_to_topic = np.unique(cluster_to_topic, return_inverse=True)
        membership = np.eye(len(topic_ids))[cluster_to_topic]
        topic_dot_products = membership.T @ dot_products @ membership
        similarities = topic_dot_products / np.sqrt(
            np.outer(topic_dot_products.diagonal(), topic_dot_products.diagonal())
        ) - 2 * np.eye(len(topic_ids))
        if len(topic_ids) <= max_topics and similarities.max() < _TOPIC_MERGE_THRESHOLD:
            return cluster_to_topic.tolist()
        target_topic, source_topic = np.unravel_index(
            similarities.argmax(), similarities.shape
        )
        cluster_to_topic[cluster_to_topic == source_topic] = target_topic


def _build_topic_names(site_words: DataFrame) -> DataFrame:
    """Build a ``theme`` name for each ``theme_id`` from the words used by the most sites in that topic."""
    word_frequencies = site_words.groupBy("theme_id", "word").agg(
        (-count("*")).alias("minus_sites")
    )
    top_words = top_n_per_group(
        word_frequencies,
        ["theme_id"],
        ["minus_sites", "word"],
        _WORDS_PER_TOPIC_NAME,
        "place",
    )
    ordered_words = sort_array(collect_list(struct("place", "word")))["word"]
    return materialize(
        top_words.groupBy("theme_id").agg(
            array_join(ordered_words, ", ").alias("theme")
        )
    )


def industry_topics(spark: SparkSession, data_dir: str, themes: int = 20) -> DataFrame:
    """Cluster the industry descriptions of all raw web rows into named topics."""
    return assign_description_topics(
        read_table(spark, data_dir, "web_companies"), themes
    )
