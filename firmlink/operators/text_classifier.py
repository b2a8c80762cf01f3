"""Naive Bayes text classification. The model is a DataFrame, so it can be arbitrarily large."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    to_json,
)

from firmlink.functions.text import digest
from firmlink.operators.sizing import make_all_reusable, reusable
from firmlink.operators.skew import skew_join
from firmlink.sinks.scratch import materialize

# Additive smoothing: the pseudocount added to every (word, label) pair.
SMOOTHING = 0.1


def train_naive_bayes(train_df: DataFrame, words_col: str, label_col: str) -> DataFrame:
    """Train a model with one row of three log-space terms per observed (``word``, ``label``) pair.

    An input with n known words scores ``prior + n * unseen`` for a label, plus the ``gain`` of each word
    observed with that label, so unobserved pairs need no rows. ``is_first`` flags one row per word.
    """
    occurrences = train_df.select(
        explode(array_distinct(words_col)).alias("word"), col(label_col).alias("label")
    )
    counts, priors = make_all_reusable(
        occurrences.groupBy("word", "label").count(),
        train_df.groupBy(col(label_col).alias("label")).agg(
            log(count("*")).alias("prior")
        ),
    )
    vocab_size = counts.select("word").distinct().count()
    unseen_log_prob = log(SMOOTHING / (F.sum("count") + SMOOTHING * vocab_size))
    label_stats = (
        counts.groupBy("label")
        .agg(unseen_log_prob.alias("unseen"))
        .join(priors, "label")
    )
    is_first = col("label") == F.min("label").over(Window.partitionBy("word"))
    gain = log1p(col("count") / SMOOTHING)
    gains = counts.select(
        "word", "label", gain.alias("gain"), is_first.alias("is_first")
    )
    return materialize(skew_join(gains, label_stats, "label", "left"))


def classify(
    df: DataFrame,
    train_df: DataFrame,
    words_col: str,
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    """Train on ``train_df`` and add ``prediction_col`` to ``df``, based on the array ``words_col``.

    Predicts the most likely label that shares a word with the row, falling back to the most frequent
    label. The prediction is null only if ``train_df`` is empty. Each distinct bag of words is scored once.
    """
    bag_of_words = sort_array(array_distinct(words_col))
    df = reusable(df).withColumn("_bag", digest(to_json(bag_of_words)))
    exploded_words = (
        df.select("_bag", bag_of_words.alias("words"))
        .distinct()
        .select("_bag", explode("words").alias("word"))
    )

    score_terms = skew_join(
        exploded_words, train_naive_bayes(train_df, words_col, label_col), "word"
    ).groupBy("_bag", "label")
    score_terms = score_terms.agg(
        F.max("prior").alias("prior"),
        F.max("unseen").alias("unseen"),
        F.sum("gain").alias("gain"),
        count_if("is_first").alias("known"),
    )
    candidates = score_terms.groupBy("_bag").agg(
        F.sum("known").alias("known"),
        collect_list(struct("label", "prior", "unseen", "gain")).alias("labels"),
    )
    # Round scores so that floating-point summation order cannot decide a tie.
    argmax_expr = "array_min(transform(labels, l -> (-round(l.prior + known * l.unseen + l.gain, 9), l.label AS label)))"
    predictions = candidates.select(
        "_bag", expr(argmax_expr)["label"].alias(prediction_col)
    )

    most_frequent_label = (
        train_df.groupBy(label_col)
        .count()
        .agg(F.min(struct(-col("count"), label_col))[label_col])
        .first()[0]
    )
    labelled = skew_join(df, predictions, "_bag", "left").drop("_bag")
    return labelled.withColumn(
        prediction_col, coalesce(prediction_col, lit(most_frequent_label))
    )
