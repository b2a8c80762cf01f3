"""Supervised match scoring trained on manual review labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmlink.defaults import RUN_TIME, TRAINING_CUTOFF
from firmlink.functions.text import normalized
from firmlink.functions.times import timestamp_literal
from firmlink.operators.logistic import LogisticModel
from firmlink.operators.sizing import repartition_if_small
from firmlink.operators.skew import skew_join
from firmlink.plans.learning.evidence import (
    build_context_features,
    materialize_context_stages,
    build_pair_features,
    with_context,
    with_comparison_columns,
)
from firmlink.plans.models.dimensions import PAGE_COLUMNS, PAIR_COLUMNS, likely_pairs
from firmlink.plans.models.staging import NAME, REGISTER_KEY, Stages
from firmlink.sinks.scratch import materialize
from firmlink.sinks.tables import Warehouse
from firmlink.sources.tables import read_table


def get_labels_before(reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the pairs labelled before ``cutoff``, retaining duplicate and conflicting labels."""
    is_training_label = (col("reviewed_at") < timestamp_literal(cutoff)) & col(
        "is_match"
    ).isNotNull()
    return repartition_if_small(
        reviews.filter(is_training_label).select(*PAIR_COLUMNS, "is_match")
    )


def build_pairs_with_context(stages: Stages, labels: DataFrame) -> DataFrame:
    """Union candidate pairs (with ``name_distance``) and labelled pairs (with ``is_match``), then add context.

    Both sets are enriched by the same joins.
    """
    stages = materialize_context_stages(stages)
    register, web = stages
    candidates = likely_pairs(register, web.select(NAME, *PAGE_COLUMNS)).drop(
        "register_name", "web_name"
    )
    labelled_pairs = labels.withColumn(NAME, normalized("entity_name"))
    train_df = skew_join(
        labelled_pairs, register.drop("entity_name"), REGISTER_KEY, "left"
    ).drop(NAME)
    return with_context(
        candidates.unionByName(train_df, allowMissingColumns=True), stages
    )


def with_prediction(
    pairs: DataFrame, model: LogisticModel, *output_columns: str
) -> DataFrame:
    """Select ``output_columns`` and add ``match_probability`` and ``predicted_match``."""
    scored_pairs = pairs.select(
        *output_columns, model.probability().alias("match_probability")
    )
    return scored_pairs.withColumn("predicted_match", col("match_probability") >= 0.5)


def match_model_holdout(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a page-to-business match model on labels before ``cutoff`` and score the holdout set.

    Features use only the two names and the URL. The model is saved to ``match_model``, then
    reloaded and applied to all reviews at or after ``cutoff``.
    """
    reviews = read_table(spark, data_dir, "match_reviews")
    features = build_pair_features()
    train_df = with_comparison_columns(get_labels_before(reviews, cutoff)).withColumns(
        features
    )
    holdout_df = with_comparison_columns(
        repartition_if_small(
            reviews.filter(col("reviewed_at") >= timestamp_literal(cutoff))
        )
    )
    table = Warehouse(spark, destination)["match_model"]
    LogisticModel.fit(train_df, list(features), "is_match").save(table)
    return with_prediction(
        holdout_df.withColumns(features),
        LogisticModel.load(table),
        "review_id",
        "is_match",
    )


def likely_match_scores(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Score every likely match to distinguish true matches from similar names and generic titles.

    The model combines pair features with title frequency and site location features.
    It is trained on labels before ``cutoff`` and saved to ``likely_match_model``.
    """
    labels = get_labels_before(read_table(spark, data_dir, "match_reviews"), cutoff)
    features = build_pair_features() | build_context_features()
    pairs = with_comparison_columns(
        build_pairs_with_context(Stages.read(spark, data_dir, run_time), labels)
    )
    features_df = pairs.withColumns(features).select(
        *PAIR_COLUMNS, "name_distance", "is_match", *features
    )
    features_df = materialize(features_df, compact=True)
    model = LogisticModel.fit(
        features_df.filter("is_match IS NOT NULL"), list(features), "is_match"
    )
    model.save(Warehouse(spark, destination)["likely_match_model"])
    return with_prediction(
        features_df.filter("name_distance IS NOT NULL"),
        model,
        *PAIR_COLUMNS,
        "name_distance"
    )
