"""Predict page industries and business entity types from labelled rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, lower, nullif, right

from firmlink.defaults import RUN_TIME, TRAINING_CUTOFF
from firmlink.functions.text import extract_alpha_tokens, words
from firmlink.functions.times import is_loaded_since, timestamp_literal
from firmlink.functions.urls import host, host_label
from firmlink.operators.text_classifier import classify
from firmlink.plans.ingest.pages import RECORD_KEY
from firmlink.plans.models.dimensions import BUSINESS_COLUMNS
from firmlink.plans.models.staging import NAME, register_survivors, with_known_type_flag
from firmlink.sinks.scratch import materialize
from firmlink.sources.pages import extract_pages, first_tag, tag_contents
from firmlink.sources.tables import read_table, read_wat_records

# Host names concatenate words and often end with the industry, so the suffix is used as an extra token.
_HOST_SUFFIX_LENGTH = 5


def predict_industries(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the industry of each page landed at or after ``cutoff``, training on earlier pages."""
    host_suffix = right(host_label(host("url")), lit(_HOST_SUFFIX_LENGTH))
    text = concat_ws(" ", "url", host_suffix, "title", tag_contents("description"))
    pages = materialize(
        extract_pages(records)
        .select(
            *RECORD_KEY,
            "url",
            nullif(lower(first_tag("industry")), lit("")).alias("declared_industry"),
            text.alias("words"),
            (col("landed_at") >= timestamp_literal(cutoff)).alias("is_later"),
        )
        .distinct()
        .withColumn("words", extract_alpha_tokens("words"))
    )
    train_df = pages.filter("NOT is_later AND declared_industry IS NOT NULL")
    predictions = classify(
        pages.filter("is_later"),
        train_df,
        "words",
        "declared_industry",
        "predicted_industry",
    )
    return predictions.drop("words", "is_later")


def suggest_types(
    staged_df: DataFrame, entity_types: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict entity types for rows without a known type and for holdout rows loaded since ``cutoff``."""
    is_labelled = col("is_known_entity_type").eqNullSafe(True)
    entities = materialize(
        with_known_type_flag(staged_df, entity_types).select(
            *BUSINESS_COLUMNS,
            "entity_type",
            (is_labelled & is_loaded_since(cutoff)).alias("is_holdout"),
            (is_labelled & ~is_loaded_since(cutoff)).alias("is_example"),
            words(NAME).alias("words"),
        )
    )
    train_df = entities.filter("is_example")
    predictions = classify(
        entities.filter("NOT is_example"),
        train_df,
        "words",
        "entity_type",
        "suggested_type",
    )
    return predictions.drop("words", "is_example")


def industry_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the industry of each page landed since ``cutoff`` from its URL, title and description."""
    return predict_industries(read_wat_records(spark, data_dir), cutoff)


def entity_type_suggestions(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Suggest a known entity type, based on the name, for staged rows whose type is unknown or missing."""
    staged_df = register_survivors(
        read_table(spark, data_dir, "register_entities"), run_time
    )
    return suggest_types(staged_df, read_table(spark, data_dir, "entity_types"), cutoff)
