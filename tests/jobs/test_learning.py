"""Test the ML jobs for holdout accuracy and edge-case handling."""

import random
from collections import Counter
from itertools import permutations, product

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace, when

from firmlink.defaults import RUN_TIME, TRAINING_CUTOFF
from firmlink.functions.times import is_loaded_since, timestamp_literal
from firmlink.operators.logistic import LogisticModel
from firmlink.operators.text_classifier import classify
from firmlink.plans.learning.evidence import build_pair_features
from firmlink.plans.learning.labels import (
    entity_type_suggestions,
    industry_classifier,
    predict_industries,
    suggest_types,
)
from firmlink.plans.learning.linkage import COMPARISONS, unsupervised_linkage
from firmlink.plans.learning.match_model import likely_match_scores, match_model_holdout
from firmlink.plans.learning.topics import industry_topics
from firmlink.plans.models.dimensions import PAIR_COLUMNS
from firmlink.plans.models.staging import register_survivors
from firmlink.sinks.tables import Warehouse
from firmlink.sources.tables import read_table, table_path
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, create_df


def area_under_curve(scored: pd.DataFrame) -> float:
    """Compute ROC AUC: the probability that a matching pair scores higher than a non-matching pair."""
    scored = scored.dropna(subset="is_match")
    ranks = scored.match_probability.rank()[scored.is_match.astype(bool)]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))


def join_holdout_labels(pairs: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    def normalize(df: pd.DataFrame) -> pd.DataFrame:
        return df.assign(
            **{column: df[column].str.strip(" ").str.lower() for column in PAIR_COLUMNS}
        )

    reviews = pd.read_parquet(table_path(data_dir, "match_reviews"))
    return normalize(pairs).merge(
        normalize(reviews[reviews.reviewed_at >= TRAINING_CUTOFF]),
        on=list(PAIR_COLUMNS),
    )


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_match_model_holdout_auc(spark, medium_tables, destination):
    assert (
        area_under_curve(
            as_pandas(match_model_holdout(spark, medium_tables, destination))
        )
        > 0.88
    )
    saved_model = LogisticModel.load(Warehouse(spark, destination)["match_model"])
    assert saved_model.weights.keys() == build_pair_features().keys()


def test_holdout_labels_do_not_leak_into_match_probabilities(
    spark, odd_tables, tmp_path
):
    reviews = by_hand.read_rows(odd_tables, "match_reviews")
    masked_reviews = [
        (*pair, label if ts < TRAINING_CUTOFF else None, ts)
        for *pair, label, ts in reviews
    ]
    actual = match_model_holdout(
        spark, made_up.write_tables(tmp_path, match_reviews=masked_reviews)
    )
    assert actual.count() == sum(ts >= TRAINING_CUTOFF for *_, ts in reviews)
    assert_same_rows(
        actual.drop("is_match"), match_model_holdout(spark, odd_tables).drop("is_match")
    )


def test_single_class_training_gives_constant_probability(spark, odd_tables, tmp_path):
    approved = [
        (*pair, True, ts)
        for *pair, _, ts in by_hand.read_rows(odd_tables, "match_reviews")
    ]
    actual = match_model_holdout(
        spark, made_up.write_tables(tmp_path, match_reviews=approved)
    )
    assert as_pandas(actual).match_probability.nunique() == 1


def test_likely_match_scores_holdout_auc(spark, medium_tables):
    scored = as_pandas(likely_match_scores(spark, medium_tables))
    assert area_under_curve(join_holdout_labels(scored, medium_tables)) > 0.85


def test_unsupervised_linkage_agrees_with_holdout_labels(
    spark, medium_tables, destination
):
    linked = as_pandas(unsupervised_linkage(spark, medium_tables, destination))
    assert not linked.duplicated(list(PAIR_COLUMNS)).any()
    assert area_under_curve(join_holdout_labels(linked, medium_tables)) > 0.8
    weight_rows = Warehouse(spark, destination)["linkage_weights"].read().collect()
    weights = {(comparison, level): weight for comparison, level, weight in weight_rows}
    assert all(
        weights[comparison, "same"] > weights[comparison, "other"]
        for comparison in COMPARISONS
    )


def test_industry_classifier_holdout_accuracy(spark, large_tables):
    predictions = as_pandas(industry_classifier(spark, large_tables))
    assert predictions.predicted_industry.notna().all()
    labeled = predictions.dropna(subset="declared_industry")
    assert (labeled.predicted_industry == labeled.declared_industry).mean() > 0.75


def test_entity_type_suggestions_beat_majority_class_baseline(spark, large_tables):
    holdout = as_pandas(
        entity_type_suggestions(spark, large_tables).where("is_holdout")
    )
    baseline_accuracy = holdout.entity_type.value_counts(normalize=True).max()
    assert (
        holdout.suggested_type == holdout.entity_type
    ).mean() > baseline_accuracy + 0.15


@pytest.mark.parametrize(("labels", "words"), [(400, 400), (2, 21_000)])
def test_classifier_handles_many_labels_and_large_vocabulary(spark, labels, words):
    df = spark.range(words).selectExpr(
        "array(concat('w', id), 'common') AS words", f"string(id % {labels}) AS kind"
    )
    assert (
        classify(df, df, "words", "kind", "guess").where("guess = kind").count()
        == words
    )


def test_out_of_vocabulary_words_fall_back_to_majority_class(spark):
    train_df = create_df(
        spark,
        [(["a"], "rare"), (["b"], "usual"), ([], "usual")],
        "words array<string>, kind string",
    )
    df = create_df(
        spark, [(["a", "z"],), (["z"],), ([],), (None,)], "words array<string>"
    )
    assert_same_rows(
        classify(df, train_df, "words", "kind", "guess").select("guess"),
        zip(["rare"] + ["usual"] * 3),
    )


def test_holdout_labels_do_not_leak_into_industry_predictions(spark, small_tables):
    records_df = read_table(spark, small_tables, "wat_records")
    relabeled_payload = regexp_replace(
        "payload", r'(?i)("name": ?"industry", ?"content": ?")', "$1forged "
    )
    is_holdout = col("landed_at") >= timestamp_literal(TRAINING_CUTOFF)
    altered_df = records_df.withColumn(
        "payload", when(is_holdout, relabeled_payload).otherwise(col("payload"))
    )
    before_df, after_df = (
        predict_industries(df, TRAINING_CUTOFF) for df in (records_df, altered_df)
    )
    assert not after_df.where("declared_industry LIKE 'forged%'").isEmpty()
    assert_same_rows(
        after_df.drop("declared_industry"), before_df.drop("declared_industry")
    )


def test_holdout_labels_do_not_leak_into_type_suggestions(spark, odd_tables):
    staged_df = register_survivors(
        read_table(spark, odd_tables, "register_entities"), RUN_TIME
    )
    is_changed = is_loaded_since(TRAINING_CUTOFF) & col("entity_type").isin(
        "trust", "company"
    )
    altered_df = staged_df.withColumn(
        "entity_type", when(is_changed, "fund").otherwise(col("entity_type"))
    )
    types = read_table(spark, odd_tables, "entity_types")
    assert not staged_df.where(is_changed).isEmpty()
    assert_same_rows(
        *(
            suggest_types(df, types, TRAINING_CUTOFF).drop("entity_type")
            for df in (staged_df, altered_df)
        )
    )


def test_holdout_labels_do_not_leak_into_likely_match_scores(
    spark, odd_tables, tmp_path
):
    rows = {
        name: by_hand.read_rows(odd_tables, name)
        for name in ("web_companies", "register_entities", "match_reviews")
    }
    rows["match_reviews"] = [
        (*pair, label if ts < TRAINING_CUTOFF else not label, ts)
        for *pair, label, ts in rows["match_reviews"]
    ]
    scores = (
        likely_match_scores(spark, data_dir)
        for data_dir in (odd_tables, made_up.write_tables(tmp_path, **rows))
    )
    assert_same_rows(*scores)


def test_short_descriptions_get_own_topic_despite_large_vocabulary(spark, tmp_path):
    filler_words = ["".join(letters) for letters in product("bcdfgkq", repeat=4)]
    long_descriptions = [(f"w{site}", " ".join(filler_words)) for site in range(12)]
    short_descriptions = [
        (f"{industry}{site}", industry)
        for industry in ("farrier", "cooper")
        for site in range(8)
    ]
    pages = [
        made_up.page(site, "Home", industry=f"{text} {i}")
        for (site, text), i in product(long_descriptions + short_descriptions, range(4))
    ]
    actual = as_pandas(
        industry_topics(
            spark, made_up.write_tables(tmp_path, web_companies=pages), themes=3
        )
    )
    assert actual.theme_id.nunique() == 3 and actual.theme_id.min() > 0
    assert set(actual.theme[actual.industry.str.startswith("farrier")]) == {"farrier"}


def test_topics_separate_industries(spark, tmp_path):
    industry_terms = [
        ("pipes", "drains", "taps"),
        ("bread", "cakes", "pies"),
        ("wills", "deeds", "trials"),
    ]
    rng = random.Random(0)
    adjectives = ["Friendly", "Local", "Prompt"]
    pages = [
        made_up.page(
            f"{terms[0]}{site}",
            "Home",
            industry=f"{rng.choice(adjectives)} {first} and {second}",
        )
        for terms in industry_terms
        for site in range(9)
        for first, second in permutations(terms, 2)
    ]
    actual = as_pandas(
        industry_topics(
            spark, made_up.write_tables(tmp_path, web_companies=pages), themes=3
        )
    )
    terms_by_topic = (
        actual.industry.str.split().str[-1].groupby(actual.theme).agg(frozenset)
    )
    assert set(terms_by_topic) == set(map(frozenset, industry_terms))
    assert all(
        set(topic.split(", ")) == topic_terms
        for topic, topic_terms in terms_by_topic.items()
    )


def test_every_description_gets_one_topic(spark, tables):
    counts = Counter(
        (row[2] or "").strip(" ").lower()
        for row in by_hand.read_rows(tables, "web_companies")
    )
    del counts[""]
    actual = industry_topics(spark, tables).dropna()
    assert_same_rows(actual.select("industry", "row_count"), counts.items())


@pytest.mark.parametrize(
    "job", [industry_classifier, entity_type_suggestions, unsupervised_linkage]
)
def test_edge_case_rows_get_non_null_predictions(cramped, odd_tables, job):
    predictions = as_pandas(job(cramped, odd_tables)).iloc[:, -1]
    assert len(predictions) > 0 and predictions.notna().all()


@pytest.mark.parametrize(
    "job",
    [
        industry_classifier,
        entity_type_suggestions,
        unsupervised_linkage,
        match_model_holdout,
        likely_match_scores,
    ],
)
def test_empty_input_returns_empty_output(spark, empty_tables, job):
    assert job(spark, empty_tables).isEmpty()
