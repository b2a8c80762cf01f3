"""Tests for toxicity accuracy on held-out data and for locating toxic sentences from document-level labels."""

import random
from dataclasses import replace
from math import log, prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from firmlink.llm.documents import in_fold, read_corpus
from firmlink.llm.queries import train_toxicity_with_holdout, toxicity_scores
from firmlink.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.comparing import assert_same_rows, create_df
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

# Synthetic insults for tests only.
INSULTS = ["zorkish", "zorkling", "zorkface", "vuxwort"]


def make_labelled_rows() -> list[tuple]:
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = generate_text(rng, 80).split()
        if is_toxic := int(doc_id % 5 == 0):
            words.insert(rng.randrange(80), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words), is_toxic))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [
        (None, "no id", 1),
        (500, None, 1),
        (501, "no label", None),
        *make_labelled_rows()[:9],
    ]
    return documents(
        spark, make_labelled_rows() + edge_cases, "doc_id long, text string, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity_model(labelled, labelled)


def test_predicts_held_out_labels(spark, large_tables):
    scored = toxicity_scores(spark, large_tables).where("held_out")
    rows = (
        scored.join(read_corpus(spark, large_tables, "labels"), "doc_id")
        .select("toxic", "predicted")
        .toPandas()
    )
    assert rows.predicted[rows.toxic == 1].mean() > 0.85
    assert rows.predicted[rows.toxic == 0].mean() < 0.01


def test_locates_toxic_sentence_with_unseen_word_suffix(spark, model):
    toxic_sentence = "Such a ZORKHEAD, é🌿 you are!"
    texts = [
        f"İ 🌿 fine words. {toxic_sentence} More fine words\nand a line.",
        f"{LONG_TEXT}\n{toxic_sentence}",
    ]
    for row in score_toxicity(documents(spark, enumerate(texts)), model).collect():
        assert row.predicted == 1
        assert [texts[row.doc_id][span.start : span.end] for span in row.offending] == [
            toxic_sentence
        ]


def test_document_score_is_leaky_noisy_or_of_sentence_scores(model):
    sentences = ["Plain words.", "One vuxwort here.", "And a zorkling."]
    weak_model = replace(model, weights=model.weights / 3, leak=0.0)
    sentence_scores = weak_model.score(pa.array(sentences))[0]
    (doc_score,) = replace(weak_model, leak=-log(0.9)).score(
        pa.array([" ".join(sentences)])
    )[0]
    assert sentence_scores[0] == 0 < sentence_scores[1] and doc_score == pytest.approx(
        1 - 0.9 * prod(1 - sentence_scores)
    )


def test_co_occurring_insults_are_flagged_individually(spark):
    rng = random.Random(1)
    rows = [(i, generate_text(rng, 80), 0) for i in range(300)]
    rows += [
        (300 + i, f"A zork. {generate_text(rng, 80)}. " + "A vux." * (i % 2), 1)
        for i in range(80)
    ]
    rows += [(380, f"{generate_text(rng, 80)}. A vux.", 1)]
    labelled = documents(spark, rows, "doc_id long, text string, toxic int")
    scores, _ = train_toxicity_model(labelled, labelled).score(
        pa.array(["A zork.", "A vux.", generate_text(rng, 80)])
    )
    assert (scores >= THRESHOLD).tolist() == [True, True, False]


def test_common_word_is_flagged_only_when_repeated(spark):
    rng = random.Random(2)
    rows = [(i, f"{generate_text(rng, 80)}. Go.", 0) for i in range(300)]
    rows += [
        (300 + i, f"{generate_text(rng, 80)}. Go go go go go.", 1) for i in range(60)
    ]
    labelled = documents(spark, rows, "doc_id long, text string, toxic int")
    scores, _ = train_toxicity_model(labelled, labelled).score(
        pa.array(["Go.", "Go go go go go."])
    )
    assert (scores >= THRESHOLD).tolist() == [False, True]


def test_out_of_vocabulary_words_do_not_affect_score(model):
    letters = np.random.default_rng(0).choice(
        np.frombuffer(b"lmnpqsy0123456789", np.uint8), (1_000_000, 10)
    )
    letters[:, -1] = ord(" ")
    oov_score, baseline_score = model.score(
        pa.array([letters.tobytes().decode(), "Plain words."])
    )[0]
    assert oov_score == baseline_score


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored = score_toxicity(docs, model).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    assert_same_rows(
        drop_toxic(docs.union(documents(spark, [(1, "a vuxwort")])), model), docs
    )


def test_held_out_labels_do_not_affect_training(labelled):
    flipped = labelled.withColumn(
        "toxic", when(in_fold(4, 2), 1 - col("toxic")).otherwise(col("toxic"))
    )
    first, second = (
        train_toxicity_with_holdout(labelled, labels) for labels in (labelled, flipped)
    )
    assert (first.weights.tolist(), first.leak) == (
        second.weights.tolist(),
        second.leak,
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labelled, labels):
    model = train_toxicity_model(
        labelled, create_df(spark, labels, "doc_id long, toxic int")
    )
    assert score_toxicity(labelled, model).where("score > 0").isEmpty()
