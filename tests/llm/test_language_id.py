"""Tests for language identification: held-out accuracy, closely related languages and undetermined texts."""

import random

import pytest
from pyspark.sql.functions import col, when

from firmlink.llm.documents import in_fold, read_corpus
from firmlink.llm.language_id import identify_languages, train_language_model
from firmlink.llm.queries import language_predictions
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

# Synthetic languages. The alphabets of related languages differ by one letter.
ALPHABETS = {
    "da": "abdefgø",
    "sv": "abdefgö",
    "nb": "abdefgå",
    "es": "ilmnosñ",
    "pt": "ilmnosã",
    "zz": "公司大小",
}
SCHEMA = "doc_id long, text string, lang string"


def make_corpus(seed: int, sizes: dict[str, int]) -> list[tuple]:
    rng = random.Random(seed)
    languages = [language for language, size in sizes.items() for _ in range(size)]
    return [
        (doc_id, generate_text(rng, 40, ALPHABETS[language]), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "abde fgø", "da"),
        (1, None, "xx"),
        (2, "123", "xx"),
        (3, "abde", None),
    ]
    return train_language_model(
        documents(
            spark,
            make_corpus(0, dict.fromkeys(ALPHABETS, 30) | {"da": 600}) + edge_case_rows,
            SCHEMA,
        ),
        50,
    )


def test_predicts_held_out_documents_accurately(spark, medium_tables):
    predictions_df = language_predictions(spark, medium_tables).where("held_out")
    result_pdf = (
        predictions_df.join(read_corpus(spark, medium_tables), "doc_id")
        .select("lang", "lang_pred", "score")
        .toPandas()
    )
    assert (result_pdf.lang == result_pdf.lang_pred).mean() > 0.98
    assert result_pdf.score.between(0, 1).all()


def test_distinguishes_related_languages_despite_class_imbalance(spark, model):
    assert model.families == [["da", "nb", "sv"], ["es", "pt"], ["zz"]]
    assert [
        len(classifier.weights)
        for classifier in (model.among_families, *model.within_families)
    ] == [3, 3, 1, 0]
    rows = make_corpus(1, dict.fromkeys(ALPHABETS, 20))
    predictions_df = identify_languages(documents(spark, rows, SCHEMA), model)
    assert_same_rows(
        predictions_df.drop("score"),
        [(doc_id, language) for doc_id, _, language in rows],
    )


def test_prediction_uses_the_full_text(spark, model):
    rng = random.Random(2)
    text = generate_text(rng, 20_000, ALPHABETS["sv"]) + generate_text(
        rng, 150_000, ALPHABETS["pt"]
    )
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "pt"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, "12 ½ 🌿!"), *EDGE_CASE_ROWS, (2, "a")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [tuple(row) for row in predictions[:4]] == [
        (doc_id, "und", 0) for doc_id, _ in rows[:4]
    ]
    assert len(predictions) == len(rows) and all(
        row.lang_pred in ALPHABETS for row in predictions[4:]
    )


@pytest.mark.parametrize(
    ("sizes", "expected"), [({}, ("und", 0.0)), ({"es": 1}, ("es", 1.0))]
)
def test_handles_fewer_than_two_training_languages(spark, sizes, expected):
    model = train_language_model(documents(spark, make_corpus(0, sizes), SCHEMA))
    assert_same_rows(
        identify_languages(documents(spark, [(1, "abc")]), model), [(1, *expected)]
    )


def test_held_out_labels_do_not_affect_predictions(spark, small_tables, tmp_path):
    masked_df = read_corpus(spark, small_tables).withColumn(
        "lang", when(in_fold(5, 0), "xx").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        language_predictions(spark, str(tmp_path)),
        language_predictions(spark, small_tables),
    )
