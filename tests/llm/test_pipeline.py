"""Tests that each corpus pipeline stage removes exactly the expected documents."""

import random

import corpus_pipeline
from tests.comparing import assert_same_rows, assert_scalable
from tests.llm.conftest import write_corpus
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_decontamination import PERTURBED_ITEM, BENCHMARK_ITEM
from tests.llm.test_toxicity import make_labelled_rows


def test_each_stage_produces_expected_rows(spark, tmp_path):
    labelled = make_labelled_rows()
    essay = generate_text(random.Random(5), 300)
    dropped_ids = {
        "toxicity": {doc_id for doc_id, _, is_toxic in labelled if is_toxic},
        "exact_dedup": {601, 901},
        "simhash_near_dedup": {602, 902, 904},
        "benchmark_decontamination": {603},
    }
    rows = [row[:2] for row in labelled] + [row for row in EDGE_CASE_ROWS if row[0]]
    rows += [
        (600, essay),
        (601, essay.replace(" ", "\n")),
        (602, essay.upper()),
        (603, PERTURBED_ITEM),
        (None, "No id"),
    ]
    data_dir = write_corpus(
        tmp_path,
        labels=[(row[0], None, row[2]) for row in labelled],
        benchmark=[(1, BENCHMARK_ITEM)],
    )

    docs, (*filters, (_, tokenize)) = documents(spark, rows), corpus_pipeline.STAGES
    for name, stage in filters:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows = [
            row
            for row in (rows if name == "toxicity" else set(rows))
            if row[0] not in dropped_ids[name]
        ]
        assert_same_rows(docs, documents(spark, rows))
    decoded = tokenize(spark, docs, data_dir).select("doc_id", "text")
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in rows])


def test_pipeline_retains_and_tokenizes_most_documents(
    spark, small_tables, written_plans
):
    tokens = corpus_pipeline.run(spark, small_tables)
    assert (
        140
        < tokens.filter("n_tokens = size(token_ids) AND n_tokens > 0").count()
        == tokens.count()
        < 200
    )
    assert len(written_plans) > len(corpus_pipeline.STAGES)
    for plan in written_plans:
        assert_scalable(plan)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
