"""Corpus pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output. The four filters return a subset of their input rows
with all columns unchanged. Edge cases follow each stage's operator: null text is treated as empty,
duplicate rows appear only once from the second stage on, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from firmlink.llm.bpe import encode_documents
from firmlink.llm.decontamination import drop_contaminated
from firmlink.llm.documents import read_corpus
from firmlink.llm.exact_dedup import drop_exact_duplicates
from firmlink.llm.queries import get_default_ranks_path, train_toxicity_with_holdout
from firmlink.llm.simhash import drop_near_duplicates
from firmlink.llm.toxicity import drop_toxic
from firmlink.sinks.scratch import new_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic by a model trained on ``labels``. Texts without words are kept."""
    return drop_toxic(
        docs, train_toxicity_with_holdout(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by SimHash (Hamming distance <= 2) and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, their byte offsets and the decoded ``text``."""
    encoded = encode_documents(
        docs, get_default_ranks_path(), ("token_ids", "token_starts", "decoded")
    )
    return encoded.withColumn("text", encoded["decoded"].cast("string")).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared scratch directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        stage_path = new_scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
