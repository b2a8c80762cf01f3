"""Entry points that run each operator on a directory of tables with production settings."""

import os
import warnings
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, sha2

from firmlink.defaults import RUN_TIME
from firmlink.llm.bpe import encode_documents
from firmlink.llm.content_archive import ContentArchive
from firmlink.llm.decontamination import find_contamination
from firmlink.llm.documents import in_fold, read_corpus
from firmlink.llm.exact_dedup import find_exact_duplicates
from firmlink.llm.language_id import identify_languages, train_language_model
from firmlink.llm.line_dedup import dedup_lines
from firmlink.llm.lm_scoring import score_texts
from firmlink.llm.pii import pseudonymise
from firmlink.llm.simhash import find_near_duplicates
from firmlink.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from firmlink.llm.warc import archive_pages, describe_pages, read_warc, write_warc
from firmlink.sinks.scratch import new_scratch_path

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONFIG_KEY = "spark.firmlink.pseudonymSecret"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a hash of its remaining text."""
    deduplicated = dedup_lines(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    encoded = encode_documents(
        read_corpus(spark, data_dir),
        ranks_path or get_default_ranks_path(),
        ("packed_ids", "decoded"),
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out a quarter of the labels."""
    docs = read_corpus(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity_with_holdout(docs, read_corpus(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", "predicted", "offending"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(5, 0)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and report which document is retained."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop(
        "document", "row_count"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the benchmark items that it holds, as they are or with other parameters."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).drop("document")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and bits per byte, holding out a seventh from training."""
    scored = score_texts(read_corpus(spark, data_dir), is_training=~in_fold(7, 2))
    return scored.select(
        "doc_id", (~col("is_training")).alias("held_out"), *scored.columns[2:]
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest ID in its near-duplicate cluster."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id", "kept"
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Store pages in a content-addressed archive, export them as WARC files and read back their metadata."""
    output_dir = destination or new_scratch_path(spark)
    archive = ContentArchive(spark, f"{output_dir}/archive")
    archive_pages(read_corpus(spark, data_dir, "pages"), archive, run_time)
    write_warc(archive.records(), f"{output_dir}/warc")
    pages = describe_pages(read_warc(spark, f"{output_dir}/warc"))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, keyed by ``spark.firmlink.pseudonymSecret``."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONFIG_KEY} is not set: anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    return pseudonymise(
        read_corpus(spark, data_dir), (secret or "public trial key").encode()
    )


def train_toxicity_with_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on three quarters of the labels, holding out the rest for evaluation."""
    return train_toxicity_model(docs, labels.filter(~in_fold(4, 2)))


def get_default_ranks_path() -> str:
    """Return the path to the multilingual BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
