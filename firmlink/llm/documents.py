"""Helpers shared by all text operators: text sanitization, document keys and ordering, and fold assignment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from firmlink.operators.sizing import broadcast_if_small
from firmlink.sinks.scratch import materialize
from firmlink.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def document_key() -> Column:
    """Return the non-null join key ``document``, which sorts by ``doc_id`` with nulls last.

    Rows with the same id and text share a key. Different texts get different keys even if their
    ids are equal or null.
    """
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").alias("doc_id"),
        xxhash64(coalesce(col("text"), lit(""))).alias("text_hash"),
    ).alias("document")


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold_index``; false for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold_index)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose :func:`document_key` is in the ``document`` column of ``rejected``."""
    return _filter_by_document_key(docs, rejected, "left_anti")


def deduplicate_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``document`` marked ``kept``, regardless of its ``row_count``."""
    affected_keys = materialize(
        dedup_results.filter("NOT kept OR row_count > 1").select("document", "kept")
    )
    duplicates = _filter_by_document_key(
        docs, affected_keys.filter("kept"), "left_semi"
    ).select(document_key(), struct("*").alias("row"))
    return exclude_documents(docs, affected_keys).union(
        duplicates.dropDuplicates(["document"]).select("row.*")
    )


def _filter_by_document_key(
    docs: DataFrame, lookup_df: DataFrame, how: str
) -> DataFrame:
    keys = broadcast_if_small(materialize(lookup_df.select("document")))
    return docs.join(keys, document_key() == keys["document"], how)
