"""Land and read register deliveries as unzipped XML documents, which may exceed Spark's value size limit."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

from firmlink.operators.sizing import repartition_if_small
from firmlink.sources.register_xml import RECORD_TAG, parse_register_xml

# Sentinel appended to every landed file to distinguish its final text segment from the others.
_END_MARK = "<!-- end of delivery -->"

_END_TAG = f"</{RECORD_TAG}>"
_RECORD_START_PATTERN = rf"<{RECORD_TAG}[\s/>]"

# A record with no end tag extends to the start of the next record or the end of the text.
_RECORD_PATTERN = rf"{_RECORD_START_PATTERN}(?:[^<]++|(?!{_RECORD_START_PATTERN}|</{RECORD_TAG}\s*>)<)*+(?:</{RECORD_TAG}\s*>)?"


def land_documents(blocks_df: DataFrame, landing_dir: str) -> None:
    """Concatenate each document's blocks into one file in ``<landing_dir>/document_id=<id>``.

    Each document is streamed through its task one block at a time. Spark's text writer appends a
    line separator to every row, so the bytes are rechunked at a ``>``, which is used as the separator.
    """
    end_marker = _END_MARK.encode()

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        current_id = None
        last_block_no = None
        remainder = b""
        for batch in batches:
            for document_id, block_no, content in zip(*batch.columns):
                if current_id is not None and document_id.as_py() != current_id:
                    yield current_id, remainder + end_marker[:-1]
                    last_block_no, remainder = None, b""
                if block_no.as_py() != last_block_no:
                    current_id = document_id.as_py()
                    last_block_no = block_no.as_py()
                    chunk, separator, remainder = (
                        remainder + content.as_py()
                    ).rpartition(b">")
                    if separator:
                        yield current_id, chunk
        if current_id is not None:
            yield current_id, remainder + end_marker[:-1]

    def rechunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_no, (document_id, chunk) in enumerate(iter_chunks(batches)):
            yield pa.record_batch(
                {"document_id": [document_id], "part_no": [chunk_no], "part": [chunk]}
            )

    sorted_df = blocks_df.select("document_id", "block_no", "block_bytes").repartition(
        "document_id"
    )
    sorted_df = sorted_df.sortWithinPartitions("document_id", "block_no")
    chunks_df = sorted_df.mapInArrow(
        rechunk, "document_id long, part_no long, part binary"
    )
    chunks_df = chunks_df.sortWithinPartitions("document_id", "part_no").select(
        "document_id", col("part").cast("string")
    )
    chunks_df.write.partitionBy("document_id").text(landing_dir, lineSep=">")


def read_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landed documents into one row per record, with ``document_id``, fields and ``is_well_formed``.

    Files are split on the record end tag, so a large file can be read in parallel. Records are
    parsed independently, so a malformed record does not affect the others.
    """
    document_id = regexp_extract(
        "_metadata.file_path", r"document_id=(-?\d+)/[^/]*$", 1
    ).cast("long")
    text_df = spark.read.text(landing_dir, lineSep=_END_TAG, recursiveFileLookup=True)
    segments_df = text_df.select(document_id.alias("document_id"), "value")
    text = col("value")
    restored_text = when(text.endswith(_END_MARK), text).otherwise(
        concat(text, lit(_END_TAG))
    )
    record_xml = explode(regexp_extract_all(restored_text, lit(_RECORD_PATTERN), 0))
    return parse_register_xml(
        repartition_if_small(segments_df).select(
            "document_id", record_xml.alias("xml_text")
        )
    )
