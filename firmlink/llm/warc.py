"""Build WARC 1.1 records from pages, store them in a content-addressed archive, and read and write WARC files."""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    struct,
    to_json,
    when,
)

from firmlink.llm.blocks import limit_arrow_batches
from firmlink.llm.content_archive import ContentArchive, address_of
from firmlink.operators.skew import skew_join
from firmlink.sinks.scratch import materialize
from firmlink.sources.unpack import unpack_files

_BLANK_LINE = "\r\n\r\n"
_GZIP_LEVEL = 6
_BATCHES_PER_FILE = 16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    archive: ContentArchive,
    captured_at: datetime,
    min_revisit_bytes: int = 1_000,
    label: str | None = None,
) -> None:
    """Archive a record for each ``page_id``, ``url`` and ``html`` row, with the given UTC capture time.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id gets a response record and the rest get revisit records. Smaller payloads always get response
    records. Every payload is stored only once, including small ones and those already in the
    archive. ``label`` names the ingestion batch.

    Null html becomes an empty payload, and page size is bounded only by Spark's 2 GB value limit. A
    null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded. Duplicate rows
    count as one page. Null ids sort first. Empty input produces an empty archive.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    target_uri = coalesce(col("url"), lit("about:blank"))
    for character in "\r\n":
        target_uri = replace(target_uri, lit(character), lit(f"%{ord(character):02X}"))
    metadata = pages.select(
        "page_id",
        target_uri.alias("target"),
        address_of(payload),
        sha1(payload).alias("sha1"),
        octet_length(payload).alias("size"),
    )
    record_hash = md5(
        to_json(struct("page_id", "target", "address", lit(captured_at.isoformat())))
    )
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    page = struct("page_id", record_id.alias("record_id"), "target").alias("page")
    metadata = materialize(metadata.distinct().select(page, "address", "sha1", "size"))

    by_address = metadata.filter(col("size") >= min_revisit_bytes).groupBy("address")
    originals = by_address.agg(
        F.max("page").alias("original"), count("*").alias("pages")
    ).filter("pages > 1")
    joined = skew_join(metadata, originals, "address", "left")
    joined = joined.withColumn("original", nullif(col("original"), col("page")))
    address = when(col("original").isNull(), col("address"))
    headers = joined.select(
        _build_record_head(captured_at).alias("head"), address.alias("address")
    )
    archive.store_parts(headers, pages.select(payload.alias("payload")), label)


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = 4 * 2**20
) -> None:
    """Write ``head`` and ``payload`` records to a new directory of WARC files, one gzip member per record.

    Each file is read back as a single value, so its size is capped at the larger of ``file_bytes`` and
    16 times its largest record. Spark limits files by row count, so each row is a chunk of gzip members.

    Spark's text writer preserves a value's bytes but appends a line separator. Each chunk is therefore
    passed without its trailing NUL byte, and using NUL as the separator restores it.
    """

    def iter_gzip_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[bytearray]:
        chunk = bytearray()
        for record in (record for batch in batches for record in batch["record"]):
            member = gzip.compress(
                record.as_py() + _BLANK_LINE.encode(), _GZIP_LEVEL, mtime=0
            )
            if chunk and len(chunk) + len(member) > file_bytes / _BATCHES_PER_FILE:
                yield chunk
                chunk = bytearray()
            chunk += member
        if chunk:
            yield chunk

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_gzip_chunks(batches):
            # A gzip member ends with its uncompressed size. At 16 MiB or more, an empty member supplies the NUL.
            nul_terminated = chunk + gzip.compress(b"", mtime=0) if chunk[-1] else chunk
            yield pa.record_batch(
                {"bundle": pa.array([bytes(nul_terminated[:-1])], pa.binary())}
            )

    limit_arrow_batches(records.sparkSession)
    full_record = concat("head", coalesce("payload", lit(b"")))
    compressed = records.select(full_record.alias("record")).mapInArrow(
        compress, "bundle binary"
    )
    writer = compressed.select(col("bundle").cast("string")).write.option(
        "maxRecordsPerFile", _BATCHES_PER_FILE
    )
    writer.text(output_dir, compression="none", lineSep="\0")


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the exact ``head`` and ``payload`` bytes of every record in plain or gzipped WARC files.

    Corrupt files raise an error so that a round trip cannot silently drop records.
    """
    limit_arrow_batches(spark)
    contents = (
        spark.read.format("binaryFile")
        .load(input_dir)
        .select(col("content").alias("file_bytes"))
    )
    return unpack_files(
        contents, split_records, "head binary, payload binary", batch_rows=200
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type`` and the ``refers_to`` page id for each response or revisit.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed from the full payload. Revisits
    take both from the referenced response, or get nulls if that response is not in ``records``.
    """
    metadata = records.select(
        _extract_header_field("Page-ID").try_cast("long").alias("page_id"),
        _extract_header_field("WARC-Target-URI").alias("url"),
        _extract_header_field("WARC-Type").alias("record_type"),
        coalesce(
            _extract_header_field("WARC-Refers-To"),
            _extract_header_field("WARC-Record-ID"),
        ).alias("response_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    metadata = materialize(metadata)
    responses = metadata.filter("record_type = 'response'")
    revisits = metadata.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    originals = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    resolved = skew_join(revisits, originals, "response_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def split_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """The records of one file, framed by their ``Content-Length``."""
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    blank_line = _BLANK_LINE.encode()
    while header := stream.readline():
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"\ncontent-length:[ \t]*(\d+)", header.lower())
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(blank_line)) != blank_line:
            raise ValueError(
                f"The record does not end where it should: {header[:200]!r}"
            )
        is_http = re.search(rb"\ncontent-type:[ \t]*application/http", header.lower())
        http_header, separator, payload = (
            block.partition(blank_line) if is_http else (b"", b"", block)
        )
        yield header + http_header + separator, payload


def _build_record_head(captured_at: datetime) -> Column:
    date = lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = col("original").isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("page.record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("page.target"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.target"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "WARC-Truncated": when(is_revisit, "length"),
        "Page-ID": col("page.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting fields with null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(_BLANK_LINE))


def _extract_header_field(name: str) -> Column:
    value = regexp_extract(
        col("head").cast("string"), rf"(?i)\A(?:[^\r]++\r\n)*?{name}:[ \t]*([^\r]*)", 1
    )
    return nullif(value, lit(""))
