"""Read gzip-compressed WARC files (ISO 28500), the container format of the crawl metadata.

Records are framed by their Content-Length. Splitting on a delimiter would break any payload
that contains it, and could not distinguish truncated records from complete ones.
"""

import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit, regexp_extract_all, trim

from firmlink.operators.sizing import repartition_if_small
from firmlink.sources.unpack import unpack_files

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 8_192
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*(?:\r\n|\Z)", re.IGNORECASE
)


def scan_warc_files(files_df: DataFrame) -> DataFrame:
    """Unpack ``file_bytes`` into one row per record, with ``record_no, warc_type, target_uri, payload``.

    A corrupt file yields the complete records that precede the corruption.
    """
    records_df = unpack_files(
        repartition_if_small(files_df),
        _iter_records,
        "record_no bigint, head string, payload string",
    )

    def extract_header(name: str):
        values = regexp_extract_all(
            "head", lit(rf"(?i)\r\n{name}:((?:[^\r]++|\r(?!\n))*+)")
        )
        return trim(get(values, 0))

    return records_df.select(
        *files_df.drop("file_bytes").columns,
        "record_no",
        extract_header("WARC-Type").alias("warc_type"),
        extract_header("WARC-Target-URI").alias("target_uri"),
        "payload",
    )


def _iter_records(content: bytes) -> Iterator[tuple[int, str, str]]:
    buffer = bytearray()
    record_no = 0
    for chunk in _inflate(content):
        buffer += chunk
        while (header_end := buffer.find(_BLANK_LINE)) >= 0:
            header = bytes(buffer[:header_end])
            length_match = _CONTENT_LENGTH.search(header)
            if not length_match or not header.startswith(b"WARC/"):
                return
            start = header_end + len(_BLANK_LINE)
            end = start + int(length_match[1])
            if len(buffer) < end + len(_BLANK_LINE):
                break
            if not buffer.startswith(_BLANK_LINE, end):
                return
            record_no += 1
            yield record_no, header.decode(errors="replace"), buffer[start:end].decode(
                errors="replace"
            )
            del buffer[: end + len(_BLANK_LINE)]


def _inflate(content: bytes) -> Iterator[bytes]:
    """Decompress concatenated gzip members, stopping at the end of the file or the first error."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    member_start = offset = 0
    while offset < len(content):
        chunk = content[offset : offset + _CHUNK_BYTES]
        try:
            yield decompressor.decompress(chunk)
        except zlib.error:
            yield _recover_partial_chunk(content, member_start, offset)
            return
        offset += len(chunk) - len(decompressor.unused_data)
        if decompressor.eof:
            decompressor = zlib.decompressobj(_GZIP_FORMAT)
            member_start = offset


def _recover_partial_chunk(
    content: bytes, member_start: int, chunk_start: int
) -> bytes:
    """Recover the data before the error in a corrupt chunk, for which zlib returns no output.

    The last byte is dropped, so a record that ends at a failed checksum stays incomplete.
    """
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    for offset in range(member_start, chunk_start, _CHUNK_BYTES):
        decompressor.decompress(content[offset : offset + _CHUNK_BYTES])
    recovered = bytearray()
    with suppress(zlib.error):
        for offset in range(chunk_start, chunk_start + _CHUNK_BYTES):
            recovered += decompressor.decompress(content[offset : offset + 1])
    return bytes(recovered[:-1])
