"""Read register deliveries packaged as ZIP archives of XML documents.

A delivery consists of a few very large archives, so their members are first extracted and
repartitioned across tasks. Each member is then read with a streaming parser.
"""

import gzip
import io
import lzma
import shutil
import struct
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from firmlink.functions.text import stripped
from firmlink.schemas import REGISTER_FIELDS, build_string_schema
from firmlink.sources.register_xml import FIELD_LOCATORS, RECORD_TAG
from firmlink.sources.unpack import unpack_files

# Entry types in the scan output.
UNREADABLE_ARCHIVE = "unreadable_archive"
ARCHIVE = "archive"
OTHER_MEMBER = "other_member"
XML_MEMBER = "xml_member"
MALFORMED_MEMBER = "malformed_member"
RECORD = "record"

_LOCATORS = [tuple(FIELD_LOCATORS.get(name, ())) for name in REGISTER_FIELDS]
_NULL_FIELDS = (None,) * len(REGISTER_FIELDS)

# A ZIP local file header ends with the lengths of the file name and extra field that follow it.
_LOCAL_HEADER_FORMAT = "<26xHH"
_GZIP_HEADER = b"\x1f\x8b\x08" + bytes(7)

# Exceptions raised for corrupt or encrypted ZIP data and unsupported compression methods.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def scan_register_archives(archives_df: DataFrame) -> DataFrame:
    """Scan archives into ``archive_name``, ``entry`` and the raw register columns (populated for records only).

    Emits one entry per archive, per member file and per record of a well-formed XML member,
    so a delivery can be loaded and audited in a single pass.
    """
    members_df = unpack_files(
        archives_df.select("archive_name", "file_bytes"),
        _iter_members,
        "position int, listed_as string, file_bytes binary",
        batch_rows=16,
    )
    num_partitions = int(
        archives_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    entries_df = unpack_files(
        members_df.repartition(num_partitions, "archive_name", "position").drop(
            "position"
        ),
        _iter_records,
        f"parsed_as string, {build_string_schema(REGISTER_FIELDS)}",
    )
    return entries_df.select(
        "archive_name",
        coalesce("listed_as", "parsed_as").alias("entry"),
        *(stripped(name).alias(name) for name in REGISTER_FIELDS),
    )


def _iter_members(content: bytes) -> Iterator[tuple[int, str | None, bytes | None]]:
    """Yield entries for the archive and its files. XML members are gzipped and classified later, when parsed."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except _ZIP_ERRORS:
        yield 0, UNREADABLE_ARCHIVE, None
        return
    yield 0, ARCHIVE, None
    for position, member in enumerate(archive.infolist(), start=1):
        if member.filename.endswith(".xml"):
            try:
                gzip_bytes = _as_gzip(content, archive, member)
            except _ZIP_ERRORS:
                yield position, MALFORMED_MEMBER, None
            else:
                yield position, None, gzip_bytes
        elif not member.is_dir():
            yield position, OTHER_MEMBER, None


def _as_gzip(
    content: bytes, archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> bytes:
    """Convert a member to gzip. Deflated data is only rewrapped, deferring decompression to the parsing task."""
    with archive.open(member) as source:
        if member.compress_type == zipfile.ZIP_DEFLATED:
            field_lengths = struct.unpack_from(
                _LOCAL_HEADER_FORMAT, content, member.header_offset
            )
            data_start = (
                member.header_offset
                + struct.calcsize(_LOCAL_HEADER_FORMAT)
                + sum(field_lengths)
            )
            trailer = struct.pack("<II", member.CRC, member.file_size % 2**32)
            return (
                _GZIP_HEADER
                + content[data_start : data_start + member.compress_size]
                + trailer
            )
        buffer = io.BytesIO()
        with gzip.open(buffer, "wb", 1) as target:
            shutil.copyfileobj(source, target)
        return buffer.getvalue()


def _iter_records(packed: bytes) -> Iterator[tuple]:
    """Yield entries for the member and its records, validating first so a malformed member yields no records."""
    validator = ElementTree.XMLParser(target=object())
    try:
        ElementTree.parse(gzip.open(io.BytesIO(packed)), validator)
    except (ElementTree.ParseError, LookupError, *_ZIP_ERRORS):
        yield MALFORMED_MEMBER, *_NULL_FIELDS
        return
    yield XML_MEMBER, *_NULL_FIELDS
    # Defer each record until the next end event, so the root, which closes last, is never emitted as a record.
    pending_record = None
    for _, element in ElementTree.iterparse(gzip.open(io.BytesIO(packed))):
        if pending_record is not None:
            yield RECORD, *(
                _extract_value(pending_record, *locator) if locator else None
                for locator in _LOCATORS
            )
            pending_record.clear()
        pending_record = element if element.tag == RECORD_TAG else None


def _extract_value(
    record: ElementTree.Element, path: str, attribute: str | None, child: str | None
) -> str | None:
    element = record.find(path)
    if element is None:
        return None
    if attribute:
        return element.get(attribute)
    return element.findtext(child) if child else element.text
