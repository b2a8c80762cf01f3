"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""

import gzip
import io
import json
import re
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import date
from xml.etree import ElementTree

import pyarrow.parquet as pq

from firmlink.sources.tables import table_path


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def greedy_match(ranked_candidates: Iterable[tuple]) -> list[tuple]:
    """Select one-to-one matches in rank order, using each candidate's first two values as its keys."""
    matches = []
    for candidate in ranked_candidates:
        if all(
            candidate[0] != other[0] and candidate[1] != other[1] for other in matches
        ):
            matches.append(candidate)
    return matches


def read_crawl_ids(data_dir: str) -> list[str]:
    listings = " ".join(
        text or "" for *_, text in read_rows(data_dir, "crawl_listings")
    )
    return sorted(set(re.findall("CC-MAIN-2025-[0-9]+", listings)))


def parse_path_list(content: bytes | None) -> list[str] | None:
    with suppress(OSError, EOFError, zlib.error, UnicodeDecodeError):
        return re.split("\r?\n", gzip.decompress(content).decode()) if content else None


def listed_files(data_dir: str) -> Counter:
    """Count the occurrences of each (crawl ID, path) pair in the path lists."""
    return Counter(
        (crawl_id, line)
        for _, crawl_id, content in read_rows(data_dir, "path_lists")
        if crawl_id in read_crawl_ids(data_dir)
        for line in parse_path_list(content) or ()
        if line
    )


def parse_warc_records(content: bytes) -> Iterator[tuple[str | None, str | None, str]]:
    data = b""
    with suppress(zlib.error):
        while content:
            decompressor = zlib.decompressobj(wbits=31)
            data, content = (
                data + decompressor.decompress(content),
                decompressor.unused_data,
            )
    while b"\r\n\r\n" in data:
        header_block, data = data.split(b"\r\n\r\n", 1)
        headers = dict(
            re.findall(r"\r\n([\w-]+): *([^\r]*?) *(?=\r|\Z)", header_block.decode())
        )
        length = int(headers["Content-Length"])
        if len(data) < length + 4:
            return
        yield headers.get("WARC-Type"), headers.get("WARC-Target-URI"), data[
            :length
        ].decode()
        data = data[length + 4 :]


def parse_archive_pages(content: bytes) -> Iterator[tuple[str, str, str]]:
    def get_nested(value, path: str):
        for key in path.split("/"):
            value = value.get(key) if isinstance(value, dict) else None
        return value

    for record_type, _, payload in parse_warc_records(content):
        with suppress(json.JSONDecodeError):
            envelope = get_nested(json.loads(payload), "Envelope")
            url = get_nested(envelope, "WARC-Header-Metadata/WARC-Target-URI") or ""
            head = get_nested(
                envelope, "Payload-Metadata/HTTP-Response-Metadata/HTML-Metadata/Head"
            )
            meta_contents = (
                get_nested(tag, "content")
                for tag in get_nested(head, "Metas") or ()
                if re.fullmatch(
                    "(?i)description|industry", get_nested(tag, "name") or ""
                )
            )
            if record_type == "metadata" and ".au" in url:
                yield url, (get_nested(head, "Title") or "").strip(), (
                    next(meta_contents, "") or ""
                ).strip()


def expected_pages(data_dir: str) -> list[tuple]:
    listed_paths = {path for _, path in listed_files(data_dir)}
    files = [
        content
        for path, _, content in read_rows(data_dir, "wat_files")
        if path in listed_paths
    ]
    return [page for content in files for page in parse_archive_pages(content)]


def parse_xml_root(text: str | bytes | None) -> ElementTree.Element | None:
    with suppress(ElementTree.ParseError):
        return ElementTree.fromstring(text or "")


def extract_register_fields(record: ElementTree.Element) -> tuple[str, ...]:
    def find_or_empty(path: str) -> ElementTree.Element:
        return next(record.iterfind(path), ElementTree.Element("missing"))

    abn = find_or_empty("ABN")
    address = find_or_empty("MainEntity/BusinessAddress/AddressDetails")
    values = (
        abn.text,
        find_or_empty("MainEntity/NonIndividualName/NonIndividualNameText").text,
        find_or_empty("EntityType/EntityTypeText").text,
        abn.get("status"),
        None,
        address.findtext("Postcode"),
        address.findtext("State"),
        abn.get("ABNStatusFromDate"),
    )
    return tuple((value or "").strip() for value in values)


def read_archive_members(content: bytes) -> dict[str, bytes] | None:
    with suppress(zipfile.BadZipFile), zipfile.ZipFile(io.BytesIO(content)) as archive:
        return {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }


def xml_members(content: bytes) -> list[ElementTree.Element | None]:
    members = read_archive_members(content) or {}
    return [
        parse_xml_root(text) for name, text in members.items() if name.endswith(".xml")
    ]


def archive_records(content: bytes) -> list[tuple]:
    roots = [root for root in xml_members(content) if root is not None]
    return [
        extract_register_fields(record)
        for root in roots
        for record in root.iterfind(".//ABR")
    ]


def expected_businesses(data_dir: str) -> list[tuple]:
    return [
        row
        for *_, content in read_rows(data_dir, "register_archives")
        for row in archive_records(content)
    ]


def read_well_formed_records(data_dir: str) -> Iterator[tuple]:
    """Yield the ID, root element and landing time of each well-formed record in ``register_records``."""
    for record_id, _, text, landed_at in read_rows(data_dir, "register_records"):
        root = parse_xml_root(text)
        if root is not None and root.tag == "ABR":
            yield record_id, root, landed_at


def reassemble_documents(data_dir: str) -> dict[int, bytes]:
    documents = {}
    for document_id, _, _, chunk in sorted(
        set(read_rows(data_dir, "register_documents"))
    ):
        documents[document_id] = documents.get(document_id, b"") + chunk
    return documents


def read_document_records(
    data_dir: str,
) -> Iterator[tuple[int, ElementTree.Element | None]]:
    """Yield (document ID, root element) for each record. The element is None if the record is malformed."""
    for document_id, content in reassemble_documents(data_dir).items():
        for record_xml in re.findall(rb"(?s)<ABR[\s>].*?(?:</ABR\s*>|\Z)", content):
            yield document_id, parse_xml_root(record_xml)


def is_valid_business(row: tuple) -> bool:
    abn, name, _, status, _, postcode, _, start_date = (
        value or "" for value in row[:8]
    )
    try:
        has_started = date.fromisoformat(start_date) <= date(2025, 6, 30)
    except ValueError:
        return False
    has_abn_and_name = re.fullmatch("[0-9]{11}", abn) and name.strip(" ")
    return bool(
        has_started
        and has_abn_and_name
        and status in ("ACT", "CAN")
        and len(postcode) == 4
    )


def get_latest_valid_records(data_dir: str) -> dict[str, tuple]:
    """Map each ABN to the fields, record ID and landing time of its latest valid record."""
    rows = [
        (*extract_register_fields(root), record_id, ts)
        for record_id, root, ts in read_well_formed_records(data_dir)
    ]
    return {
        row[0]: row
        for row in sorted(filter(is_valid_business, rows), key=lambda row: row[::-1])
    }
