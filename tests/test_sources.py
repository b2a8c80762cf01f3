"""Tests for source readers on valid and corrupt input. All corruption is synthetic."""

import gzip
import zipfile
import zlib

from firmlink.schemas import REGISTER_FIELDS, SOURCE_SCHEMAS
from firmlink.sources import register_zip
from firmlink.sources.crawls import listed_files, read_path_lists
from firmlink.sources.pages import extract_pages
from firmlink.sources.register_documents import land_documents, read_documents
from firmlink.sources.register_xml import parse_register_xml, read_register_xml
from firmlink.sources.warc import scan_warc_files
from tests import by_hand
from tests.comparing import assert_same_rows, create_df
from tests.made_up import (
    make_document_blocks,
    payload,
    make_register_xml,
    warc_record,
    make_zip_archive,
)

URL = "https://a.au.example/"


def scan_records(spark, files: dict[str, bytes]):
    records_df = scan_warc_files(
        create_df(spark, files.items(), "name string, file_bytes binary")
    )
    return records_df.select("name", "record_no", "payload")


def test_warc_payloads_round_trip(spark):
    texts = [
        "",
        "é🌿",
        "a\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n",
        str(list(range(50_000))),
    ]
    gzip_members = b"".join(map(warc_record, texts))
    files = {
        "members": gzip_members,
        "solid": gzip.compress(gzip.decompress(gzip_members)),
    }
    expected = [
        (name, record_no, text)
        for name in files
        for record_no, text in enumerate(texts, start=1)
    ]
    assert_same_rows(scan_records(spark, files), expected)


def test_warc_truncated_at_any_offset_keeps_complete_records(spark):
    warc_bytes = warc_record("first") + warc_record("second")
    files = {str(length): warc_bytes[:length] for length in range(len(warc_bytes) + 1)}
    expected = [
        (name, record_no, record[2])
        for name, content in files.items()
        for record_no, record in enumerate(by_hand.parse_warc_records(content), start=1)
    ]
    assert_same_rows(scan_records(spark, files), expected)


def test_warc_scan_stops_at_first_corrupt_record(spark):
    valid_record = warc_record("kept")
    bad_checksum = valid_record[:-8] + b"\0\0\0\0" + valid_record[-4:]
    corrupt_chunks = {
        "noise": b"noise",
        "checksum": bad_checksum,
        "no record": gzip.compress(b"x\r\n\r\n"),
    }
    files = {
        name: valid_record + chunk + valid_record
        for name, chunk in corrupt_chunks.items()
    }
    assert_same_rows(scan_records(spark, files), [(name, 1, "kept") for name in files])


def test_extracts_pages_only_from_well_formed_json_objects(spark):
    tags = [
        {"content": "nameless"},
        None,
        {"name": "INDUSTRY"},
        {"name": "description", "content": "late"},
    ]
    valid = payload(URL, "\xa0Mulga\n", [{"name": "Description", "content": " Pipes "}])
    expected = {
        valid: (URL, "Mulga", "Pipes"),
        f" {valid}\n": (URL, "Mulga", "Pipes"),
        valid.replace(".au", "\\u002eau"): (URL, "Mulga", "Pipes"),
        payload(URL, None, tags): (URL, "", ""),
    }
    malformed = [
        valid[:-1],
        f"{valid}}}",
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
        None,
    ]
    malformed += [
        f'{valid}],"x":[1',
        f'{valid},null],"x":[1',
        f"{valid}]}}",
        f"{valid},",
        "",
    ]
    texts = [*expected, *malformed, payload(URL.upper()), payload(None, ".au")]
    records_df = create_df(
        spark,
        [("metadata", text) for text in texts],
        "warc_type string, payload string",
    )
    assert_same_rows(
        extract_pages(records_df).select("url", "company_name", "industry"),
        expected.values(),
    )


def test_long_path_list_is_read_with_lines_intact(spark):
    paths = [f"crawl/é{i}.wat.gz" for i in range(20_000)]
    content = gzip.compress("\r\n".join(paths).encode())
    path_lists_df = create_df(
        spark, [("c", content)], "crawl_id string, file_bytes binary"
    )
    result_df = listed_files(
        read_path_lists(path_lists_df, path_lists_df.select("crawl_id"))
    )
    assert_same_rows(result_df, [("c", path, 1) for path in paths])


VALID_RECORD = make_register_xml(7, "NAME")
XML_RECORDS = [
    VALID_RECORD,
    "<ABR/>",
    "<ABR><ABN>007</ABN><ABN status='CAN'>8</ABN></ABR>",
    "<ABR><ABN status=' ACT '/><MainEntity/></ABR>",
    VALID_RECORD.replace("NAME", "\xa0A &amp; B &#233; <![CDATA[<C>]]> D "),
    VALID_RECORD.replace("NAME", "null"),
    VALID_RECORD.replace("NAME", "A <!-- c --> B"),
    VALID_RECORD.replace("NAME", "A<?note <![CDATA[ ?>B <![CDATA[<!-- kept -->]]>"),
    VALID_RECORD.replace("<MainEntity>", "<MainEntity><NonIndividualName/>"),
    VALID_RECORD.replace(
        "<NonIndividualName>", "<NonIndividualName><NonIndividualNameText/>"
    ),
    VALID_RECORD.replace(
        "<AddressDetails>",
        "<AddressDetails><State>WA</State></AddressDetails><AddressDetails>",
    ),
    VALID_RECORD.replace("MainEntity", "LegalEntity"),
]
XML_ROWS = [
    by_hand.extract_register_fields(by_hand.parse_xml_root(text))
    for text in XML_RECORDS
]
DOCUMENT = (
    f"<?xml version='1.0'?><Transfer><Part>{''.join(XML_RECORDS)}</Part></Transfer>"
)


def test_parses_xml_records_and_flags_malformed_input(spark):
    malformed = [
        None,
        "",
        VALID_RECORD[:-1],
        VALID_RECORD * 2,
        f"{VALID_RECORD}x",
        "<Other/>",
        VALID_RECORD.replace("NAME", "A & B"),
    ]
    malformed += [
        f"{VALID_RECORD}</wrapper>junk",
        f"{VALID_RECORD}<!--",
        VALID_RECORD.replace("NAME", "&am<!-- -->p;"),
    ]
    malformed += [
        VALID_RECORD.replace("NAME", "<!-- a -- b -->"),
        f"{VALID_RECORD}<!DOCTYPE ABR>",
    ]
    prologs = [
        "<!DOCTYPE ABR>",
        "<?xml version='1.0'?>\n<!-- c --><!DOCTYPE ABR [<!ELEMENT ABR ANY>]>\n",
    ]
    texts = [
        *XML_RECORDS,
        *(f"{prolog}{VALID_RECORD}<!-- c -->" for prolog in prologs),
        *malformed,
    ]
    parsed_df = parse_register_xml(create_df(spark, zip(texts), "xml_text string"))
    assert_same_rows(
        parsed_df.filter("is_well_formed").select(*REGISTER_FIELDS),
        XML_ROWS + XML_ROWS[:1] * 2,
    )


def test_reads_only_xml_files_from_directory(spark, tmp_path):
    for name in ("a.xml", "b.txt"):
        (tmp_path / name).write_text(
            f"<T>{VALID_RECORD}{VALID_RECORD.replace('NAME', '&')}</T>",
            encoding="utf-8",
        )
    records = read_register_xml(spark, str(tmp_path)).collect()
    assert [row[:-1] for row in records if row.is_well_formed] == XML_ROWS[:1] and len(
        records
    ) == 2


def test_landed_document_preserves_bytes_and_is_splittable(spark, tmp_path):
    session = spark.newSession()
    landing_dir = tmp_path / "landed"
    session.conf.set("spark.sql.files.maxPartitionBytes", "301")
    land_documents(
        create_df(
            session,
            make_document_blocks(5, DOCUMENT, 11),
            SOURCE_SCHEMAS["register_documents"],
        ),
        str(landing_dir),
    )
    (part_file,) = landing_dir.glob("document_id=5/part-*")
    assert (
        part_file.read_bytes().startswith(DOCUMENT.encode())
        and by_hand.parse_xml_root(part_file.read_bytes()) is not None
    )
    records_df = read_documents(session, str(landing_dir)).select(
        *REGISTER_FIELDS, "is_well_formed"
    )
    assert_same_rows(records_df, [(*row, True) for row in XML_ROWS])


def test_zip_scan_reads_records_only_from_fully_well_formed_members(spark):
    members = {
        "d/a.xml": DOCUMENT,
        "cut.xml": DOCUMENT[:-3],
        "root.xml": VALID_RECORD,
        "b.XML": DOCUMENT,
    }
    archives_df = create_df(
        spark,
        [("a", make_zip_archive(members))],
        "archive_name string, file_bytes binary",
    )
    entries_df = register_zip.scan_register_archives(archives_df)
    assert_same_rows(
        entries_df.filter(entries_df.entry == register_zip.RECORD).select(
            *REGISTER_FIELDS
        ),
        XML_ROWS,
    )


def test_zip_scan_supports_multiple_compression_methods_and_verifies_checksums(spark):
    members = {"a.xml": DOCUMENT}
    checksum = zlib.crc32(DOCUMENT.encode()).to_bytes(4, "little")
    archives = {
        str(method): make_zip_archive(members, method)
        for method in (zipfile.ZIP_STORED, zipfile.ZIP_BZIP2)
    }
    archives["wrong checksum"] = make_zip_archive(members).replace(checksum, bytes(4))
    archives_df = create_df(
        spark, archives.items(), "archive_name string, file_bytes binary"
    )
    entries_df = register_zip.scan_register_archives(archives_df)
    assert_same_rows(
        entries_df.filter(entries_df.entry == register_zip.RECORD).select(
            *REGISTER_FIELDS
        ),
        XML_ROWS * 2,
    )
