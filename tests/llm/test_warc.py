"""Records survive the archive and the files byte for byte. Pages and damage are made up for the test."""

import gzip
import random
import zlib
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1

import pytest
from pyspark.sql.functions import raise_error, substring

from firmlink.llm import content_archive
from firmlink.llm.content_archive import ContentArchive
from firmlink.llm.warc import (
    archive_pages,
    describe_pages,
    read_warc,
    split_records,
    write_warc,
)
from tests.comparing import assert_same_rows, create_df, get_query_plan
from tests.llm.samples import LONG_TEXT, documents

RECORD_SCHEMA = "head binary, payload binary"
LARGE, SMALL = "é" * 500, "é" * 499 + "x"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00" * 40

# Pairs of (page row, ID of the original page if it is a revisit).
PAGES = [
    *(
        ((page_id, f"https://a.example/{page_id}", LARGE), 39 if page_id < 39 else None)
        for page_id in range(40)
    ),
    *(((page_id, "https://b.example/", SMALL), None) for page_id in range(40, 80)),
    ((80, None, None), None),
    ((81, "https://c.example/\r\nWARC-Type: revisit", ""), None),
    ((82, "https://d.example/🌿", LONG_TEXT), None),
    ((-83, "https://e.example/", WARC_LIKE_PAYLOAD), 84),
    ((84, "https://e.example/", WARC_LIKE_PAYLOAD), None),
    ((None, "https://f.example/", LARGE), 39),
]


def record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def members(content: bytes) -> Iterator[bytes]:
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def test_pages_round_trip_through_warc_files(any_session, tmp_path):
    pages = [page for page, _ in PAGES]
    archive = ContentArchive(any_session)
    warc_dir = str(tmp_path / "warc")
    pages_with_duplicates = documents(
        any_session, pages + pages[:3], "page_id long, url string, html string"
    )
    archive_pages(pages_with_duplicates, archive, datetime(2025, 1, 2))
    write_warc(archive.records(), warc_dir, file_bytes=16_000)

    payloads = [(html or "").encode() for *_, html in pages]
    expected = [
        (
            page[0],
            "revisit" if original_id else "response",
            len(payload),
            sha1(payload).hexdigest(),
            original_id,
        )
        for (page, original_id), payload in zip(PAGES, payloads)
    ]
    assert_same_rows(
        describe_pages(read_warc(any_session, warc_dir)).drop("url"), expected
    )
    assert_same_rows(archive.payloads().select("payload"), zip(set(payloads)))


def test_external_records_round_trip_exactly(spark, tmp_path):
    headers = (
        b"WARC-Type: response\r\nContent-Type: application/http\r\nX-Odd:\t\xff  \r\n"
    )
    records = [
        record(headers, b"HTTP/1.0 200 OK\r\nN: %d\r\n\r\n" % i + bytes(range(256)))
        for i in range(3)
    ]
    records += [
        records[0],
        record(b"WARC-Type: warcinfo\r\n", b"a\r\n\r\nb"),
        record(headers, b"cut"),
        record(b"", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )

    ContentArchive(spark, str(tmp_path / "it's here")).store(
        read_warc(spark, str(tmp_path / "in"))
    )
    archive = ContentArchive(spark, str(tmp_path / "it's here"))
    write_warc(archive.records(), str(tmp_path / "out"))
    written = [
        member
        for file in (tmp_path / "out").glob("part-*")
        for member in members(file.read_bytes())
    ]
    assert sorted(written) == sorted(records)
    assert archive.payloads().count() == 2


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    records = spark.range(3, numPartitions=1).selectExpr(
        "binary('h') AS head", "binary(space(id * 9e6)) AS payload"
    )
    write_warc(records, str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("part-*")
    assert list(map(len, members(file.read_bytes()))) == [5, 9_000_005, 18_000_005, 0]


def test_output_files_respect_size_limit(spark, tmp_path):
    rows = [
        (b"h", random.Random(size).randbytes(size)) for size in range(0, 6_000, 30)
    ] + [(b"bare", None)]
    write_warc(
        create_df(spark, rows, RECORD_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
        file_bytes=100_000,
    )
    contents = [file.read_bytes() for file in (tmp_path / "out").glob("part-*")]
    assert 50_000 < max(map(len, contents)) <= 100_000
    assert sorted(members(b"".join(contents))) == sorted(
        head + (body or b"") + b"\r\n\r\n" for head, body in rows
    )


def test_incremental_batches_store_only_new_payloads(any_session):
    first_batch = [(b"a%d" % i, b"page %d" % min(i, 20)) for i in range(40)]
    second_batch = [(b"b%d" % i, b"page %d" % i) for i in range(10, 30)] + [
        (b"bare", b"")
    ]
    new_session = any_session.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")

    archive = ContentArchive(any_session)
    archive.store(create_df(any_session, first_batch, RECORD_SCHEMA), "may")
    for _ in range(2):
        ContentArchive(new_session, archive.folder).store(
            create_df(new_session, second_batch, RECORD_SCHEMA), "june"
        )
    assert_same_rows(archive.records(), first_batch + second_batch)
    assert_same_rows(
        archive.payloads().select("payload"), [(b"page %d" % i,) for i in range(30)]
    )


def test_failed_batch_is_not_committed(spark):
    archive = ContentArchive(spark)
    records = create_df(spark, [(b"head", b"payload")], RECORD_SCHEMA)
    failing_headers = records.select(
        "head", raise_error("stopped for the test").cast("binary").alias("address")
    )
    with pytest.raises(Exception, match="stopped for the test"):
        archive.store_parts(failing_headers, records, "may")
    with pytest.raises(FileNotFoundError):
        archive.records()
    archive.store(records, "may")
    assert_same_rows(archive.records(), records)


def test_reading_records_does_not_shuffle_bucketed_payloads(cramped):
    archive = ContentArchive(cramped)
    for batch_count in (1, 2):
        archive.store(
            create_df(
                cramped,
                [(b"head", b"payload %d" % batch_count), (b"bare", None)],
                RECORD_SCHEMA,
            )
        )
        plan = get_query_plan(archive.records())
        assert (
            plan.count("Bucketed: true") == batch_count
            and plan.count("Arguments: hashpartitioning") == 1
        )


def test_content_address_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(
        content_archive,
        "address_of",
        lambda payload: substring(payload, 1, 1).alias("address"),
    )
    with pytest.raises(Exception, match="share an address"):
        ContentArchive(spark).store(
            create_df(spark, [(b"a", b"same start"), (b"b", b"second")], RECORD_SCHEMA)
        )


def test_missing_payload_raises(spark):
    archive = ContentArchive(spark)
    archive.store_parts(
        create_df(spark, [(b"a", b"nowhere")], "head binary, address binary"),
        create_df(spark, [], RECORD_SCHEMA),
    )
    with pytest.raises(Exception, match="lost or damaged"):
        archive.records().collect()


@pytest.mark.parametrize(
    "content",
    [record(b"", b"block")[:-1], record(b"", b"block")[:15], b"no record\r\n\r\n"],
)
def test_corrupt_file_raises(content):
    with pytest.raises(ValueError):
        list(split_records(content))
