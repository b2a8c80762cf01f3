"""Test data builders. All names, addresses, numbers and corrupt files are synthetic."""

import gzip
import io
import json
import os
import random
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from firmlink.schemas import SOURCE_SCHEMAS
from firmlink.sources.tables import table_path

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

MAY_TIMESTAMP = datetime(2025, 5, 10)


def make_source_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    columns = (column.split() for column in SOURCE_SCHEMAS[name].split(","))
    schema = pa.schema([(column, _TYPES[data_type]) for column, data_type in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all source tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_source_table(name, tables.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def add_file(data_dir: str, name: str, rows: Iterable[tuple]) -> Path:
    """Add a Parquet file to a source table. A single-file table is assumed empty and replaced with a directory."""
    table_dir = Path(table_path(data_dir, name))
    if table_dir.is_file():
        table_dir.unlink()
        table_dir.mkdir()
    file = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_source_table(name, rows), file)
    return file


def corrupt_file(file: Path, keep: slice = slice(0)) -> None:
    """Overwrite all bytes outside ``keep``, preserving size and mtime, so tests can detect reads of the file."""
    original_stat = file.stat()
    content = bytearray(b"\xff" * file.stat().st_size)
    content[keep] = file.read_bytes()[keep]
    file.write_bytes(content)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def make_business_row(
    abn: int, name: str, loaded_at: datetime | None = MAY_TIMESTAMP, status: str = "ACT"
) -> tuple:
    return f"{abn:011d}", name, "Trust", status, "", "0800", "NT", "20010203", loaded_at


def page(
    site: str,
    title: str,
    loaded_at: datetime | None = MAY_TIMESTAMP,
    industry: str = "",
) -> tuple:
    return f"https://{site}.au.example/", title, industry, loaded_at


def payload(
    url: str | None, title: str | None = None, tags: Iterable[dict] = ()
) -> str:
    head = {"Title": title, "Metas": list(tags)}
    envelope = {
        "WARC-Header-Metadata": {"WARC-Target-URI": url},
        "Payload-Metadata": {
            "HTTP-Response-Metadata": {"HTML-Metadata": {"Head": head}}
        },
    }
    return json.dumps({"Envelope": envelope}, ensure_ascii=False)


def warc_record(content: str, kind: str = "metadata") -> bytes:
    body = content.encode()
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n"
    return gzip.compress(header.encode() + body + b"\r\n\r\n")


def make_register_xml(
    abn: int, name: str, status: str = "ACT", other_names: Iterable[str] = ()
) -> str:
    def make_name_xml(text: str) -> str:
        inner = f"<NonIndividualNameText>{escape(text)}</NonIndividualNameText>"
        return f"<NonIndividualName>{inner}</NonIndividualName>"

    address_xml = (
        "<AddressDetails><State>NT</State><Postcode>0800</Postcode></AddressDetails>"
    )
    return (
        f'<ABR><ABN status="{status}" ABNStatusFromDate="20010203">{abn:011d}</ABN>'
        "<EntityType><EntityTypeText>Trust</EntityTypeText></EntityType>"
        f"<MainEntity>{make_name_xml(name)}<BusinessAddress>{address_xml}</BusinessAddress></MainEntity>"
        + "".join(
            f"<OtherEntity>{make_name_xml(other_name)}</OtherEntity>"
            for other_name in other_names
        )
        + "</ABR>"
    )


def make_zip_archive(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return content.getvalue()


def make_document_blocks(document_id: int, text: str, size: int) -> list[tuple]:
    """Split a document into ``register_documents`` rows, in reverse order and with every third block duplicated."""
    content = text.encode()
    offsets = range(0, max(len(content), 1), size)
    rows = [
        (document_id, i, MAY_TIMESTAMP, content[pos : pos + size])
        for i, pos in enumerate(offsets, start=1)
    ]
    return rows[::-1] + rows[::3]


def add_typos(
    text: str, num_edits: int, rng: random.Random, alphabet: str = "abeé🌿 "
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


_NAMES = [
    "Home",
    "Holme",
    "a",
    "ab",
    "\t",
    "Pty Ltd",
    "--",
    "Café Zürich Pty. Ltd.",
    "公司 🌿",
    "The Trustee for Wattle Trust",
    "Wattle & Co",
    "Wattle Co Co",
    "Banksia Works Pty Ltd",
    "Banksia Works",
    "Works Banksia",
    "Long " * 60 + "Name",
    *(
        f"{place} {trade} Pty Ltd"
        for place in ("Mulga", "Karri", "Jarrah", "Mallee", "Gidgee")
        for trade in ("Plumbing", "Bakery", "Legal")
    ),
]
_TITLE_FORMS = ["{}"] * 6 + [
    " {} ",
    "About | {}",
    "{}: Shop - Sale",
    "|| {} \N{EN DASH} x",
    "See {} now",
]
_BAD_URLS = [
    None,
    "",
    "http://a.au.example:80/",
    "http://u@a.au.example/",
    "http://a.au.example?x=1",
    "http:///a.b",
    "http://a.",
    "HTTP://a\n.au.example",
    "http://a.au.example://b",
    "http://intranet/\n.x",
    " http://a.au.example/",
    "ftp://a.au.example/",
    "a.au.example",
    f"http://{'h' * 250}.au/",
    f"http://{'h' * 251}.au/",
    "http://a.example/song.audio",
    "http://A.AU.EXAMPLE/",
]
_INDUSTRIES = [
    None,
    "",
    "Retail",
    " retail ",
    "Mining - Energy",
    "Pipes in NT 0800",
    "a & b",
    "Café",
]
_BAD_DATES = [
    None,
    "",
    "20250701",
    "20230229",
    "00000101",
    "2001-0203",
    "2001-2-3",
    "20010203\n",
]
_RECORD = make_register_xml(1, "Café 公司 🌿 & Co")
_DOCUMENTS = [
    f"\ufeff<?xml version='1.0'?>\r\n<T><ABRSource>x</ABRSource>{_RECORD}\r\n<U>{_RECORD * 2}</U></T>",
    "<T>"
    + _RECORD.replace("ABR>", "ABR\n>")
    + _RECORD.replace("<ABN ", "<ABRSource/><ABN ")
    + "</T>",
    f"<T>{_RECORD.replace('&amp;', '&')}{_RECORD}{_RECORD.replace('</State>', '')}{_RECORD}</T>",
    *(f"<T>{_RECORD}{_RECORD[:-trim_length]}" for trim_length in (1, 5, 6, 40)),
    _RECORD,
    "<T/>",
    "503 unavailable",
    "",
]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate source table rows with nulls, duplicates, ties, near matches and hot keys."""
    rng = random.Random(1)

    def maybe_replace(value, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    def make_name() -> str:
        text = add_typos(rng.choice(_NAMES), rng.choice([0, 0, 0, 0, 1, 2, 3]), rng)
        return rng.choice([text, text, text.upper()])

    def make_timestamp() -> datetime:
        boundaries = [datetime(2025, month, 1) for month in (4, 5, 6)] + [
            datetime(2024, 12, 31)
        ]
        timestamp = datetime(2025, 1, 1) + timedelta(
            weeks=rng.randrange(27), microseconds=rng.randrange(2)
        )
        return maybe_replace(timestamp, boundaries)

    def make_url() -> str | None:
        site = rng.choice(
            ["directory", "www.banksia-works", "wattle", "karrilegal", *range(40)]
        )
        url = f"https://{site}.au.example/{rng.randrange(3)}"
        return maybe_replace(maybe_replace(url, [url.upper(), f"{url} "]), _BAD_URLS)

    def make_title() -> str | None:
        text = (
            "Home"
            if rng.random() < 0.3
            else rng.choice(_TITLE_FORMS).format(make_name())
        )
        return maybe_replace(text, [None, "", "  "])

    def make_register_row() -> tuple:
        abn = rng.choice([1, rng.randrange(90), rng.randrange(90)])
        return (
            maybe_replace(f"{abn:011d}", [None, "1", "1" * 11 + "\n"]),
            maybe_replace(make_name(), [None, "", " ", " Home "]),
            rng.choice(["Trust", " TRUST ", "Company", "fund", "Guild", "", None]),
            maybe_replace(rng.choice(["ACT", "ACT", "CAN"]), [None, "act"]),
            maybe_replace("", [None, " 1 High St "]),
            maybe_replace(rng.choice(["0800", "2000", "ABÇD"]), [None, "800"]),
            rng.choice(["NT", "nsw", " NSW", "", None]),
            maybe_replace(
                rng.choice(["20010203", "2001-02-03", "20250305", "2025-06-30"]),
                _BAD_DATES,
            ),
            maybe_replace(make_timestamp(), [None]),
        )

    def make_page_payload() -> str | None:
        names = ["description", "Industry", " industry", "viewport", None]
        tags = [
            {"name": rng.choice(names), "content": rng.choice(_INDUSTRIES)}
            for _ in range(3)
        ]
        text = payload(
            make_url(), maybe_replace(make_title(), ["\xa0Home\u3000"]), tags
        )
        return maybe_replace(
            text, [None, "", "{}", "[]", "null", text[:-1], f"{text} x", f"[{text}]"]
        )

    def make_record_xml() -> str | None:
        status = rng.choice(["ACT", "CAN", "ACT", "?"])
        text = make_register_xml(
            rng.randrange(120), f"\xa0{make_name()}", status, [make_name(), " HOME", ""]
        )
        return maybe_replace(
            text, [None, "", text[:-3], text + text, "<ABR/>", "<Other/>"]
        )

    def make_register_zip() -> bytes:
        records = "".join(
            make_register_xml(rng.randrange(120), make_name()) for _ in range(9)
        )
        members = {
            "a.xml": f"<T>{records}</T>",
            "d/b.xml": f"<T><U>{records}<ABR/></U></T>",
        }
        return make_zip_archive(
            members | {"c.xml": f"<T>{records}", "d/": "", "e.XML": f"<T>{records}</T>"}
        )

    web_rows = [
        (
            make_url(),
            make_title(),
            rng.choice(_INDUSTRIES),
            maybe_replace(make_timestamp(), [None]),
        )
        for _ in range(500)
    ]
    register_rows = [make_register_row() for _ in range(300)]
    records = [
        (
            f"file-{i % 3}",
            i,
            maybe_replace("metadata", [None, "Metadata"]),
            make_page_payload(),
            make_timestamp(),
        )
        for i in range(300)
    ]
    wat_files = [
        b"".join(warc_record(make_page_payload() or "") for _ in range(20))
        for _ in range(4)
    ]
    wat_files += [wat_files[0][:-30], b"", b"not gzip"]
    paths = gzip.compress(b"w0\r\nw1\n\nw1\nw4\nw5\nw6\nfile-1\nabsent \n")
    register_zips = [
        make_register_zip(),
        make_register_zip(),
        make_register_zip()[:-9],
        make_zip_archive({}),
        b"",
    ]
    pairs = [
        (f"{rng.randrange(9):011d}", make_name(), make_url() or "", make_title() or "")
        for _ in range(60)
    ]
    return {
        "web_companies": web_rows + web_rows[:40],
        "register_entities": register_rows + register_rows[:30],
        "entity_types": [("Trust",), ("Company",), ("fund",), ("Fund",), ("Unused",)],
        "crawl_listings": [
            (
                1,
                MAY_TIMESTAMP,
                '["CC-MAIN-2025-9", "CC-MAIN-2025-19", "CC-MAIN-2024-1", "CC-MAIN-2025-',
            ),
            (2, MAY_TIMESTAMP, "CC-MAIN-2025-9 cc-main-2025-3 CC-MAIN-2025-07x"),
            (3, MAY_TIMESTAMP, None),
        ],
        "path_lists": [
            (1, "CC-MAIN-2025-9", paths),
            (2, "CC-MAIN-2025-19", paths),
            (3, "CC-MAIN-2025-9", gzip.compress(b"w2\n")[:-4]),
            (4, "CC-MAIN-2025-9", gzip.compress(b"w2\n\xff")),
            (5, "CC-MAIN-2025-9", None),
            (6, "CC-MAIN-2024-1", gzip.compress(b"w3")),
        ],
        "wat_files": [
            (f"w{i}", make_timestamp(), content) for i, content in enumerate(wat_files)
        ],
        "wat_records": records + records[:25],
        "register_archives": [
            (f"z{i}", MAY_TIMESTAMP, content) for i, content in enumerate(register_zips)
        ],
        "register_records": [
            (i, "r.xml", make_record_xml(), make_timestamp()) for i in range(200)
        ],
        "match_reviews": [
            (i, *rng.choice(pairs), rng.choice([True, False, None]), make_timestamp())
            for i in range(150)
        ],
        "register_documents": [
            row
            for i, text in enumerate(_DOCUMENTS)
            for row in make_document_blocks(i, text, 7 + 31 * i)
        ],
    }
