"""Test that ingestion matches the Python reference implementation and loads each file exactly once."""

import gzip
from collections import Counter

import pytest

from firmlink.defaults import RUN_TIME
from firmlink.plans.ingest.crawls import crawl_progress, wat_download_list
from firmlink.plans.ingest.loads import (
    ingest_all_sources,
    ingest_register_archives,
    ingest_register_documents,
    ingest_web_archives,
    load_documents,
    load_register,
    load_web,
)
from firmlink.plans.ingest.pages import capped_web_ingest, wat_record_scan
from firmlink.schemas import RAW_TABLES
from firmlink.sinks.tables import Warehouse
from firmlink.sources.landing import Landing
from firmlink.sources.tables import read_table
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, to_multiset, stated


def read_landed_paths(data_dir: str) -> set[str]:
    return {
        row[0]
        for name in ("wat_files", "wat_records")
        for row in by_hand.read_rows(data_dir, name)
    }


def test_web_archives(spark, tables):
    assert_same_rows(ingest_web_archives(spark, tables), by_hand.expected_pages(tables))


def test_register_archives(spark, tables):
    assert_same_rows(
        ingest_register_archives(spark, tables), by_hand.expected_businesses(tables)
    )


def test_documents_are_loaded_once_and_counted(spark, tables, destination, run_until):
    records = list(by_hand.read_document_records(tables))
    expected = [
        (doc_id, *by_hand.extract_register_fields(root))
        for doc_id, root in records
        if root is not None
    ]
    run_until(
        "register_entities",
        lambda: ingest_register_documents(spark, tables, destination),
    )
    counts = load_documents(
        read_table(spark, tables, "register_documents"),
        Warehouse(spark, destination),
        RUN_TIME,
    )
    assert counts == Counter(
        documents=len(by_hand.reassemble_documents(tables)),
        written_rows=len(expected),
        malformed_records=len(records) - len(expected),
    )
    ingest_register_archives(spark, tables, destination)
    assert_same_rows(ingest_register_documents(spark, tables, destination), expected)


def test_record_scan(spark, tables):
    expected = [
        (path, record_number, *record)
        for path, _, content in by_hand.read_rows(tables, "wat_files")
        for record_number, record in enumerate(
            by_hand.parse_warc_records(content), start=1
        )
    ]
    assert_same_rows(wat_record_scan(spark, tables), expected)


def test_download_list(spark, tables):
    landed = read_landed_paths(tables)
    expected = [
        (crawl_id, path, f"base/{path}", count, path in landed)
        for (crawl_id, path), count in by_hand.listed_files(tables).items()
    ]
    assert_same_rows(wat_download_list(spark, tables, base_address="base/"), expected)


def test_download_list_filters_by_year(spark, odd_tables):
    assert_same_rows(
        wat_download_list(spark, odd_tables, year=2024).select("wat_path"), [("w3",)]
    )


def test_crawl_progress(spark, tables):
    landed = read_landed_paths(tables)
    listed = by_hand.listed_files(tables)
    expected = []
    for crawl_number, crawl_id in enumerate(by_hand.read_crawl_ids(tables), start=1):
        contents = [
            data
            for _, row_crawl_id, data in by_hand.read_rows(tables, "path_lists")
            if row_crawl_id == crawl_id
        ]
        unreadable_count = sum(
            by_hand.parse_path_list(content) is None for content in contents
        )
        paths = {path for row_crawl_id, path in listed if row_crawl_id == crawl_id}
        expected.append(
            (
                crawl_id,
                crawl_number,
                len(contents),
                unreadable_count,
                len(paths),
                len(paths & landed),
            )
        )
    assert_same_rows(crawl_progress(spark, tables), expected)


def test_increasing_budget_appends_pages_without_duplicates(
    spark, odd_tables, destination
):
    pages = sorted(to_multiset(stated("wat_page_extract", odd_tables)))
    for budget in (0, 5, 5, 70, 1_000):
        assert_same_rows(
            capped_web_ingest(spark, odd_tables, destination, budget=budget),
            pages[:budget],
        )
        stored_df = Warehouse(spark, destination)["web_companies"].read()
        assert_same_rows(stored_df.drop("ingested_at"), pages[:budget])


@pytest.mark.parametrize("first_kept", [20, 97])
def test_capped_ingest_scans_until_budget_is_reached(spark, tmp_path, first_kept):
    urls = [
        f"https://{i}.{'au' if i >= first_kept else 'nz'}.example/" for i in range(100)
    ]
    records = [
        (f"{i:02d}", 1, "metadata", made_up.payload(url), made_up.MAY_TIMESTAMP)
        for i, url in enumerate(urls)
    ]
    actual = capped_web_ingest(
        spark, made_up.write_tables(tmp_path, wat_records=records), budget=2
    )
    assert_same_rows(actual.select("url"), zip(urls[first_kept : first_kept + 2]))


def test_loads_report_their_counts(spark, odd_tables):
    args = Landing.from_tables(spark, odd_tables), Warehouse(spark), RUN_TIME
    page_count = len(by_hand.expected_pages(odd_tables))
    business_count = len(by_hand.expected_businesses(odd_tables))
    assert load_web(*args) == Counter(listed_files=7, written_rows=page_count)
    assert load_register(*args) == Counter(
        xml_members=6,
        malformed_members=2,
        unreadable_archives=2,
        records=business_count,
    )
    assert load_register(*args).total() == 0


@pytest.mark.parametrize(
    "stop", [("web_files", 1), ("web_companies", 2), ("register_entities", 2)], ids=str
)
def test_interrupted_or_repeated_run_loads_each_file_once(
    spark, odd_tables, destination, run_until, stop
):
    table, nth = stop
    run_until(table, lambda: ingest_all_sources(spark, odd_tables, destination), nth)
    ingest_all_sources(spark, odd_tables, destination)
    rerun_df = ingest_all_sources(spark, odd_tables, destination)
    report = {source: counts for source, *counts in rerun_df.collect()}

    added = {
        "web": by_hand.expected_pages(odd_tables),
        "register": by_hand.expected_businesses(odd_tables),
    }
    for source, name in RAW_TABLES.items():
        initial_rows = by_hand.read_rows(odd_tables, name)
        new_rows = [(*row, RUN_TIME) for row in added[source]]
        assert_same_rows(read_table(spark, destination, name), initial_rows + new_rows)
        assert report[source] == [
            len(initial_rows),
            len(new_rows),
            len(initial_rows + new_rows),
        ]


def test_initial_rows_are_seeded_even_after_earlier_load(
    spark, odd_tables, destination
):
    num_loaded = ingest_web_archives(spark, odd_tables, destination).count()
    num_initial = len(by_hand.read_rows(odd_tables, "web_companies"))
    for source in (odd_tables, destination):
        report = ingest_all_sources(
            spark, source, destination, landing=Landing.from_tables(spark, odd_tables)
        )
        assert_same_rows(
            report.filter("raw_table = 'web'"),
            [("web", num_initial, num_loaded, num_initial + num_loaded)],
        )


def test_landing_directory_is_ingested_incrementally(
    spark, tmp_path, empty_tables, destination
):
    root = tmp_path / "landing"
    crawl_dir = root / "crawl-data/CC-MAIN-2025-07"
    crawl_dir.mkdir(parents=True)
    paths = [f"crawl-data/{crawl_dir.name}/{i}.warc.wat.gz" for i in range(2)]
    (root / "index.json").write_text(f'[{{"id": "{crawl_dir.name}"}}]')
    (crawl_dir / "wat.paths.gz").write_bytes(gzip.compress("\n".join(paths).encode()))

    for count, path in enumerate(paths, start=1):
        (root / path).write_bytes(
            made_up.warc_record(made_up.payload("https://a.au.example/", "Mulga"))
        )
        document = f"<Transfer>{made_up.make_register_xml(count, 'Mulga')}</Transfer>"
        (root / f"{count}.zip").write_bytes(
            made_up.make_zip_archive({"a.xml": document})
        )
        landing = Landing.from_folder(spark, str(root))
        report = ingest_all_sources(spark, empty_tables, destination, landing=landing)
        assert_same_rows(report, [(source, 0, count, count) for source in RAW_TABLES])
        # Write an invalid checksum so that Spark fails if it rereads an already loaded file.
        for file in (root / path, root / f"{count}.zip"):
            file.with_name(f".{file.name}.crc").write_bytes(
                b"crc\0\0\0\2\0" + bytes(64)
            )
