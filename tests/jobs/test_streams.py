"""Tests that a restarted stream produces the same table as an uninterrupted one."""

import os
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmlink.plans.ingest.pages import capped_web_ingest
from firmlink.plans.models.staging import stg_web
from firmlink.session import BATCH_BYTES
from firmlink.sinks.tables import KeyedTable, Warehouse
from firmlink.streaming.arrivals import DEFAULT_NUM_BATCHES, watch_folder
from firmlink.streaming.ingest import (
    incremental_ingest_to_stage,
    page_sightings,
    start_web_stage,
    stream_register_upsert,
    stream_wat_ingest,
    stream_web_stage,
)
from firmlink.streaming.matching import (
    stream_exact_match,
    stream_likely_match,
    stream_two_sided_match,
)
from firmlink.streaming.monitoring import stream_daily_quality
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, to_multiset, stated

# Maps each stream that has a reference SQL query to the last table its micro-batches write.
STREAM_OUTPUT_TABLES = {
    stream_web_stage: "page_sightings",
    stream_exact_match: "exact_links",
    stream_likely_match: "likely_links",
    stream_two_sided_match: "fresh_matches",
    stream_daily_quality: "daily_quality",
}


@pytest.mark.parametrize("job", STREAM_OUTPUT_TABLES)
def test_stream_resumes_after_interruption(
    spark, odd_tables, destination, run_until, job
):
    run_until(
        STREAM_OUTPUT_TABLES[job],
        lambda: job(spark, odd_tables, destination, batches=4),
        nth=2,
    )
    assert_same_rows(
        job(spark, odd_tables, destination, batches=2), stated(job.__name__, odd_tables)
    )


def test_archive_files_are_loaded_once(spark, tables):
    expected = [
        (path, *page, landed_at)
        for path, landed_at, content in by_hand.read_rows(tables, "wat_files")
        for page in by_hand.parse_archive_pages(content)
    ]
    assert_same_rows(stream_wat_ingest(spark, tables), expected)


def test_each_record_is_upserted_or_rejected(spark, tables, destination):
    latest_records = by_hand.get_latest_valid_records(tables).values()
    assert_same_rows(stream_register_upsert(spark, tables, destination), latest_records)
    fields_by_id = {
        record_id: by_hand.extract_register_fields(root)
        for record_id, root, _ in by_hand.read_well_formed_records(tables)
    }
    valid_ids = {
        record_id
        for record_id in fields_by_id
        if by_hand.is_valid_business(fields_by_id[record_id])
    }
    rejected_rows = [
        row
        for row in by_hand.read_rows(tables, "register_records")
        if row[0] not in valid_ids
    ]
    assert_same_rows(
        Warehouse(spark, destination)["rejected_records"].read().drop("failed_rules"),
        rejected_rows,
    )


@pytest.mark.parametrize(
    "job",
    [
        stream_wat_ingest,
        stream_register_upsert,
        stream_web_stage,
        stream_two_sided_match,
    ],
)
def test_batch_replay_is_idempotent(spark, odd_tables, destination, job):
    expected_df = job(spark, odd_tables, destination)
    # Simulate a failure between writing the last batch and committing it to the checkpoint.
    (commit_file,) = Path(destination).glob(
        f"*/_checkpoint/commits/{DEFAULT_NUM_BATCHES - 1}"
    )
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
    assert_same_rows(job(spark, odd_tables, destination), expected_df)
    assert commit_file.exists()


def test_running_stream_ingests_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark)
    landing_dir.mkdir()
    query = start_web_stage(
        watch_folder(spark, str(landing_dir), "web_companies", 1),
        warehouse,
        "0 seconds",
    )
    for count in (1, 2):
        pq.write_table(
            made_up.make_source_table("web_companies", [made_up.page("a", "Mulga")]),
            tmp_path / "part",
        )
        (tmp_path / "part").rename(landing_dir / f"{count}.parquet")
        query.processAllAvailable()
        assert page_sightings(warehouse).read().first().row_count == count
    query.stop()


@pytest.mark.parametrize(
    "source", ["folder of 1", "folder of 3", "stored table", "rewritten file"]
)
def test_rows_added_between_runs_are_ingested_exactly_once(
    spark, tmp_path, destination, source
):
    tables = made_up.write_tables(tmp_path)
    source_rows = []

    def add_source_rows() -> None:
        rows = [
            made_up.page("a", "Mulga"),
            made_up.page(f"s{len(source_rows)}", "Karri"),
        ]
        source_rows.extend(rows)
        if source == "stored table":
            raw_table = Warehouse(spark, tables)["web_companies"]
            raw_table.append(
                spark.createDataFrame(made_up.make_source_table("web_companies", rows)),
                raw_table.next_label("load"),
            )
        elif source == "rewritten file":
            made_up.write_tables(tmp_path, web_companies=source_rows)
        else:
            # Backdate each file from the previous one by more than Spark's default maxFileAge (7 days).
            os.utime(
                made_up.add_file(tables, "web_companies", rows),
                (0, 10**9 - 10**6 * len(source_rows)),
            )

    for num_loads in (3 if source == "folder of 3" else 1, 1, 0):
        for _ in range(num_loads):
            add_source_rows()
        result_df = stream_web_stage(spark, tables, destination).select(
            "url_normalized", "row_count"
        )
        assert_same_rows(result_df, Counter(url for url, *_ in source_rows).items())


def test_batch_size_respects_byte_limit(spark, tmp_path, destination):
    session = spark.newSession()
    tables = made_up.write_tables(tmp_path)
    file_sizes = [
        made_up.add_file(tables, "web_companies", [made_up.page("a", "A")])
        .stat()
        .st_size
        for _ in range(4)
    ]
    session.conf.set(BATCH_BYTES.key, 2 * max(file_sizes))
    stream_daily_quality(session, tables, destination, batches=1)
    assert (
        len(list(Path(destination).glob("daily_quality/_checkpoint/commits/[0-9]")))
        == 2
    )
    assert len(list(Path(destination).rglob("commit=*"))) == 1


def test_staging_includes_pages_from_streaming_and_capped_ingest(
    spark, tmp_path, destination
):
    streamed_payload, capped_payload = (
        made_up.payload(f"https://{name}.au.example/", name)
        for name in ("Mulga", "Karri")
    )
    tables = made_up.write_tables(
        tmp_path,
        wat_files=[("w", made_up.MAY_TIMESTAMP, made_up.warc_record(streamed_payload))],
        wat_records=[("r", 1, "metadata", capped_payload, made_up.MAY_TIMESTAMP)],
    )
    capped_web_ingest(spark, tables, destination)
    assert stream_wat_ingest(spark, tables, destination).count() == 1
    assert_same_rows(
        stg_web(spark, destination).select("company_name"), [("Mulga",), ("Karri",)]
    )


def test_both_loaders_update_the_same_staging_table(
    spark, tables, destination, tmp_path, run_until
):
    landing_times = {
        tuple(row[:2]): row[-1] for row in by_hand.read_rows(tables, "wat_records")
    }
    raw_rows = by_hand.read_rows(tables, "web_companies")
    raw_rows += [
        (*row[2:], landing_times[row[:2]])
        for row in to_multiset(stated("wat_page_extract", tables))
    ]
    for _, landed_at, content in by_hand.read_rows(tables, "wat_files"):
        raw_rows += [
            (*page, landed_at) for page in by_hand.parse_archive_pages(content)
        ]
    combined_tables = made_up.write_tables(tmp_path / "whole", web_companies=raw_rows)
    counts = {
        row[:2]: row[2]
        for row in to_multiset(stated("stream_web_stage", combined_tables))
    }
    expected = [
        (*row[:3], *row[4:], counts[row[4:]])
        for row in to_multiset(stated("stg_web", combined_tables))
    ]

    if raw_rows:
        run_until(
            "web_companies",
            lambda: incremental_ingest_to_stage(spark, tables, destination, 100),
            nth=6,
        )
    assert_same_rows(
        incremental_ingest_to_stage(spark, tables, destination, 700), expected
    )


def test_late_arriving_row_with_earlier_timestamp_replaces_staged_row(
    spark, tmp_path, destination
):
    tables = made_up.write_tables(tmp_path, web_companies=[made_up.page("a", "MULGA")])
    made_up.add_file(tables, "wat_files", [])
    incremental_ingest_to_stage(spark, tables, destination)
    late_record = made_up.warc_record(made_up.payload("https://a.au.example/", "Mulga"))
    made_up.add_file(tables, "wat_files", [("w", datetime(2025, 1, 1), late_record)])
    result_df = incremental_ingest_to_stage(spark, tables, destination)
    assert_same_rows(result_df.select("company_name", "row_count"), [("Mulga", 2)])


def test_keyed_table_compacts_commits(spark):
    table = KeyedTable(
        Warehouse(spark)["numbers"], lambda df: df.distinct(), max_parts=2
    )
    for batch_id in range(4):
        table.upsert(spark.range(batch_id, batch_id + 2), f"batch-{batch_id}")
    assert len(table.table.current_commits()) == 2
    assert_same_rows(table.read(), zip(range(5)))
