"""Test that warehouse tables stay correct across incremental loads, interruptions and reruns."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmlink.defaults import LOAD_CUTOFF
from firmlink.plans.maintenance.compaction import compact_web, raw_web_compaction
from firmlink.plans.maintenance.matches import (
    current_presence_sync,
    likely_matches_incremental,
    presence_incremental,
)
from firmlink.plans.maintenance.merges import register_upsert, web_stage_merge
from firmlink.sinks.tables import Warehouse
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, stated


def expected_upsert_rows(data_dir: str) -> list[tuple]:
    def nulls_first_key(row: tuple) -> list[tuple]:
        return [(value is not None, value) for value in (row[-1], *row)]

    valid_rows = filter(
        by_hand.is_valid_business, by_hand.read_rows(data_dir, "register_entities")
    )
    rows_by_abn = {
        row[0]: (*row, "kept") for row in sorted(valid_rows, key=nulls_first_key)
    }
    for abn, (*new_fields, _, landed_at) in by_hand.get_latest_valid_records(
        data_dir
    ).items():
        *existing_fields, loaded_at, _ = rows_by_abn.get(abn, (None, None))
        if loaded_at and landed_at < loaded_at:
            rows_by_abn[abn] = (*existing_fields, loaded_at, "stale")
        elif existing_fields == new_fields:
            rows_by_abn[abn] = (*existing_fields, loaded_at, "unchanged")
        else:
            rows_by_abn[abn] = (
                *new_fields,
                landed_at,
                "updated" if existing_fields else "inserted",
            )
    return list(rows_by_abn.values())


def test_register_upsert(spark, tables, destination, run_until):
    run_until(
        "register_current", lambda: register_upsert(spark, tables, destination), nth=2
    )
    expected = expected_upsert_rows(tables)
    assert_same_rows(register_upsert(spark, tables, destination), expected)
    assert (
        register_upsert(spark, tables, destination)
        .filter("action IN ('inserted', 'updated')")
        .isEmpty()
    )
    assert_same_rows(
        Warehouse(spark, destination)["register_current"].read(),
        [row[:-1] for row in expected],
    )


def test_merge_preserves_existing_rows_and_ids(
    spark, odd_tables, destination, run_until
):
    run_until(
        "web_stage", lambda: web_stage_merge(spark, odd_tables, destination), nth=2
    )
    first_load_df = Warehouse(spark, destination)["web_stage"].read()
    merged_df = web_stage_merge(spark, odd_tables, destination)
    assert_same_rows(merged_df.filter("load_no = 1"), first_load_df)
    assert (
        merged_df.filter("load_no = 2").agg({"auto_id": "min"}).first()[0]
        == first_load_df.count() + 1
    )
    assert_same_rows(web_stage_merge(spark, odd_tables, destination), merged_df)


@pytest.mark.parametrize("table", ["web_keys", "presence"])
def test_monthly_matching_resumes_from_interrupted_month(
    spark, odd_tables, destination, run_until, table
):
    run_until(
        table, lambda: presence_incremental(spark, odd_tables, destination), nth=3
    )
    presence_table = Warehouse(spark, destination)["presence"]
    completed_commits = presence_table.current_commits()
    for _ in range(2):
        actual = presence_incremental(spark, odd_tables, destination)
        assert_same_rows(actual, stated("presence_incremental", odd_tables))
    assert presence_table.current_commits()[:2] == completed_commits


def test_late_arriving_rows_are_backfilled_into_their_month_on_next_run(
    spark, tmp_path, destination
):
    tables = made_up.write_tables(
        tmp_path,
        register_entities=[made_up.make_business_row(1, "Mulga", datetime(2025, 3, 9))],
    )
    batches = [
        ([made_up.page("a", "Mulga")], {"a": 5}),
        (
            [
                made_up.page("b", "Mulga"),
                made_up.page("c", "Mulga", datetime(2025, 2, 1)),
            ],
            {"a": 5, "b": 5, "c": 3},
        ),
        ([made_up.page("a", "Mulga", datetime(2025, 4, 30))], {"a": 4, "b": 5, "c": 3}),
    ]
    for pages, month_by_site in batches:
        made_up.add_file(tables, "web_companies", pages)
        actual = presence_incremental(spark, tables, destination).select(
            "url_normalized", "added_month"
        )
        expected = [
            (f"https://{site}.au.example/", date(2025, month, 1))
            for site, month in month_by_site.items()
        ]
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", [presence_incremental, likely_matches_incremental])
def test_processed_rows_are_not_reread(spark, tmp_path, destination, job):
    tables = made_up.write_tables(
        tmp_path, register_entities=[made_up.make_business_row(1, "Mulga", LOAD_CUTOFF)]
    )
    processed_file = made_up.add_file(
        tables, "web_companies", [made_up.page("a", "Mulga")]
    )
    job(spark, tables, destination)
    made_up.corrupt_file(
        processed_file,
        keep=slice(-pq.read_metadata(processed_file).serialized_size - 8, None),
    )
    output_paths = set(Path(destination).rglob("*"))
    assert job(spark, tables, destination).count() == 1
    assert set(Path(destination).rglob("*")) == output_paths
    made_up.add_file(tables, "web_companies", [made_up.page("b", "Mulga")])
    assert job(spark, tables, destination).count() == 2


def test_registration_is_matched_only_from_its_start_date(spark, tmp_path, destination):
    register = [made_up.make_business_row(1, "Mulga", None)]
    web = [made_up.page("a", "Mulga", None)]
    tables = made_up.write_tables(
        tmp_path, register_entities=register, web_companies=web
    )
    counts = [
        presence_incremental(spark, tables, destination, datetime(2001, 2, day)).count()
        for day in (2, 3)
    ]
    assert counts == [0, 1]


def test_new_likely_matches_are_appended_once(spark, odd_tables, destination):
    for _ in range(2):
        likely_matches_incremental(spark, odd_tables, destination)
    stored_df = Warehouse(spark, destination)["likely_matches"].read()
    assert_same_rows(stored_df, stated("likely_matches_incremental", odd_tables))


def test_sync_retains_only_current_links(spark, odd_tables, destination):
    changes_df = current_presence_sync(spark, odd_tables, destination)
    current_df = changes_df.filter("action <> 'deleted'").drop("action")
    assert_same_rows(
        Warehouse(spark, destination)["current_presence"].read(), current_df
    )
    rerun_df = current_presence_sync(spark, odd_tables, destination)
    assert_same_rows(rerun_df, current_df.selectExpr("*", "'unchanged'"))


def test_compaction_partitions_by_load_date_and_is_idempotent(
    spark, odd_tables, destination
):
    compacted = raw_web_compaction(spark, odd_tables, destination).toArrow()
    assert_same_rows(raw_web_compaction(spark, odd_tables, destination), compacted)
    parquet_df = spark.read.parquet(f"{destination}/web_compacted")
    assert_same_rows(parquet_df.select(*compacted.column_names), compacted)
    assert_same_rows(compact_web(parquet_df), compacted)
    partition_dirs = {Path(file).parent.name for file in parquet_df.inputFiles()}
    assert {
        "load_date=2025-01-01",
        "load_date=__HIVE_DEFAULT_PARTITION__",
    } <= partition_dirs
