"""Tests for warehouse tables, Parquet publishing and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from firmlink.sinks.publishing import ParquetPublisher
from firmlink.sinks.scratch import materialize, scratch_scope
from firmlink.sinks.tables import Warehouse
from tests.comparing import assert_same_rows


def make_failing_df(spark):
    return spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('failure made up for the test')) AS id"
    )


@pytest.fixture
def table(spark, destination):
    return Warehouse(spark, destination)["numbers"]


def test_append_is_idempotent_per_load(spark, table):
    table.append(spark.range(2), "first")
    table.append(spark.range(1, 3), "second")
    table.append(spark.range(99), "first")
    assert_same_rows(table.read(), zip([0, 1, 1, 2]))
    assert_same_rows(table.read_before("second"), zip([0, 1]))
    assert table.read_before("first").isEmpty()


def test_replace_can_read_its_target_and_external_readers_see_only_new_data(
    spark, table
):
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert_same_rows(table.read(), zip([1, 2]))
    assert_same_rows(pq.read_table(table.path, columns=["id"]), zip([1, 2]))
    assert table.unused_folders() == []


def test_replace_archives_data_from_previous_run(spark, table, destination):
    table.replace(spark.range(3))
    Warehouse(spark, destination)["numbers"].replace(spark.range(1))
    assert_same_rows(pq.read_table(table.path, columns=["id"]), [(0,)])
    (archived_dir,) = table.unused_folders()
    assert spark.read.parquet(archived_dir).count() == 3


def test_publish_overwrites_atomically(spark, destination):
    publisher = ParquetPublisher(spark, destination)
    publisher.publish("numbers", lambda: spark.range(9))
    publisher.publish("numbers", lambda: spark.range(2))
    with pytest.raises(Exception, match="failure made up for the test"):
        publisher.publish("numbers", lambda: make_failing_df(spark))
    assert_same_rows(pq.read_table(publisher.path("numbers")), zip(range(2)))


def test_publishing_empty_partitioned_output_preserves_columns(spark, destination):
    ParquetPublisher(spark, destination).publish(
        "days", lambda: spark.range(0).selectExpr("id", "1 AS day"), ["day"]
    )
    assert spark.read.parquet(f"{destination}/days").columns == ["id", "day"]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="failure made up for the test"):
        table.replace(make_failing_df(spark))
    assert_same_rows(table.read(), zip(range(3)))


def test_empty_partitioned_table_preserves_schema(spark, table):
    empty_df = spark.range(0).selectExpr("current_date() AS day", "id")
    assert table.replace(empty_df, partition_by=["day"]).dtypes == empty_df.dtypes


def test_missing_table_and_unsafe_label_raise_errors(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_create_views_exposes_tables_to_sql(spark, table, destination):
    table.replace(spark.range(3))
    Warehouse(spark, destination).create_views()
    assert_same_rows(spark.sql("SELECT sum(id) FROM numbers"), [(3,)])


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_file = write_scratch_file()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()
