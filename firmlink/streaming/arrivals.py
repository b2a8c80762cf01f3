"""Streaming file sources and stream deduplication."""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firmlink.operators.sizing import estimate_max_bytes
from firmlink.schemas import SOURCE_SCHEMAS
from firmlink.session import BATCH_BYTES
from firmlink.sinks import files
from firmlink.sinks.ledgers import iter_pending_loads
from firmlink.sinks.tables import Table, Warehouse
from firmlink.sources.parts import filter_by_parts, part_id
from firmlink.sources.tables import read_table, find_stored_table, table_path

DEFAULT_NUM_BATCHES = 3

# Each micro-batch is split into one file per core, unless the files would be smaller than this.
_MIN_FILE_BYTES = 128 * 2**10

# By default Spark skips files a week older than the newest one. Late files must be processed regardless of age.
_MAX_FILE_AGE = "36500d"


def watch_folder(
    spark: SparkSession, source_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land under ``source_dir``, using the schema of source table ``name``.

    Each micro-batch is capped by ``batch_bytes`` and the session limit, but includes at least one file.
    """
    session_limit = BATCH_BYTES.of(spark)
    options = {
        "maxBytesPerTrigger": min(batch_bytes or session_limit, session_limit),
        "maxFileAge": _MAX_FILE_AGE,
    }
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).options(**options)
    return reader.parquet(source_dir, recursiveFileLookup=True)


def stream_table(
    data_dir: str, name: str, warehouse: Warehouse, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream all rows of a source table unchanged. Each restart picks up newly added rows.

    A micro-batch is a set of files holding at most about ``1 / batches`` of the table. A Parquet
    directory is streamed in place, regardless of file count. A single file cannot be streamed, and a
    stored table may contain uncommitted writes, so their new rows are first copied to the warehouse.
    """
    spark = warehouse.spark
    source_df = read_table(spark, data_dir, name)
    source_path = table_path(data_dir, name)
    arrivals_table = warehouse[f"{name}_arrivals"]
    if (
        arrivals_table.exists()
        or find_stored_table(spark, data_dir, name)
        or not files.is_folder(spark, source_path)
    ):
        _copy_new_parts(
            source_df, warehouse[f"{name}_arrived_parts"], arrivals_table, batches
        )
        source_df = arrivals_table.read()
        source_path = arrivals_table.path
    total_bytes = estimate_max_bytes(source_df)
    file_count = max(len(source_df.inputFiles()), 1)
    return watch_folder(
        spark,
        source_path,
        name,
        ceil(total_bytes / batches + total_bytes / file_count / 2),
    )


def _copy_new_parts(
    source_df: DataFrame, ledger: Table, target: Table, batches: int
) -> None:
    parts_df = source_df.select(part_id()).distinct()
    for label, new_parts_df in iter_pending_loads(parts_df, ledger, target):
        # If a previously copied file was rewritten, new rows can only be found with a row-level diff.
        is_rewritten = (
            target.exists()
            and not ledger.read().join(parts_df, "part", "left_anti").isEmpty()
        )
        new_df = (
            source_df.exceptAll(target.read())
            if is_rewritten
            else filter_by_parts(source_df, new_parts_df)
        )
        max_files_per_batch = max(
            estimate_max_bytes(source_df) // (batches * _MIN_FILE_BYTES), 1
        )
        file_count = batches * min(
            max_files_per_batch, source_df.sparkSession.sparkContext.defaultParallelism
        )
        target.append(
            (
                new_df
                if new_parts_df.count() >= file_count
                else new_df.repartition(file_count)
            ),
            label,
        )
    target.tidy()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    Spark shuffles all duplicates of a row to the task that holds its state. Deduplicating within
    each Arrow batch first prevents a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
