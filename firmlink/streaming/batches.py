"""Write streaming micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmlink.sinks.scratch import scratch_scope
from firmlink.sinks.tables import Table

# Load type used to label micro-batch writes in a table.
BATCH_LOADS = "batch"

# Without watermarks, state grows with the data, so keep it on disk in RocksDB instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, str], object],
    table: Table,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its label to ``write_fn``, checkpointing under ``table``.

    On restart, Spark replays the unfinished batch with the same label, which lets tables skip
    writes they have already committed. The query triggers every ``interval`` or, if none is given,
    processes all available data and stops.
    """
    spark = stream_df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_fn(batch_df, f"{BATCH_LOADS}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(write_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(spark, _STATE_SETTINGS):
        return writer.start(checkpointLocation=f"{table.path}/_checkpoint")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the session has not set. A query copies the config when it starts."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
