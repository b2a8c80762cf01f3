"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from firmlink.session import is_single_process
from firmlink.sinks.files import TemporaryFolder

# Dictionary encoding and statistics take a third of the write time and would not be used. Without
# dictionaries, file size also stays close to the actual data size, which join planning relies on.
_PLAIN_PARQUET = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Parquet codec for persistent output and for intermediate results that are only scanned again.
COMPACT_CODEC = "zstd"

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="firmlink-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing scope or the application ends."""
    return f"{_get_current_folder(spark).path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scope's scratch data on exit. DataFrames that read it must not be used afterwards."""
    folder = TemporaryFolder(spark, _get_current_folder(spark).path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(
    df: DataFrame,
    target_session: SparkSession | None = None,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> DataFrame:
    """Write ``df`` to scratch space and read it back, in its own session or in ``target_session``.

    This truncates the lineage like a checkpoint. The Parquet copy also allows column pruning and
    gives the optimizer an accurate size. The ``partition_by`` columns come last.
    A ``compact`` copy is smaller on disk, but its size is underestimated, so it must not be broadcast.
    """
    spark = target_session or df.sparkSession
    path = new_scratch_path(spark)
    options = _PLAIN_PARQUET | ({"compression": COMPACT_CODEC} if compact else {})
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    application_id = spark.sparkContext.applicationId
    if application_id not in _application_folders:
        _application_folders[application_id] = TemporaryFolder(
            spark, get_checkpoint_dir(spark)
        )
    return _scope_folder.get() or _application_folders[application_id]
