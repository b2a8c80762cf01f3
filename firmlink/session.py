"""Spark session utilities: recommended settings, library tuning settings and concurrent actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class TuningSetting:
    """A session setting that controls how work is partitioned. It never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this is split across several tasks.
HOT_KEY_ROWS = TuningSetting("spark.firmlink.hotKeyRows", 50_000)

# Reports aggregate businesses that share a name into one group if there are more than this many.
CROWD_ROWS = TuningSetting("spark.firmlink.crowdRows", 12)

# A similarity join splits any block with more indexed names than this.
BLOCK_ROWS = TuningSetting("spark.firmlink.blockRows", 1_000)

# Target number of block entries sorted per task, which sets a similarity join's parallelism.
TASK_ENTRIES = TuningSetting("spark.firmlink.taskEntries", 1_000_000)

# Maximum number of edges that one task holds in memory to finish a graph computation.
TASK_EDGES = TuningSetting("spark.firmlink.taskEdges", 500_000)

# Maximum input bytes per streaming micro-batch, unless a single file is larger.
BATCH_BYTES = TuningSetting("spark.firmlink.batchBytes", 32 * 2**30)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; ``spark-submit`` supplies the master if omitted."""
    builder = SparkSession.builder.appName("firmlink")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
