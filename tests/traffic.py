"""Helpers for reading a job's shuffle write metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import DataFrame, SparkSession


def measure_shuffle_rows(
    spark: SparkSession, log_root: Path, job: Callable[[], DataFrame]
) -> int:
    """Return total shuffle rows written while building and running ``job``. Events are logged under ``log_root``."""
    return _measure_shuffle_write(spark, log_root, job, "Shuffle Records Written")


def measure_shuffle_bytes(
    spark: SparkSession, log_root: Path, job: Callable[[], DataFrame]
) -> int:
    """Return total shuffle bytes written, measured as in :func:`measure_shuffle_rows`."""
    return _measure_shuffle_write(spark, log_root, job, "Shuffle Bytes Written")


def _measure_shuffle_write(
    spark: SparkSession, log_root: Path, job: Callable[[], DataFrame], metric_name: str
) -> int:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(mkdtemp(dir=log_root))
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        job().write.format("noop").mode("overwrite").save()
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as event_log:
        task_events = [
            json.loads(line)
            for line in event_log
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        ]
    task_metrics = (
        event["Task Metrics"]
        for event in task_events
        if event["Task End Reason"]["Reason"] == "Success"
    )
    return sum(
        metrics["Shuffle Write Metrics"][metric_name] for metrics in task_metrics
    )
